"""DuckDB equivalents of the column functions, used to build the reference queries for tests."""

_SPACE = r"[\t-\r\x{85}\pZ]"
_NUMBER = r"^[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?$"
_ARCHIVE_PATH = r"(?i)(?:^|/)(?:20\d\d|2100)/([1-4])T(\d{4})\.zip$"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def cleaned(text: str, max_length: int | None = None) -> str:
    """Trim the text and optionally truncate it to ``max_length``; null if it is blank."""
    value = f"nullif({trimmed(text)}, '')"
    return value if max_length is None else f"left({value}, {max_length})"


def folded(text: str) -> str:
    """Lowercase and trim the text, collapsing internal whitespace to single spaces."""
    return f"regexp_replace(lower({trimmed(text)}), '{_SPACE}+', ' ', 'g')"


def registration(text: str) -> str:
    """Normalize a registration number for use as a join key."""
    return f"""nullif(replace({trimmed(text)}, '"', ''), '')"""


def digits(text: str) -> str:
    """Remove all non-digit characters."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def padded_cnpj(text: str) -> str:
    """Left-pad the digits with zeros to 14, without truncating longer values."""
    return f"(repeat('0', 14 - length({digits(text)})) || nullif({digits(text)}, ''))"


def fitted_cnpj(text: str) -> str:
    """Left-pad or truncate the digits to exactly 14."""
    return f"left({padded_cnpj(text)}, 14)"


def strict_cnpj(text: str) -> str:
    """Extract the first 14 digits; null if there are fewer."""
    return f"CASE WHEN length({digits(text)}) >= 14 THEN left({digits(text)}, 14) END"


def check_digits(cnpj: str) -> str:
    """Compute the two expected check digits of a 14-digit CNPJ."""

    def build_check_digit(values: list[str]) -> str:
        total = " + ".join(
            f"{value} * {2 + i % 8}" for i, value in enumerate(reversed(values))
        )
        return f"[0, 0, 9, 8, 7, 6, 5, 4, 3, 2, 1][({total}) % 11 + 1]"

    base_digits = [f"TRY_CAST({cnpj}[{position}] AS INT)" for position in range(1, 13)]
    first_digit = build_check_digit(base_digits)
    expected_digits = (
        f"concat({first_digit}, {build_check_digit([*base_digits, first_digit])})"
    )
    return (
        f"CASE WHEN regexp_full_match({cnpj}, '[0-9]{{14}}') THEN {expected_digits} END"
    )


def is_valid_cnpj(cnpj: str) -> str:
    """Check whether the CNPJ has 14 digits and valid check digits."""
    return f"coalesce({check_digits(cnpj)} = right({cnpj}, 2), false)"


def format_cnpj(text: str) -> str:
    """Format a CNPJ as ``NN.NNN.NNN/NNNN-NN``."""
    return rf"regexp_replace({digits(text)}, '^(..)(...)(...)(....)(..).*', '\1.\2.\3/\4-\5')"


def _number(text: str, kind: str) -> str:
    return f"TRY_CAST(replace(regexp_extract({trimmed(text)}, '{_NUMBER}'), ',', '.') AS {kind})"


def amount(text: str) -> str:
    """Parse the text as a decimal amount; null on invalid input."""
    return _number(text, "DECIMAL(18,2)")


def whole_number(text: str) -> str:
    """Parse the text as an integer, truncating toward zero; null on invalid input."""
    return f"TRY_CAST(trunc({_number(text, 'DOUBLE')}) AS INT)"


def cents(value: str) -> str:
    """Convert an amount to cents as a ``HUGEINT``."""
    return f"(({value})::DECIMAL(34,2) * 100)::HUGEINT"


def ratio(dividend: str, divisor: str) -> str:
    """Divide by a non-negative divisor using integer arithmetic, rounding to two decimal places."""
    numerator = cents(dividend)
    denominator = f"nullif({cents(divisor)}, 0)"
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)"


def percent_change(before: str, after: str) -> str:
    """Compute the percent change to two decimal places."""
    return ratio(f"100 * ({after} - {before})", before)


def quarter_from_path(path: str) -> str:
    """Build the ``ano`` and ``trimestre`` select expressions; both are 0 for an unmatched path."""
    year, quarter = (
        f"coalesce(TRY_CAST(regexp_extract({path}, '{_ARCHIVE_PATH}', {group}) AS INT), 0)"
        for group in (2, 1)
    )
    return f"{year} AS ano, {quarter} AS trimestre"


def utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive timestamp in UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def first_row_per_key(keys: str, order: str) -> str:
    """Build a ``QUALIFY`` clause that deduplicates on ``keys``, keeping the first row by ``order``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"
