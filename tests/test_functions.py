"""Edge-case and property-based tests for the column functions. All CNPJs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal, InvalidOperation
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from quarterbook.functions import cnpj, delimited, numbers, periods, text
from quarterbook.functions.urls import resolve_link
from quarterbook.rules.validation import with_cnpj_check
from quarterbook.functions.arrays import chunk_array
from tests import brute_force

# Each example is a whole table, so a few are enough.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def table_strategy(value_strategy):
    return st.lists(value_strategy, min_size=80, max_size=80)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(function, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    def run(function, cases):
        assert dict(zip(cases, evaluate(function, cases))) == cases

    return run


def test_trimmed_strips_only_unicode_whitespace(check):
    padded = "\t\N{EM SPACE}\xa0 a b\r\n\x85\N{IDEOGRAPHIC SPACE}"
    check(
        text.trimmed,
        {padded: "a b", "\x1fa\x00": "\x1fa\x00", "à": "à", " ": "", None: None},
    )


def test_cleaned_truncates_by_code_point_after_trimming(check):
    emojis = "\N{TOOTH}" * 3
    check(
        lambda value: text.cleaned(value, 2),
        {f" {emojis}": emojis[:2], "a b": "a ", "\xa0": None},
    )


def test_registration_key_trims_before_removing_quotes(check):
    check(
        text.registration_key, {' "12" ': "12", '" 12"': " 12", '""': None, None: None}
    )


def test_trigrams_split_on_code_points(check):
    emoji = "\N{TOOTH}"
    cases = {
        "aaaa": ["aaa"],
        "ab": [],
        f"{emoji}a\n{emoji}": [f"{emoji}a\n", f"a\n{emoji}"],
    }
    check(text.trigrams, cases)


def test_parse_amount(check):
    valid = {"12,5": "12.5", " -12.5\xa0": "-12.5", "1e3": "1000", "1E+0002": "100"}
    valid |= {"0,005": "0.01", "-,005": "-0.01"}
    valid |= {"9" * 16 + ",994": "9" * 16 + ".99", "1e-99999999": "0", "0e50": "0"}
    invalid = ["1.234,56", "NaN", "12d", "١٢", "\x0112", "1e", ",", "", None]
    invalid += ["1e99999999", "1e16"]
    check(numbers.parse_amount, {key: Decimal(value) for key, value in valid.items()})
    check(numbers.parse_amount, dict.fromkeys([*invalid, "9" * 16 + ",995"]))


def test_parse_amount_handles_long_mantissas_and_exponents(check):
    valid = {
        "0," + "0" * 1999 + "125e2001": "12.5",
        "-125" + "0" * 2000 + "E-2003": "-0.13",
    }
    valid |= {"0,004" + "9" * 200: "0", "0" * 200 + "7": "7", ".0e50": "0"}
    valid |= {
        "1," + "3" * 1_000_000: "1.33",
        "5e-" + "9" * 400: "0",
        "0e" + "9" * 400: "0",
    }
    check(numbers.parse_amount, {key: Decimal(value) for key, value in valid.items()})
    check(
        numbers.parse_amount,
        dict.fromkeys(["9" * 1_000_000, "1e" + "9" * 400, "1" * 200 + "x"]),
    )


@few_examples
@given(table_strategy(st.text("0123456789,.-e \xa0", max_size=8)))
def test_parse_amount_matches_python_decimal(evaluate, texts):
    assert evaluate(numbers.parse_amount, texts) == list(map(brute_force.amount, texts))


def test_parse_grouped_amount(check):
    cases = {" -1.234.567,89": Decimal("-1234567.89"), "1.234": None, "1234,56": None}
    check(numbers.parse_grouped_amount, cases)


def test_parse_whole_number_truncates_toward_zero(check):
    cases = {"2.9": 2, "2,0": 2, "-0.9": 0, "2.023e3": 2023, "4." + "9" * 20: 4}
    check(
        numbers.parse_whole_number,
        cases | dict.fromkeys(["x", "3T", "202320232023", None]),
    )


def test_parse_whole_number_handles_long_mantissas_and_exponents(check):
    cases = {
        "4." + "9" * 60: 4,
        "4" + "9" * 60 + "e-60": 4,
        "0." + "0" * 1999 + "3e2000": 3,
    }
    cases |= {" -007,5 ": -7, ".5e1": 5, "1e-99999999999999999999": 0, "0e99999": 0}
    check(
        numbers.parse_whole_number,
        cases | dict.fromkeys(["1e99999", "2147483648", ".", "e1"]),
    )


def test_number_parsers_match_python_decimal_across_formats(evaluate):
    integer_parts = [
        "",
        "0",
        "007",
        "10",
        "2147483647",
        "2147483648",
        "9" * 16,
        "0" * 120 + "5",
    ]
    fractions = [
        "",
        ".",
        ",0",
        ".005",
        ",0049",
        "." + "9" * 120,
        "." + "0" * 120 + "5",
        ".5.5",
    ]
    exponents = ["", "e", "e0", "E+001", "e-003", "e016", "e121", "e-121"]
    texts = list(
        map("".join, product(["", "-", " +"], integer_parts, fractions, exponents))
    )
    assert evaluate(numbers.parse_amount, texts) == list(map(brute_force.amount, texts))

    def parse_int32(text):
        try:
            value = int(Decimal(text.replace(",", ".")))
        except InvalidOperation:
            return None
        return value if -(2**31) <= value < 2**31 else None

    assert evaluate(numbers.parse_whole_number, texts) == list(map(parse_int32, texts))


@few_examples
@given(
    table_strategy(st.tuples(st.integers(-(10**24), 10**24), st.integers(1, 10**24)))
)
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    rounding_boundaries = [
        (49_999_999, 10**10),
        (1, 200),
        (-1, 200),
        (-49_999_999, 10**10),
    ]
    pairs = [*pairs, *rounding_boundaries]
    rows = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2)) for num, denom in pairs
    ]
    df = spark.createDataFrame(rows, "top decimal(28,2), bottom decimal(28,2)")
    ratios = df.select(numbers.rounded_ratio("top", "bottom")).collect()
    for (num, denom), (ratio,) in zip(pairs, ratios):
        hundredths = int(abs(Fraction(100 * num, denom)) + Fraction(1, 2))
        assert Fraction(ratio) * 100 == (hundredths if num > 0 else -hundredths)


def test_format_brl(check):
    cases = {
        "1234567.5": "R$\xa01.234.567,50",
        "-0.125": "-R$\xa00,13",
        "0": "R$\xa00,00",
    }
    cases[None] = "-"
    cases["12345678901234567.89"] = "R$\xa012.345.678.901.234.567,89"
    check(lambda value: numbers.format_brl(value.cast("decimal(28,3)")), cases)


def test_cnpj_length_policies(check):
    short = "14000105"
    long = "112223330001819"
    nulls = {"abc": None, None: None}
    check(cnpj.padded_cnpj, {short: "00000014000105", long: long} | nulls)
    check(cnpj.fitted_cnpj, {short: "00000014000105", long: long[:14]} | nulls)
    check(
        cnpj.strict_cnpj,
        {short: None, long: long[:14], "11.222.333/0001-81": long[:14]} | nulls,
    )


def test_cnpj_validation(spark):
    valid = ["11222333000181", "00000009000100", "00000014000105", "0" * 14]
    invalid = [
        "11222333000180",
        "1" * 14,
        "112223330001810",
        "11222333000181\n",
        "",
        None,
    ]
    validated_df = with_cnpj_check(
        spark.createDataFrame(zip(valid + invalid), "cnpj string")
    )
    actual = dict(validated_df.select("cnpj", "valid_cnpj").collect())
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


@few_examples
@given(table_strategy(st.integers(0, 10**12 - 1).map("{:012d}".format)))
def test_check_digits(evaluate, bases):
    expected = [int(brute_force.with_check_digits(base)[12:]) for base in bases]
    ids = [base + "00" for base in bases]
    assert (
        evaluate(lambda value: cnpj.check_digits(cnpj.cnpj_number(value)), ids)
        == expected
    )


def test_format_cnpj(check):
    check(
        cnpj.format_cnpj,
        {"112223330001819": "11.222.333/0001-81", "1-23": "123", None: ""},
    )


def test_parse_archive_quarter_or_zero(check):
    valid = {"2025/1T2025.zip": (2025, 1), "a/2100/4t1987.ZIP": (1987, 4)}
    invalid = [
        "2025/5T2025.zip",
        "1999/1T1999.zip",
        "x2025/1T2025.zip",
        "2025/1T2025.zip ",
        "",
    ]
    check(
        lambda path: struct(*periods.parse_archive_quarter_or_zero(path).values()),
        valid | dict.fromkeys(invalid, (0, 0)),
    )


def test_parse_date(check):
    valid = {" 2025-04-01 10:00": date(2025, 4, 1), "2024-2-29": date(2024, 2, 29)}
    invalid = [
        "1999-12-31",
        "01/04/2025",
        "2025-13-01",
        "2025-02-29",
        "2025-4-1 10:00",
        "2025",
    ]
    check(periods.parse_date, valid | dict.fromkeys([*invalid, None]))


def test_resolve_link_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "//g": "http://g",
        "/../g": "http://a/g",
        "": "http://a/b/c/",
        "?y": "http://a/b/c/?y",
        "#s": "http://a/b/c/#s",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h": "http://a/b/c/g//h",
        "http://x/y/../z": "http://x/z",
    }
    check(lambda link: resolve_link(lit("http://a/b/c"), link), cases)


def _parse_records(content):
    separator = lit(";")
    return transform(
        delimited.split_records(content, separator),
        lambda record: transform(
            delimited.split_fields(record, separator), delimited.unquoted
        ),
    )


@few_examples
@given(
    table_strategy(
        st.lists(st.text('a;,"\\\r\n é', max_size=4), min_size=1, max_size=3)
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_delimited_text_round_trips(evaluate, records, line_terminator):
    content = io.StringIO()
    csv.writer(content, delimiter=";", lineterminator=line_terminator).writerows(
        records
    )
    assert evaluate(_parse_records, [content.getvalue()]) == [records]


def test_parses_stray_quotes_empty_lines_and_large_fields(check):
    large_field = 'x"\n' * 100_000
    quoted = '"' + large_field.replace('"', '""') + '";b'
    check(
        _parse_records, {'5" disk;a\n\r\n \nb;': [['5" disk', "a"], [" "], ["b", ""]]}
    )
    check(_parse_records, {quoted: [[large_field, "b"]]})


def test_chunk_array(spark):
    df = spark.createDataFrame(
        zip([[1, None, 3], [1, 2], [], None]), "numbers array<int>"
    )
    chunks = [row[0] for row in df.select(chunk_array("numbers", 2)).collect()]
    assert chunks == [[[1, None], [3]], [[1, 2]], [[]], [[]]]
