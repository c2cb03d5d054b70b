"""Row-by-row reference implementations, using stdlib parsers, of logic that SQL can't express."""

import csv
import io
import re
import zipfile
import zlib
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urljoin

LEDGER_NAMES = ("reg_ans", "cd_conta_contabil", "vl_saldo_final")

# Exclude four separator control characters that Python treats as whitespace but Unicode doesn't.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text):
    return (text or "").strip(_WHITESPACE)


def digits(text):
    return "".join(c for c in text or "" if c in "0123456789")


def fitted_cnpj(text):
    return digits(text)[:14].zfill(14) if digits(text) else None


def with_check_digits(base):
    for _ in range(2):
        remainder = sum(int(d) * (2 + i % 8) for i, d in enumerate(reversed(base))) % 11
        base += "0" if remainder < 2 else str(11 - remainder)
    return base


def registration(text):
    return trim(text).replace('"', "")


def amount(text):
    if not re.fullmatch(
        r"[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?", trim(text), re.ASCII
    ):
        return None
    value = Decimal(trim(text).replace(",", "."))
    if value.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def quarter(path):
    match = re.search(r"(?:^|/)(\d{4})/([1-4])t(\d{4})\.zip\Z", path.lower(), re.ASCII)
    if match and 2000 <= int(match[1]) <= 2100:
        return int(match[3]), int(match[2])
    return 0, 0


def extract_links(page):
    base_url = page["url"] if page["url"].endswith("/") else page["url"] + "/"
    hrefs = map(trim, re.findall(r'(?i)<a\s+href="([^"]+)"', page["html"] or ""))
    return [
        urljoin(base_url, h)
        for h in hrefs
        if h not in ("../", "..", "/") and h[:1] != "?"
    ]


def is_text(name):
    return name.lower().endswith((".csv", ".txt"))


def decode(content):
    try:
        return "utf-8", (content or b"").decode("utf-8").removeprefix(
            "\N{BYTE ORDER MARK}"
        )
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def header(content):
    return decode(content)[1].partition("\n")[0].removesuffix("\r")


def header_names(content, separator):
    fields = next(
        csv.reader([header(content).replace("\r", " ")], delimiter=separator), []
    )
    return [trim(name).lower() for name in fields]


def position(names, *predicates):
    matches = (
        i
        for predicate in predicates
        for i, name in enumerate(names, 1)
        if predicate(name)
    )
    return next(matches, None)


def records(content, separator, positions):
    """Yield each record's number and its values at the given 1-based column positions."""
    body = io.StringIO(decode(content)[1].partition("\n")[2], newline="")
    for record_no, fields in enumerate(
        filter(None, csv.reader(body, delimiter=separator)), 1
    ):
        by_position = dict(enumerate(fields, 1))
        yield record_no, {name: by_position.get(pos) for name, pos in positions.items()}


def layout(content):
    first_line = header(content)
    is_ledger = all(name.upper() in first_line[:500].upper() for name in LEDGER_NAMES)
    separator = ";" if is_ledger or ";" in first_line else ","
    names = header_names(content, separator)

    def find_column(*keywords):
        return position(
            names, lambda name: any(keyword in name for keyword in keywords)
        )

    if is_ledger:
        id_pos, account_pos, value_pos = (
            position(names, column.__eq__) for column in LEDGER_NAMES
        )
        name_pos = None
    else:
        id_pos = find_column("cnpj")
        account_pos = None
        value_pos = find_column("valor", "despesa")
        name_pos = find_column("razao", "social", "denominacao")
    return {
        "layout": "ledger" if is_ledger else "generic",
        "separator": separator,
        "id_column": id_pos,
        "account_column": account_pos,
        "value_column": value_pos,
        "name_column": name_pos,
        "usable": bool(id_pos and value_pos and (account_pos or not is_ledger)),
    }


def expense_records(content, account="41"):
    """Yield a ledger file's records for ``account``, or a generic file's records with a CNPJ."""
    file_layout = layout(content)
    positions = {
        name: pos for name, pos in file_layout.items() if name.endswith("_column")
    }
    if not file_layout["usable"]:
        return
    for record_no, values in records(content, file_layout["separator"], positions):
        record = {
            "record_no": record_no,
            "valor_despesas": amount(values["value_column"]) or 0,
        }
        if (
            file_layout["layout"] == "ledger"
            and trim(values["account_column"]) == account
        ):
            yield record | {"reg_ans": registration(values["id_column"])}
        elif file_layout["layout"] == "generic" and (
            cnpj := fitted_cnpj(values["id_column"])
        ):
            yield record | {"cnpj": cnpj, "razao_social": trim(values["name_column"])}


def parse_registry_records(content):
    names = header_names(content, ";")
    positions = {
        "registro_ans": position(
            names,
            lambda name: "registro" in name and ("ans" in name or "operadora" in name),
            lambda name: "registro" in name,
        ),
        "cnpj": position(names, lambda name: "cnpj" in name),
        "razao_social": position(
            names,
            lambda name: "razao" in name and "social" in name,
            lambda name: "razao" in name or "denominacao" in name,
        ),
        "modalidade": position(names, lambda name: "modalidade" in name),
        "uf": position(names, "uf".__eq__),
    }
    if positions["registro_ans"] and positions["cnpj"]:
        for record_no, values in records(content, ";", positions):
            cleaned = {name: trim(text) or None for name, text in values.items()}
            yield {"record_no": record_no} | cleaned


def read_text_members(zip_bytes):
    """Return the name and bytes of each text member, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = [
                (info.filename, archive.read(info)) for info in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return None
    return [member for member in members if is_text(member[0])]


def members_in_reading_order(archives):
    for archive in sorted(archives, key=lambda archive: archive["archive_id"]):
        members = read_text_members(archive["zip_bytes"]) or []
        for _, content in sorted(
            members, key=lambda m: (m[0].lower().endswith(".txt"), m[0])
        ):
            yield archive, content


def consolidate_archives(archives, registry):
    latest_quarters = sorted(
        {quarter(archive["archive_path"]) for archive in archives} - {(0, 0)}
    )[-3:]
    operator_lookup, expenses = {}, {}
    for row in sorted(registry, key=lambda row: row["row_id"]):
        operator = {
            "cnpj": fitted_cnpj(row["cnpj"]),
            "razao_social": trim(row["razao_social"]),
        }
        operator_lookup.setdefault(registration(row["registro_ans"]), operator)
    operator_lookup.pop("", None)
    for archive, content in members_in_reading_order(archives):
        ano, trimestre = quarter(archive["archive_path"])
        for record in (
            expense_records(content) if (ano, trimestre) in latest_quarters else ()
        ):
            record |= operator_lookup.get(record.pop("reg_ans", None), {})
            del record["record_no"]
            if record.get("cnpj") and record["valor_despesas"] > 0:
                expense = record | {"ano": ano, "trimestre": trimestre}
                expenses.setdefault((record["cnpj"], ano, trimestre), expense)
    return list(expenses.values())
