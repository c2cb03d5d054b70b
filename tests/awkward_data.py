"""Small input tables full of edge cases. All names, ids and corrupt files are synthetic."""

import csv
import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.brute_force import with_check_digits

CNPJS = [with_check_digits(f"{n * 7919:08d}0001") for n in range(1, 25)]
REGISTRATIONS = [str(500 + n) for n in range(len(CNPJS))]
EMOJI = "\N{TOOTH}"

NAMES = [
    *(
        "ALFA SAÚDE LTDA",
        "ALFA SAÚDE LTDA.",
        "alfa  saúde ltda",
        "BETA ODONTO 24H",
        " GAMA\t",
    ),
    *(
        'DELTA "D"; FILHOS',
        "LINHA\nDUPLA",
        "LINHA\r\nDUPLA",
        "BARRA\\",
        "100% VIDA",
        "#1",
        "ab",
    ),
    *(
        "SAU\N{COMBINING ACUTE ACCENT}DE",
        f"DENTE {EMOJI} FELIZ",
        f"{EMOJI} " * 400,
        "12.3 CLÍNICA",
    ),
    *("", " \xa0", None),
]
STATES = ["SP", "SP", "SP", "RJ", "MG", "sp", " RS ", "SÃO PAULO", "", None]
CATEGORIES = ["Autogestão", "Medicina de Grupo", " Filantropia", "x" * 250, "", None]
EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "0,004",
        "0,005",
        "-0,004",
        "-3,50",
        "1e3",
        "2.5E-1",
        "+7",
        "5,",
        ",5",
        " 12,345\xa0",
    ),
    *(
        "1.234,56",
        "-12.345.678,90",
        "NaN",
        "12d",
        "1,2,3",
        "١٢",
        "",
        " ",
        None,
        "1" * 17,
    ),
    *("100,00", "100.0", "123456789012345,67"),
]
ACCOUNTS = [
    *["41"] * 6,
    "31",
    "31",
    "4",
    "411",
    "41101",
    "412",
    " 41\xa0",
    "41.0",
    "",
    None,
]
PATHS = [
    *("2024/1T2024.zip", "2024/2T2024.zip", "2024/4T2024.zip", "lote/2025/1t2025.ZIP"),
    *("2025/1T2025.zip", "2025/2T2025.zip", "2100/2T2025.zip"),
    *(
        "1999/4T2025.zip",
        "12025/4T2025.zip",
        "2025/5T2025.zip",
        "2025/4T2025.zip\n",
        "3T2025.zip",
    ),
]
DATES = [
    "2025-01-01",
    " 2024-4-1",
    "2025-04-01 10:00",
    "2025-02-30",
    "1999-12-31",
    "1/4/25",
    None,
]
LINKS = [
    *(
        "1T2025.zip",
        " 2t2025.ZIP ",
        "./4T2024.zip",
        "../2024/3T2024.zip",
        "/a/2023/1T2023.zip",
    ),
    *("https://mirror.example/b/2025/1T2025.zip", "//mirror.example/c/2022/2T2022.zip"),
    *(
        "3T2025.zip/",
        "5T2025.zip",
        "../../../../x",
        "a/./b/..",
        ".",
        "?C=N",
        "../",
        "..",
        "/",
    ),
    *("a%20b.zip?x=1&amp;y=../z#top", "#top", "mailto:someone@example.org", " "),
]
FILING_HEADERS = [
    "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL",
    " vl_saldo_final ;Descrição;cd_conta_contabil;reg_ans",
    "REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL_AJUSTADO",
    "REG_ANS,CD_CONTA_CONTABIL,VL_SALDO_FINAL",
    f"{'x' * 490};REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL",
    *(
        "cnpj,denominacao,valor",
        "Razão Social;NR_CNPJ;Valor Pago;Valor Glosado",
        "CNPJ;VL_DESPESA",
    ),
    "cnpj;nome",
]
REGISTRY_HEADERS = [
    "Registro_ANS;CNPJ;Razao_Social;Modalidade;UF",
    "Data_Registro; uf ;NR_CNPJ;Registro Operadora;Denominacao;Razao Social",
    "Registro;CNPJ;Denominacao;UF_Sede",
    "Codigo;CNPJ;Razao_Social",
]
FILE_NAMES = (
    "a.csv B.CSV 0.txt sub/Despesas.csv eventos/z.txt sinistro.xlsx x.pdf".split()
)
ANCHORS = [
    '<a href="{}">',
    '<A\n HREF="{}" class="z">',
    "<a href='{}'>",
    '<a id=1 href="{}">',
]


def build_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


class _DataGenerator(random.Random):
    def operator(self) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(len(CNPJS))

    def cnpj(self, operator: int | None = None) -> str | None:
        cnpj = CNPJS[self.operator() if operator is None else operator]
        variants = [
            f"{cnpj[:2]}.{cnpj[2:8]}/{cnpj[8:]}",
            cnpj.lstrip("0"),
            cnpj + "7",
            "9" + cnpj[1:],
        ]
        return (
            cnpj
            if self.random() < 0.6
            else self.choice([*variants, "0" * 14, "isento", "", None])
        )

    def registration(self, operator: int | None = None) -> str | None:
        key = REGISTRATIONS[self.operator() if operator is None else operator]
        edge_cases = [
            f'"{key}"',
            f"\t{key} ",
            f'" {key}"',
            key * 8,
            "999",
            '""',
            "",
            None,
        ]
        return key if self.random() < 0.7 else self.choice(edge_cases)

    def amount(self) -> str | None:
        valid_amount = f"{self.randrange(5000)},{self.randrange(100):02d}"
        return valid_amount if self.random() < 0.6 else self.choice(EDGE_CASE_AMOUNTS)

    def instant(self) -> datetime | None:
        hours = self.choice([0, 11, 23, 24, 35, 24 * 40, None])
        return (
            None
            if hours is None
            else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
        )

    def profile(self) -> dict:
        return {
            "razao_social": self.choice(NAMES),
            "modalidade": self.choice(CATEGORIES),
            "uf": self.choice(STATES),
        }

    def registry_row(self) -> dict:
        operator = self.operator()
        cnpj_owner = operator if self.random() < 0.9 else (operator + 1) % len(CNPJS)
        default_profile = {
            "razao_social": f"OPERADORA {operator}",
            "modalidade": None,
            "uf": "SP",
        }
        keys = {
            "registro_ans": self.registration(operator),
            "cnpj": self.cnpj(cnpj_owner),
        }
        return keys | (default_profile if self.random() < 0.5 else self.profile())

    def field(self, header: str) -> str:
        generators = {
            ("reg",): self.registration,
            ("cnpj",): self.cnpj,
            ("conta",): lambda: self.choice(ACCOUNTS),
            ("vl_", "valor"): self.amount,
            ("",): lambda: self.choice(NAMES),
        }
        keywords = next(
            words
            for words in generators
            if any(word in header.lower() for word in words)
        )
        return generators[keywords]() or ""

    def text_file(self, headers: list[str]) -> bytes | None:
        if self.random() < 0.1:
            return self.choice([b"", None, b"\xef\xbb\xbf", b"\n\n", b"cnpj;valor"])
        header = self.choice(headers)
        separator = ";" if ";" in header else ","
        columns = header.split(separator)
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, delimiter=separator, lineterminator=line_end, quoting=quoting
        )
        writer.writerow(columns)
        for _ in range(self.randrange(25)):
            fields = [self.field(name) for name in columns]
            writer.writerow(
                self.choice([*[fields] * 7, fields[:-1], [*fields, "x"], []])
            )
        content = buffer.getvalue().removesuffix(self.choice([line_end, ""]))
        return content.encode(self.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")

    def archive(self) -> bytes | None:
        names = self.sample(FILE_NAMES, self.randrange(5))
        members = {"sub/": b""} | {
            name: self.text_file(FILING_HEADERS) or b"" for name in names
        }
        valid_zip = build_zip(members)
        uncompressed_zip = build_zip(
            members | {"notes.pdf": b"intact"}, zipfile.ZIP_STORED
        )
        corrupt_zips = [
            valid_zip[:-30],
            uncompressed_zip.replace(b"intact", b"broken"),
            b"<html>",
            b"",
            None,
        ]
        return valid_zip if self.random() < 0.75 else self.choice(corrupt_zips)

    def page(self) -> dict:
        html = "".join(
            self.choice(ANCHORS).format(self.choice(LINKS)) for _ in range(14)
        )
        folder = self.choice(["2025/", "2025", "2024/", "1999/", "drafts"])
        url = f"https://files.example/lote/{folder}"
        return {"url": url, "html": html if self.random() < 0.9 else None}

    def stored_expense(self) -> dict:
        name = self.choice(NAMES)
        invalid_cnpjs = ["1.23", "1" * 14, ""]
        cnpj = (
            CNPJS[self.operator()]
            if self.random() < 0.9
            else self.choice(invalid_cnpjs)
        )
        cents = self.choice(
            [0, 1, 10_000, 10_000, *(self.randrange(10**7) for _ in range(6))]
        )
        return {
            "cnpj": cnpj,
            "razao_social": (
                (name and name[:500]) if self.random() < 0.2 else f"#{cnpj[4:8]} SAÚDE"
            ),
            "ano": self.choice([2022, 2023, 2023, 2024]),
            "trimestre": self.choice([1, 2, 4]),
            "valor_despesas": Decimal(cents).scaleb(-2),
        }

    def request(self) -> dict:
        search_terms = [
            "saúde",
            " SAÚDE ",
            "a",
            "de",
            "%",
            "79.19",
            "7919",
            "1 s",
            "0001",
            EMOJI,
            *NAMES,
        ]
        return {
            "requested_at": self.instant(),
            "kind": self.choice(
                ["list", "detail", "history", "search", "search", "List", None]
            ),
            "cnpj": self.cnpj(),
            "search_text": self.choice(search_terms),
            "page_no": self.choice([1, 2, 3, 9, 0, -1, 2**31 - 1, None]),
            "page_size": self.choice([1, 3, 10, 100, 101, 0, None]),
        }

    def table(self, id_col: str, size: int, make_row, copies: int = 0) -> list[dict]:
        """Generate ``size`` rows with sparse, unordered ids, plus ``copies`` duplicate rows."""
        rows = [
            {id_col: row_id} | make_row()
            for row_id in self.sample(range(-50, 10 * size), size)
        ]
        return rows + self.choices(rows, k=copies)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    gen = _DataGenerator(seed)

    def make_ledger_line() -> dict:
        return {
            "archive_path": gen.choice([*PATHS[:7], *PATHS]),
            "received_at": gen.instant(),
            "data_ref": gen.choice(DATES),
            "reg_ans": gen.registration(),
            "cd_conta_contabil": gen.choice(ACCOUNTS),
            "descricao": gen.choice(NAMES),
            "vl_saldo_inicial": gen.amount(),
            "vl_saldo_final": gen.amount(),
        }

    def make_archive() -> dict:
        path = gen.choice([*PATHS[:7], *PATHS])
        return {
            "archive_path": path,
            "fetched_at": gen.instant(),
            "zip_bytes": gen.archive(),
        }

    def make_landed_file() -> dict:
        return {
            "archive_path": f"{gen.randrange(4)}/{gen.choice(PATHS)}",
            "file_name": gen.choice(FILE_NAMES),
            "file_bytes": gen.text_file(FILING_HEADERS),
        }

    def make_registry_file() -> dict:
        return {
            "file_name": "registry.csv",
            "file_bytes": gen.text_file(REGISTRY_HEADERS),
        }

    def make_registry_edition() -> dict:
        return {"published_at": gen.instant()} | gen.registry_row()

    def make_expense_import() -> dict:
        return {
            "cnpj": gen.cnpj(),
            "razao_social": gen.choice(NAMES),
            "trimestre": gen.choice(
                ["1", "2", "2", "3", "2.9", " 3,0", "0.9", "5", "3T", None]
            ),
            "ano": gen.choice(
                [*["2023"] * 6, "2.023e3", "2100.9", "2101", "23", "9" * 12, ""]
            ),
            "valor_despesas": gen.amount(),
        }

    def make_summary_import() -> dict:
        amount_cols = ("valor_total", "media_por_trimestre", "desvio_padrao_despesas")
        return gen.profile() | {name: gen.amount() for name in amount_cols}

    def make_stored_operator(operator: int) -> dict:
        max_lengths = {"razao_social": 500, "modalidade": 200, "uf": 2}
        profile = {
            name: text and text[: max_lengths[name]]
            for name, text in gen.profile().items()
        }
        registration = REGISTRATIONS[operator if operator > 3 else 3 - operator]
        return {"cnpj": CNPJS[operator], "registro_ans": registration} | profile

    return {
        "ledger_lines": gen.table("line_id", 1500, make_ledger_line),
        "filing_archives": gen.table("archive_id", 60, make_archive),
        "landed_files": gen.table("file_id", 120, make_landed_file),
        "index_pages": gen.table("page_id", 25, gen.page),
        "registry_rows": gen.table("row_id", 90, gen.registry_row),
        "registry_files": gen.table("file_id", 25, make_registry_file),
        "registry_editions": gen.table("row_id", 200, make_registry_edition, copies=40),
        "expense_imports": gen.table("row_id", 400, make_expense_import),
        "summary_imports": gen.table("row_id", 120, make_summary_import),
        "stored_operators": [
            *map(make_stored_operator, range(18)),
            {"cnpj": "77", "registro_ans": "idle"},
        ],
        "stored_expenses": gen.table("id", 400, gen.stored_expense),
        "lookup_requests": gen.table("request_id", 400, gen.request, copies=80),
    }
