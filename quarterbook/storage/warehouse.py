"""Warehouse tables: operators, their quarterly expenses, and the summary by name and state."""

from quarterbook import schemas
from quarterbook.storage.constraints import fits_width, in_range, required, unique
from quarterbook.storage.files import Location
from quarterbook.storage.table import Table, TableSpec

OPERATORS_TABLE = TableSpec(
    "stored_operators",
    schemas.OPERATORS,
    sort_by=("cnpj",),
    constraints=(
        *map(required, ("cnpj", "registro_ans")),
        *map(unique, ("cnpj", "registro_ans")),
        *map(fits_width, schemas.OPERATORS),
    ),
)

EXPENSES_TABLE = TableSpec(
    "stored_expenses",
    schemas.STORED_EXPENSES,
    partition_by=schemas.QUARTER_KEY,
    sort_by=("cnpj",),
    constraints=(
        *map(required, ("id", "cnpj", "trimestre", "ano", "valor_despesas")),
        unique("id"),
        *map(fits_width, ("cnpj", "razao_social")),
        in_range("trimestre", 1, 4),
        in_range("ano", schemas.FIRST_YEAR, schemas.LAST_YEAR),
        in_range("valor_despesas", 0),
    ),
    amount="valor_despesas",
)

SUMMARY_TABLE = TableSpec(
    "stored_summary",
    schemas.STORED_SUMMARY,
    constraints=(
        *map(required, ("id", "razao_social", "valor_total")),
        unique("id"),
        *map(fits_width, ("razao_social", "uf")),
        in_range("valor_total", 0),
    ),
    amount="valor_total",
)

STORE_TABLES = {
    spec.name: spec for spec in (OPERATORS_TABLE, EXPENSES_TABLE, SUMMARY_TABLE)
}


class Warehouse:
    """The three warehouse tables under one root, which reports accept as their data folder."""

    def __init__(self, root: Location):
        self.root = root
        self.operators = Table(root, OPERATORS_TABLE)
        self.expenses = Table(root, EXPENSES_TABLE)
        self.summary = Table(root, SUMMARY_TABLE)

    def register(self, database: str | None = None) -> None:
        """Register the tables in the catalog as ``operators``, ``expenses`` and ``summary``."""
        prefix = f"{database}." if database else ""
        self.operators.register(f"{prefix}operators")
        self.expenses.register(f"{prefix}expenses")
        self.summary.register(f"{prefix}summary")
