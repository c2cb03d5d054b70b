"""Column names, types and limits shared across jobs.

Columns use the regulator's Portuguese names: ``cnpj`` is the tax id, ``registro_ans`` or
``reg_ans`` the registration number, ``razao_social`` the company name, ``modalidade`` the category,
``uf`` the state, ``ano`` the year, ``trimestre`` the quarter and ``valor_despesas`` the expense.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.errors import MissingInputError

Schema = dict[str, str]
"""An ordered mapping of column names to Spark SQL types."""

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

QUARTER_KEY = ("ano", "trimestre")
FIRST_YEAR, LAST_YEAR = 2000, 2100

# Codes in the regulator's chart of accounts.
CLAIMS_ACCOUNT = "41"
REVENUE_ACCOUNT = "31"

# Maximum length, in characters, of each string column in the store.
COLUMN_WIDTHS = {
    "registro_ans": 20,
    "cnpj": 14,
    "razao_social": 500,
    "modalidade": 200,
    "uf": 2,
}

# Operator attributes that the registry provides for each CNPJ.
PROFILE_COLUMNS = ("registro_ans", "razao_social", "modalidade", "uf")

OPERATORS: Schema = dict.fromkeys(("cnpj", *PROFILE_COLUMNS), "string")

EXPENSES: Schema = {
    "cnpj": "string",
    "razao_social": "string",
    "trimestre": "int",
    "ano": "int",
    "valor_despesas": AMOUNT,
}

SUMMARY: Schema = {
    "razao_social": "string",
    "uf": "string",
    "valor_total": TOTAL,
    "media_por_trimestre": AMOUNT,
    "desvio_padrao_despesas": "double",
}

STORED_EXPENSES: Schema = {
    "id": "bigint",
    **EXPENSES,
    "trimestre": "smallint",
    "ano": "smallint",
}

# A stored expense without the company name, as used in histories and samples.
EXPENSE_AMOUNTS: Schema = {
    "id": "bigint",
    "cnpj": "string",
    "ano": "int",
    "trimestre": "int",
    "valor_despesas": AMOUNT,
}

STORED_SUMMARY: Schema = {"id": "bigint", **SUMMARY, "desvio_padrao_despesas": AMOUNT}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to the declared types."""
    require_columns(df, schema)
    return df.select(*(col(name).cast(data_type) for name, data_type in schema.items()))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise :class:`MissingInputError` if ``df`` is missing any of the columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingInputError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
