"""Audit CNPJ formats in the source files and suggest corrections for mistyped values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    overlay,
    sequence,
    when,
)

from quarterbook.functions.cnpj import (
    CNPJ_LENGTH,
    fitted_cnpj,
    format_cnpj,
    padded_cnpj,
    strict_cnpj,
)
from quarterbook.functions.text import cleaned, extract_digits
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.rules.validation import with_cnpj_check
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows


def audit_cnpj(*tables: DataFrame) -> DataFrame:
    """Count, validate and format each distinct raw CNPJ, and apply every length policy to it."""
    raw_cnpj_counts = (
        reduce(
            DataFrame.union,
            (table.select(col("cnpj").alias("raw_cnpj")) for table in tables),
        )
        .dropna()
        .groupBy("raw_cnpj")
        .agg(count("*").alias("occurrences"))
    )
    return with_cnpj_check(raw_cnpj_counts, extract_digits("raw_cnpj")).select(
        *raw_cnpj_counts.columns,
        padded_cnpj("raw_cnpj").alias("padded_cnpj"),
        fitted_cnpj("raw_cnpj").alias("fitted_cnpj"),
        strict_cnpj("raw_cnpj").alias("strict_cnpj"),
        "expected_digits",
        col("valid_cnpj").alias("is_valid"),
        format_cnpj("raw_cnpj").alias("display_cnpj"),
    )


def _normalized_name() -> Column:
    return lower(cleaned("razao_social")).alias("name")


def _single_edit_candidates(invalid_cnpjs: DataFrame) -> DataFrame:
    """Generate valid CNPJs from each ``bad_cnpj`` by substituting or deleting one digit."""
    length = F.length("bad_cnpj")
    replacements = when(length == CNPJ_LENGTH, lit(list("0123456789"))).when(
        length == CNPJ_LENGTH + 1, lit([""])
    )
    candidates = (
        spread(invalid_cnpjs, "bad_cnpj")
        .withColumn("substitute", explode(replacements))
        .withColumn("at", explode(sequence(lit(1), length)))
        .withColumn("candidate_cnpj", overlay("bad_cnpj", "substitute", "at", 1))
    )
    return (
        with_cnpj_check(candidates, "candidate_cnpj")
        .filter("valid_cnpj")
        .select("bad_cnpj", "candidate_cnpj", "row_count")
        .distinct()
    )


def suggest_cnpj_repairs(imports: DataFrame, operators: DataFrame) -> DataFrame:
    """Match invalid CNPJs to registered ones at edit distance 1 and flag matching names.

    Each CNPJ has at most 140 single-edit candidates. Check digit validation reduces these to
    about one before the join with the registered operators.
    """
    padded = with_columns_evaluated_once(imports, bad_cnpj=padded_cnpj("cnpj")).dropna(
        subset="bad_cnpj"
    )
    invalid_by_name = checkpoint_rows(
        with_cnpj_check(padded, "bad_cnpj")
        .filter(~col("valid_cnpj"))
        .groupBy("bad_cnpj", _normalized_name())
        .agg(count("*").alias("named_rows"))
    )
    invalid_cnpjs = invalid_by_name.groupBy("bad_cnpj").agg(
        F.sum("named_rows").alias("row_count")
    )
    registered = operators.select(
        col("cnpj").alias("candidate_cnpj"), _normalized_name()
    )
    return (
        _single_edit_candidates(invalid_cnpjs)
        .join(registered, "candidate_cnpj")
        .join(invalid_by_name, ["bad_cnpj", "name"], "left")
        .withColumn("same_name", isnotnull("named_rows"))
        .select("bad_cnpj", "candidate_cnpj", "row_count", "same_name")
    )


def run_audit_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every distinct raw CNPJ in the expense and registry files."""
    imports = read_table(spark, data_dir, "expense_imports")
    return audit_cnpj(imports, read_table(spark, data_dir, "registry_rows"))


def run_suggest_cnpj_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered operators as likely matches for CNPJs rejected because of a typo."""
    imports = read_table(spark, data_dir, "expense_imports")
    return suggest_cnpj_repairs(
        imports, read_table(spark, data_dir, "stored_operators")
    )
