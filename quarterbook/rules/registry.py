"""Operator registry rules: identify filers, enrich expenses and merge new editions.

The registry file has duplicate registrations and tax ids. Deduplication always keeps the first row
in file order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, nullif, struct

from quarterbook.functions.cnpj import fitted_cnpj, padded_cnpj, strict_cnpj
from quarterbook.functions.text import cleaned, empty_if_null, registration_key, trimmed
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.timelines import LastValue, choose_look_back_strategy
from quarterbook.rules.screening import filter_accepted, validate_operators
from quarterbook.schemas import OPERATORS, PROFILE_COLUMNS
from quarterbook.storage.workspace import materialized

_ENRICHMENT_COLUMNS = ("registro_ans", "modalidade", "uf")


def build_identity_lookup(registry: DataFrame) -> DataFrame:
    """Map each ``reg_ans`` to its ``cnpj`` and name. A tax id with no digits becomes null."""
    keyed = registry.select(
        registration_key("registro_ans").alias("reg_ans"),
        "row_id",
        "cnpj",
        "razao_social",
    )
    return keep_first(keyed.dropna(subset="reg_ans"), ["reg_ans"], "row_id").select(
        "reg_ans",
        fitted_cnpj("cnpj").alias("cnpj"),
        empty_if_null(trimmed("razao_social")).alias("razao_social"),
    )


def enrich(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Join registration, category and state on the padded tax id, defaulting to empty strings.

    No rows are dropped or duplicated. ``matched`` flags whether the tax id is in the registry.
    """
    keyed = registry.select(
        padded_cnpj("cnpj").alias("cnpj"), "row_id", *_ENRICHMENT_COLUMNS
    )
    profiles = keep_first(keyed.dropna(subset="cnpj"), ["cnpj"], "row_id").select(
        "cnpj", *_ENRICHMENT_COLUMNS, lit(True).alias("matched")
    )
    return (
        join_dimension(
            expenses.withColumn("cnpj", padded_cnpj("cnpj")), profiles, ["cnpj"]
        )
        .fillna("", list(_ENRICHMENT_COLUMNS))
        .fillna(False, "matched")
        .select(*expenses.columns, *_ENRICHMENT_COLUMNS, "matched")
    )


def with_profile(df: DataFrame, operators: DataFrame, *columns: str) -> DataFrame:
    """Join stored operator columns on the exact tax id. Null or unmatched values become empty."""
    return join_dimension(df, operators.select("cnpj", *columns), ["cnpj"]).fillna(
        "", list(columns)
    )


def storable_operators(registry: DataFrame) -> DataFrame:
    """Return the cleaned, valid rows, deduplicated by tax id and then by registration."""
    deduped_by_cnpj = keep_first(
        filter_accepted(validate_operators(registry)), ["cnpj"], "row_id"
    )
    return keep_first(deduped_by_cnpj, ["registro_ans"], "row_id")


def with_registration_holder(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``held_by``: the stored tax id holding the row's registration, if it is a different one."""
    holders = stored.select("registro_ans", col("cnpj").alias("held_by"))
    return incoming.join(holders, "registro_ans", "left").withColumn(
        "held_by", nullif("held_by", "cnpj")
    )


def upsert_operators(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole rows by tax id. Incoming nulls overwrite stored values; no rows are deleted."""
    unchanged = stored.join(incoming.select("cnpj"), "cnpj", "left_anti")
    return unchanged.unionByName(incoming.select(*OPERATORS))


def registry_history(editions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each tax id, with a new version for each profile change.

    Rows are deduplicated first, so a tax id's timeline has one row per edition.
    """
    profiles = editions.select(
        strict_cnpj("cnpj").alias("cnpj"),
        col("published_at").alias("valid_from"),
        "row_id",
        struct(*(cleaned(name).alias(name) for name in PROFILE_COLUMNS)).alias(
            "profile"
        ),
    ).dropna(subset=["cnpj", "valid_from"])
    deduped = materialized(
        keep_first(profiles, ["cnpj", "valid_from"], "row_id").drop("row_id")
    )
    look_back = choose_look_back_strategy(deduped, "cnpj")
    with_previous = look_back(
        deduped, "cnpj", ["valid_from"], before=LastValue(col("profile"))
    )
    changes = with_previous.filter(~col("profile").eqNullSafe(col("before"))).drop(
        "before"
    )
    newest_first = [desc("valid_from")]
    versions = look_back(
        changes, "cnpj", newest_first, valid_to=LastValue(col("valid_from"))
    )
    return versions.select("cnpj", "valid_from", "valid_to", "profile.*")
