"""Registry audits for duplicate keys, changed records, similar names and linked tax ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from quarterbook.functions.cnpj import PLACEHOLDER_CNPJ, padded_cnpj
from quarterbook.functions.text import folded, registration_key, trigrams
from quarterbook.operators.components import connected_components
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.similarity import find_similar_pairs
from quarterbook.rules.screening import validate_operators
from quarterbook.rules.validation import with_cnpj_check
from quarterbook.schemas import OPERATORS, PROFILE_COLUMNS
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import materialized

MIN_NAME_SIMILARITY = 0.8


def _normalize_keys(registry: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        registry,
        registro_ans=registration_key("registro_ans"),
        cnpj=padded_cnpj("cnpj"),
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Find duplicate registrations and tax ids, with the kept row and the count of paired keys."""

    def build_key_struct(key_col: str, partner_col: str) -> Column:
        return struct(
            lit(key_col).alias("key_kind"),
            col(key_col).alias("key_value"),
            col(partner_col).alias("partner"),
        )

    key_structs = array(
        build_key_struct("registro_ans", "cnpj"),
        build_key_struct("cnpj", "registro_ans"),
    )
    return (
        _normalize_keys(registry)
        .select("row_id", inline(key_structs))
        .dropna(subset="key_value")
        .groupBy("key_kind", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("kept_row_id"),
            count_distinct("partner").alias("partner_count"),
        )
        .filter(col("row_count") > 1)
    )


def registry_changes(stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the tax ids that are ``added``, ``absent`` or ``changed`` in a registry file."""
    valid_rows = validate_operators(registry).dropna(subset=["cnpj", "registro_ans"])
    incoming = keep_first(valid_rows.select("row_id", *OPERATORS), ["cnpj"], "row_id")
    old, new = col("old"), col("new")
    diffs = (when(~old[name].eqNullSafe(new[name]), name) for name in PROFILE_COLUMNS)
    change = (
        when(old.isNull(), "added").when(new.isNull(), "absent").otherwise("changed")
    )
    changed_fields = when(col("change") == "changed", concat_ws(",", *diffs)).otherwise(
        ""
    )
    return (
        stored.select("cnpj", struct(*PROFILE_COLUMNS).alias("old"))
        .join(
            incoming.select("cnpj", struct(*PROFILE_COLUMNS).alias("new")),
            "cnpj",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change)
        .select("cnpj", "change", changed_fields.alias("changed_fields"))
    )


def similar_operator_names(
    *tables: DataFrame, at_least: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Return all pairs of normalized names whose trigram similarity is ``at_least`` or higher."""
    names = reduce(DataFrame.union, (table.select("razao_social") for table in tables))
    distinct_names = (
        names.dropna().select(folded("razao_social").alias("name")).distinct()
    )
    pairs = find_similar_pairs(materialized(distinct_names), trigrams("name"), at_least)
    return pairs.toDF("name_a", "name_b", "similarity")


def link_operator_identities(*tables: DataFrame) -> DataFrame:
    """Group valid tax ids into connected components linked by shared registrations.

    The all-zero placeholder has valid check digits but identifies no operator, so it is excluded.
    """
    key_pairs = reduce(
        DataFrame.union, (table.select("registro_ans", "cnpj") for table in tables)
    )
    links = materialized(
        with_cnpj_check(_normalize_keys(key_pairs).dropna().distinct())
        .filter(col("valid_cnpj") & (col("cnpj") != PLACEHOLDER_CNPJ))
        .select(*key_pairs.columns)
    )
    # Link each registration's tax ids to the smallest one (the anchor) to avoid building all pairs.
    anchors = links.groupBy("registro_ans").agg(F.min("cnpj").alias("anchor"))
    components = connected_components(
        join_dimension(links, anchors, ["registro_ans"]).select("cnpj", "anchor")
    )

    # Count each registration once, under its anchor tax id.
    members = materialized(
        links.select("cnpj", lit(0).alias("registrations"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy("cnpj")
        .agg(F.sum("registrations").alias("registrations"))
        .join(components.toDF("cnpj", "root"), "cnpj", "left")
        .select("cnpj", coalesce("root", "cnpj").alias("group_cnpj"), "registrations")
    )
    group_sizes = members.groupBy("group_cnpj").agg(
        count("*").alias("cnpj_count"),
        F.sum("registrations").alias("registration_count"),
    )
    return join_dimension(members, group_sizes, ["group_cnpj"]).select(
        "cnpj", *group_sizes.columns
    )


def run_registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations and tax ids that appear more than once in the registry file."""
    return registry_conflicts(read_table(spark, data_dir, "registry_rows"))


def run_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry file with the stored operators to find added, absent or changed ones."""
    stored = read_table(spark, data_dir, "stored_operators")
    return registry_changes(stored, read_table(spark, data_dir, "registry_rows"))


def run_similar_operator_names(
    spark: SparkSession, data_dir: str, at_least: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Find near-duplicate legal names, which the summary by name would group separately."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("registry_rows", "stored_operators")
    )
    return similar_operator_names(*tables, at_least=at_least)


def run_link_operator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tax ids that belong to one operator across all versions of the registry."""
    table_names = ("registry_rows", "registry_editions", "stored_operators")
    return link_operator_identities(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
