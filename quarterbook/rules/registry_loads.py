"""Evaluate a series of registry loads, each against the table state left by the previous ones.

Whether a row is refused depends on earlier loads only through which tax id holds each registration.
So instead of rewriting the table once per load, all loads are evaluated on timelines, one per tax
id and one per registration. Each load is first deduplicated by key, so the number of loads bounds
the length of a timeline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from quarterbook.operators.dedup import keep_first
from quarterbook.operators.timelines import (
    LastValue,
    LookBack,
    RunningSum,
    choose_look_back_strategy,
)
from quarterbook.rules.registry import upsert_operators
from quarterbook.rules.screening import filter_accepted, validate_operators
from quarterbook.schemas import OPERATORS, PROFILE_COLUMNS
from quarterbook.storage.workspace import discard, materialized

_CLAIM_COLUMNS = ("row_id", "published_at", "cnpj", "registro_ans")
# Stored rows have a null timestamp, so they sort first.
_TIME_ORDER = ("published_at",)


def _reevaluate_claims(claims: DataFrame, look_back: LookBack) -> DataFrame:
    """Re-evaluate each registration claim, assuming earlier claims' current results are correct."""
    is_accepted = isnull("held_by")
    with_previous = look_back(
        claims,
        "cnpj",
        _TIME_ORDER,
        before=LastValue(when(is_accepted, col("registro_ans"))),
    )
    registration_changed = ~col("registro_ans").eqNullSafe(col("before"))

    def build_event(registration_col: str, delta: int, condition: Column) -> Column:
        key = when(condition, col(registration_col))
        return struct(key.alias("registration"), lit(delta).alias("change"))

    events = array(
        build_event("registro_ans", 0, lit(True)),
        build_event("registro_ans", 1, is_accepted & registration_changed),
        build_event("before", -1, is_accepted & registration_changed),
    )
    with_holders = look_back(
        with_previous.select("*", inline(events)).dropna(subset="registration"),
        "registration",
        # Within a load, conflict checks (0) sort before acquisitions (+1) and releases (-1).
        [*_TIME_ORDER, F.abs("change")],
        holders=RunningSum(col("change")),
        holder=LastValue(when(col("change") > 0, col("cnpj"))),
    )
    other_holder = when(
        col("holders") > (~registration_changed).cast("int"), col("holder")
    )
    return (
        with_holders.withColumns(
            {"held_by": other_holder, "overturned": isnull(other_holder) != is_accepted}
        )
        .filter(col("change") == 0)
        .select(*_CLAIM_COLUMNS, "held_by", "overturned")
    )


def _find_registration_conflicts(history: DataFrame, look_back: LookBack) -> DataFrame:
    """Find the claims to a registration that another tax id, ``held_by``, holds at that time.

    A refused tax id keeps its old registration, which may cause a later refusal, so evaluation
    iterates to a fixed point. Each iteration resolves at least one more load, and covers only the
    tax ids that ever compete for a registration.
    """
    claims = history.select(*_CLAIM_COLUMNS)
    claimant_counts = claims.groupBy("registro_ans").agg(
        count_distinct("cnpj").alias("claimants")
    )
    competing_cnpjs = claims.join(
        claimant_counts.filter("claimants > 1"), "registro_ans", "left_semi"
    ).select("cnpj")
    candidates = claims.join(competing_cnpjs, "cnpj", "left_semi")
    evaluated = materialized(
        _reevaluate_claims(candidates.withColumn("held_by", lit(None)), look_back)
    )
    while not evaluated.filter("overturned").isEmpty():
        previous = evaluated
        evaluated = materialized(_reevaluate_claims(evaluated, look_back))
        discard(previous)
    return evaluated.dropna(subset="held_by").select("cnpj", "row_id", "held_by")


def compute_load_outcomes(stored: DataFrame, editions: DataFrame) -> DataFrame:
    """Return each distinct edition row, cleaned, with its ``raw`` values and its ``outcome``.

    Each ``published_at`` is one load, and loads apply oldest first. A row is ``unusable`` if it
    fails validation (see ``reason``); ``repeated`` if it duplicates an earlier row of its load by
    tax id or, among the remaining rows, by registration; ``refused`` if that registration is
    ``held_by`` another tax id just before the load; and otherwise ``inserted``, ``unchanged`` or
    ``updated``.
    """
    reason = when(isnull("published_at"), "undated").otherwise(col("reason"))
    validated = validate_operators(editions.dropDuplicates(["row_id"])).withColumn(
        "reason", reason
    )
    validated = materialized(validated)
    deduped_by_cnpj = keep_first(
        filter_accepted(validated), ["published_at", "cnpj"], "row_id"
    )
    claims = keep_first(deduped_by_cnpj, ["published_at", "registro_ans"], "row_id")
    history = materialized(claims.unionByName(stored, allowMissingColumns=True))

    look_back = choose_look_back_strategy(history, "cnpj", "registro_ans")
    is_accepted = isnull("held_by")
    profile = struct(*PROFILE_COLUMNS)
    outcome = (
        when(~is_accepted, "refused")
        .when(isnull("before"), "inserted")
        .when(col("before") == profile, "unchanged")
        .otherwise("updated")
    )
    # Stored rows have a null row id; without the tax id in the join key they would skew one task.
    with_conflicts = history.join(
        _find_registration_conflicts(history, look_back), ["cnpj", "row_id"], "left"
    )
    with_previous = look_back(
        with_conflicts,
        "cnpj",
        _TIME_ORDER,
        before=LastValue(when(is_accepted, profile)),
    )
    evaluated = with_previous.withColumn("outcome", outcome)
    fallback_outcome = when(isnull("reason"), "repeated").otherwise("unusable")
    outcomes = evaluated.select("row_id", "outcome", "held_by").dropna(subset="row_id")
    all_rows = validated.join(outcomes, "row_id", "left")
    return all_rows.withColumn("outcome", coalesce("outcome", fallback_outcome))


def apply_loads(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert each tax id's latest inserted or updated row into the stored operators."""
    changes = outcomes.filter(col("outcome").isin("inserted", "updated"))
    versions = changes.select("published_at", *OPERATORS)
    return upsert_operators(
        stored, keep_first(versions, ["cnpj"], -unix_micros("published_at"))
    )
