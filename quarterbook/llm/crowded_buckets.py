"""Generate candidate pairs for MinHash buckets that are too large for all-pairs comparison.

No step drops a similar pair unless its documents are already in the same cluster (``circle``).

1. Prefix filtering: shingles that occur in the same documents are merged into one weighted token,
   and tokens are ordered globally, rarest first. If the first token two sets share comes late in
   either, their overlap cannot reach the threshold; see Xiao et al., "Efficient Similarity Joins
   for Near Duplicate Detection" (WWW 2008). Documents are therefore compared only within *cells*,
   which are blocks keyed by their prefix tokens.
2. Cell splitting: pages generated from one template still produce oversized cells. These are split
   recursively by the next token their documents must share, while that reduces the pair count.
3. Cluster merging: if many pairs remain, they are likely to match. Each document is compared with a
   few candidates, and the clusters this connects are merged so their pairs need no verification.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quarterbook.llm.frames import let
from quarterbook.llm.minhash import shingle_set
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import top_k_per_group
from quarterbook.storage.workspace import discard, materialized

# Performance tuning only: these affect the search strategy, not which matches are found.
_MAX_PAIRS_PER_DOC = 16
_MAX_SPLIT_PAIR_RATIO = 0.75
_MIN_TRIAL_LINK_RATE = 0.01
_INITIAL_TRIES = 4

_DOCUMENT_COLUMNS = ("doc_id", "circle", "size")


def _ranked_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's ``tokens`` that also occur in another cluster, most frequent first.

    An entry's ``rest`` is the cumulative shingle count up to and including that entry. The list
    starts with a zero-shingle sentinel that represents no further overlap.
    """
    shingle_sets = materialized(
        docs.select("doc_id", "circle", shingle_set("text").alias("shingles"))
    )
    size = F.size("shingles").cast("bigint").alias("size")
    postings = shingle_sets.select(
        "doc_id", "circle", size, explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("doc_id")).alias("token"),
        (F.min("circle") < F.max("circle")).alias("crosses"),
    )

    def run_end_encode(tokens: Column) -> Column:
        def make_entry(token: Column, run_end: Column) -> Column:
            return struct(token.alias("token"), run_end.cast("bigint").alias("rest"))

        def emit_if_run_end(token: Column, index: Column) -> Column:
            return when(
                ~token.eqNullSafe(get(tokens, index + 1)), make_entry(token, index + 1)
            )

        entries = array_compact(transform(tokens, emit_if_run_end))
        return concat(array(make_entry(lit(0).cast("bigint"), lit(0))), entries)

    by_frequency_desc = sort_array(collect_list(struct("holders", "token")), asc=False)
    shared = join_dimension(
        postings, shingle_stats.filter("crosses").drop("crosses"), ["shingle"], "inner"
    )
    tokens = let(by_frequency_desc["token"], run_end_encode).alias("tokens")
    ranked = materialized(shared.groupBy(*_DOCUMENT_COLUMNS).agg(tokens))
    discard(shingle_sets)
    return ranked


def _split_cells(members: DataFrame, min_percent: int) -> DataFrame:
    """Assign each cell member to one child cell per token that it could share next.

    A member's tokens before index ``at`` are still available to split on. ``most`` is an upper
    bound on its shingle overlap, and ``reach`` is the size of the largest set it could still match.
    """

    def make_child(entry: Column, index: Column) -> Column:
        max_overlap = col("most") - get("tokens", col("at") - 1)["rest"] + entry["rest"]
        max_size = (
            call_function("div", max_overlap * (100 + min_percent), lit(min_percent))
            - size
        )
        can_match = (
            (index < col("at"))
            & (100 * max_overlap >= min_percent * size)
            & (max_size >= min_size)
        )
        fields = dict(
            cell=xxhash64("cell", entry["token"]),
            at=index,
            most=max_overlap,
            reach=max_size,
        )
        return when(
            can_match, struct(*(value.alias(name) for name, value in fields.items()))
        )

    size = col("size")
    min_size = col("least_size")
    children = posexplode(array_compact(transform("tokens", make_child))).alias(
        "later", "option"
    )
    exploded = members.select(*_DOCUMENT_COLUMNS, col("cell").alias("parent"), children)
    return exploded.select(*_DOCUMENT_COLUMNS, "parent", "later", "option.*")


def _compute_cell_stats(members: DataFrame) -> DataFrame:
    """Return the cells that span multiple clusters, with an upper bound on their ``pairs``.

    Every cross-cluster pair has a member outside the largest cluster (``main_circle``), so that
    cluster is left off the probe side. This avoids self-joining a large group of duplicates.
    ``options`` estimates the member count after a split, and is null if no token is left to split on.
    """
    cluster_stats = members.groupBy("cell", "parent", "circle").agg(
        count("*").alias("members"),
        F.sum(when(col("at") > 0, col("later") + 1)).alias("options"),
        F.min("size").alias("least_size"),
    )
    n_probes = F.sum("members") - F.max("members")
    cells = cluster_stats.groupBy("cell", "parent").agg(
        F.max(struct("members", "circle"))["circle"].alias("main_circle"),
        (n_probes.cast("double") * F.sum("members")).alias("pairs"),
        F.sum("members").alias("members"),
        F.sum("options").alias("options"),
        F.min("least_size").alias("least_size"),
    )
    return materialized(cells.filter("pairs > 0"))


def _total_pairs(cells: DataFrame) -> float:
    return cells.agg(F.sum("pairs")).first()[0] or 0


def _split_large_cells(
    members: DataFrame, ranked: DataFrame, min_percent: int, pair_budget: int
) -> tuple[DataFrame, DataFrame]:
    """Split cells where it is cheaper than pairing and substantially reduces the pair count."""
    cells, finalized = _compute_cell_stats(members), []
    while _total_pairs(oversized := cells.filter("pairs > options")) > pair_budget:
        parents = join_dimension(
            members, oversized.select("cell", "least_size"), ["cell"], "inner"
        )
        with_tokens = parents.join(ranked.select("doc_id", "tokens"), "doc_id")
        children = materialized(_split_cells(with_tokens, min_percent))
        child_cells = _compute_cell_stats(children)
        child_pair_counts = child_cells.groupBy(col("parent").alias("cell")).agg(
            F.sum("pairs").alias("after")
        )
        reduces_pairs = zeroifnull("after") < _MAX_SPLIT_PAIR_RATIO * col("pairs")
        to_split = (
            oversized.join(child_pair_counts, "cell", "left")
            .filter(reduces_pairs)
            .select("cell")
        )
        finalized.append((members, cells.join(to_split, "cell", "left_anti")))
        members, cells = children, materialized(
            child_cells.join(to_split.toDF("parent"), "parent")
        )
    if not finalized:
        return members, cells
    members, cells = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*finalized, (members, cells))
    )
    cells = materialized(cells)
    return (
        materialized(
            join_dimension(members, cells.select("cell"), ["cell"], "left_semi")
        ),
        cells,
    )


def _probe_members(members: DataFrame, cells: DataFrame) -> DataFrame:
    return join_dimension(members, cells, ["cell"], "inner").filter(
        "circle <> main_circle"
    )


def _merge_with_leaders(
    members: DataFrame,
    cells: DataFrame,
    max_trials: int,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Compare each document with up to ``max_trials`` cell leaders and merge matching clusters.

    Returns the members with updated clusters, or None if the match rate is too low to save work.
    """
    main_clusters = cells.select("cell", "main_circle")
    main_members = join_dimension(members, main_clusters, ["cell"], "inner").filter(
        "circle = main_circle"
    )
    leader = max_by("doc_id", struct(col("reach") - col("size"), "doc_id"))
    leaders = main_members.groupBy("cell", "main_circle").agg(leader.alias("other_id"))
    candidates = _probe_members(members, materialized(leaders))
    pairs = candidates.groupBy("doc_id", "circle", "other_id", "main_circle").count()
    with_tiebreaker = pairs.withColumn("lot", xxhash64("doc_id", "other_id"))
    trials = materialized(
        top_k_per_group(with_tiebreaker, ["doc_id"], max_trials, "count", "lot")
    )
    matches = verify(trials.select("doc_id", "other_id"))
    if matches.count() < _MIN_TRIAL_LINK_RATE * trials.count():
        return None
    cluster_edges = trials.join(matches, ["doc_id", "other_id"]).select(
        "circle", "main_circle"
    )
    roots = connected_components(cluster_edges).toDF("circle", "root")
    merged = join_dimension(members, roots, ["circle"]).withColumn(
        "circle", coalesce("root", "circle")
    )
    return materialized(merged.drop("root"))


def generate_candidate_pairs(
    docs: DataFrame,
    min_percent: int,
    verify: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``doc_id``, ``other_id``) candidates covering all similar cross-cluster pairs.

    ``docs`` must have ``doc_id``, ``text`` and ``circle`` (the cluster id). Pairs may be duplicated,
    in either order. ``verify`` filters the pairs it receives to the similar ones. The caller must
    retain those matches, because pairs they connect are omitted from the result.
    """
    ranked = _ranked_tokens(docs)
    initial_bounds = {"at": F.size("tokens"), "most": element_at("tokens", -1)["rest"]}
    root_members = ranked.withColumns(
        {"cell": lit(0).cast("bigint"), "least_size": lit(0), **initial_bounds}
    )
    members = materialized(_split_cells(root_members, min_percent))
    max_trials = _INITIAL_TRIES
    pair_budget = _MAX_PAIRS_PER_DOC * ranked.count()
    members, cells = _split_large_cells(members, ranked, min_percent, pair_budget)
    # Run trial comparisons only while they cost a fraction of verifying all remaining pairs.
    while verify and _total_pairs(cells) > pair_budget * max_trials / _INITIAL_TRIES:
        if (merged := _merge_with_leaders(members, cells, max_trials, verify)) is None:
            break
        members = merged
        cells = _compute_cell_stats(merged)
        max_trials = 8 * max_trials

    sizes = members.groupBy("cell").agg(collect_set("size").alias("sizes"))
    cells_with_sizes = materialized(
        cells.select("cell", "main_circle").join(sizes, "cell")
    )
    eligible_sizes = F.filter("sizes", lambda size: size <= col("reach"))
    probes = _probe_members(members, cells_with_sizes).select(
        *_DOCUMENT_COLUMNS, "cell", explode(eligible_sizes).alias("other_size")
    )
    others = members.select(*_DOCUMENT_COLUMNS, "cell", "reach").withColumnsRenamed(
        {"doc_id": "other_id", "circle": "other_circle", "size": "other_size"}
    )
    is_candidate = (col("size") <= col("reach")) & (
        col("circle") != col("other_circle")
    )
    return (
        probes.join(others, ["cell", "other_size"])
        .filter(is_candidate)
        .select("doc_id", "other_id")
    )
