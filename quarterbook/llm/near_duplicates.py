"""Group near-duplicate documents using b-bit MinHash.

Documents that share an LSH bucket are candidate pairs. Packed signatures filter out most dissimilar
pairs, and the rest are verified against the full shingle sets. Groups are the connected components
of the verified edges, so pairs that are already connected can be skipped. This keeps the cost
linear for a large group of duplicates:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each document is compared with the most central document that it shares a bucket with. Those that
   match form that centre's cluster.
3. Only buckets that span multiple clusters are searched further: small ones pairwise, and the rest
   with :mod:`quarterbook.llm.crowded_buckets`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from quarterbook.llm import minhash
from quarterbook.llm.crowded_buckets import generate_candidate_pairs
from quarterbook.llm.frames import row_key, broadcast_if_small, temp_column_name
from quarterbook.llm.inputs import read_corpus
from quarterbook.operators.components import connected_components
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_dimension
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

MIN_SIMILARITY_PERCENT = 85
# These two thresholds only affect the search strategy, not the results.
_SMALL_BUCKET_SIZE = 4
_LARGE_CLUSTER_SIZE = 100
_COMPARISON_COLUMNS = ("signature", "text")

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x20\\x09-\\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(DISTINCT shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= {MIN_SIMILARITY_PERCENT} * (a.n + b.n - shared.n)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def _verify_pairs(pairs: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs that are similar by ``signature`` and ``text``.

    Text is shuffled only for pairs that pass the signature estimate. ``other_id`` can be heavily
    skewed; ``docs`` is materialized, so adaptive query execution can split the skewed joins.
    """
    signatures, texts = (
        docs.select("doc_id", name).toDF("other_id", f"other_{name}")
        for name in _COMPARISON_COLUMNS
    )
    estimate = minhash.estimated_similarity("signature", "other_signature")
    return materialized(
        pairs.join(signatures, "other_id")
        .join(docs, "doc_id")
        .filter(estimate >= minhash.estimate_lower_bound(min_percent / 100))
        .join(texts, "other_id")
        .filter(minhash.are_similar("text", "other_text", min_percent))
        .select("doc_id", "other_id")
    )


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Return the ``buckets`` each ``doc_id`` shares with others, each with its member ``count``."""
    shared = members.groupBy("bucket").count().filter(col("count") > 1)
    buckets = collect_list(struct("bucket", "count")).alias("buckets")
    return (
        join_dimension(members, shared, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(buckets)
    )


def _pair_with_centres(candidates: DataFrame) -> DataFrame:
    """Pair each document with the most central one in its buckets, ranked by total bucket size."""
    centrality = aggregate(
        "buckets.count", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    ranked = candidates.select("buckets", struct(centrality, "doc_id").alias("rank"))
    members = ranked.select("rank", explode("buckets.bucket").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.max("rank").alias("centre"))
    return (
        join_dimension(members, centres, ["bucket"], "inner")
        .groupBy("rank.doc_id")
        .agg(F.max("centre")["doc_id"].alias("other_id"))
        .filter(col("doc_id") != col("other_id"))
    )


def _link_to_cluster_centres(
    candidates: DataFrame, docs: DataFrame, min_percent: int
) -> DataFrame:
    """Return at most one edge per ``doc_id``, linking it to its cluster centre.

    Many documents that fail to match one centre may be duplicates of another, so unmatched
    documents are reclustered among themselves for as long as that produces large clusters.
    """

    def has_large_cluster(pairs: DataFrame) -> bool:
        max_size = pairs.groupBy("other_id").count().agg(F.max("count")).first()[0]
        return (max_size or 0) > _LARGE_CLUSTER_SIZE

    edge_dfs = []
    while True:
        pairs = materialized(_pair_with_centres(candidates))
        edge_dfs.append(_verify_pairs(pairs, docs, min_percent))
        rejected_pairs = pairs.join(edge_dfs[-1], "doc_id", "left_anti")
        if (
            len(edge_dfs) > 1 and not has_large_cluster(edge_dfs[-1])
        ) or not has_large_cluster(rejected_pairs):
            return reduce(DataFrame.union, edge_dfs)
        unmatched = candidates.join(rejected_pairs, "doc_id", "left_semi")
        members = unmatched.select("doc_id", explode("buckets.bucket").alias("bucket"))
        candidates = materialized(_shared_buckets(members))


def _link_across_clusters(
    candidates: DataFrame, centre_edges: DataFrame, docs: DataFrame, min_percent: int
) -> DataFrame:
    """Return enough edges to connect all clusters that contain similar documents.

    A document with no edge to a centre is treated as its own cluster.
    """
    cluster_id = coalesce("other_id", "doc_id").alias("circle")
    with_centres = candidates.join(centre_edges, "doc_id", "left")
    members = with_centres.select("doc_id", cluster_id, inline("buckets"))
    is_mixed = (F.min("circle") < F.max("circle")).alias("is_mixed")
    mixed_buckets = members.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    is_small = col("count") <= _SMALL_BUCKET_SIZE
    unresolved = materialized(
        join_dimension(members, mixed_buckets, ["bucket"], "left_semi")
        .groupBy("doc_id", "circle")
        .agg(
            bool_or(~is_small).alias("crowded"),
            collect_list(when(is_small, col("bucket"))).alias("bucket"),
        )
    )

    left = unresolved.withColumn("bucket", explode("bucket"))
    right = left.toDF("other_id", "other_circle", "other_crowded", "bucket")
    both_crowded = col("crowded") & col("other_crowded")
    needs_comparison = (col("circle") < col("other_circle")) & ~both_crowded
    id_cols = ("doc_id", "other_id")
    pairs = left.join(right, "bucket").filter(needs_comparison).select(*id_cols)
    edge_dfs = []

    def verify_and_record(pairs: DataFrame) -> DataFrame:
        edge_dfs.append(_verify_pairs(pairs, docs, min_percent))
        return edge_dfs[-1]

    if not (crowded_docs := unresolved.filter("crowded")).isEmpty():
        pairs = pairs.union(
            generate_candidate_pairs(
                docs.join(crowded_docs, "doc_id"), min_percent, verify_and_record
            )
        )
    verify_and_record(
        pairs.select(greatest(*id_cols), least(*id_cols)).toDF(*id_cols).distinct()
    )
    return reduce(DataFrame.union, edge_dfs)


def _find_component_roots(
    distinct_sketches: DataFrame, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Return each linked ``node`` with its component ``root``, given deduplicated sketches."""
    members = distinct_sketches.select("doc_id", explode("buckets").alias("bucket"))
    signatures = distinct_sketches.select("doc_id", "row_key", "signature")
    candidates = materialized(_shared_buckets(members).join(signatures, "doc_id"))
    with_texts = texts.join(broadcast_if_small(candidates.drop("buckets")), "row_key")
    docs = materialized(
        with_texts.select("doc_id", *_COMPARISON_COLUMNS).dropDuplicates(["doc_id"])
    )

    centre_edges = _link_to_cluster_centres(candidates, docs, min_percent)
    cross_cluster_edges = _link_across_clusters(
        candidates, centre_edges, docs, min_percent
    )
    return connected_components(centre_edges.union(cross_cluster_edges))


def _assign_components(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each id's selected ``row_key``, ``n_rows``, ``n_shingles`` and ``component_id``."""
    if not 80 <= min_percent <= 100:
        raise ValueError("the bands are laid out for a min_percent from 80 to 100")
    texts = docs.select(row_key().alias("row_key"), "text")
    sketched = texts.select("row_key", minhash.sketch("text").alias("sketch"))
    sketches = materialized(sketched.select("row_key", "sketch.*"))

    def deduplicate_by_id(*columns: str) -> DataFrame:
        largest_version = F.max(
            struct("n_shingles", "row_key", "set_hash", *columns)
        ).alias("version")
        by_id = sketches.groupBy("row_key.doc_id").agg(
            largest_version, count("*").alias("n_rows")
        )
        return by_id.select("doc_id", "n_rows", "version.*")

    eligible = (
        deduplicate_by_id("signature", "buckets")
        .dropna(subset="doc_id")
        .filter("n_shingles > 0")
    )
    distinct_sketches = materialized(keep_first(eligible, ["set_hash"], "doc_id"))
    roots = _find_component_roots(distinct_sketches, texts, min_percent)
    roots_by_set = distinct_sketches.select(
        "set_hash", col("doc_id").alias("node")
    ).join(roots, "node", "left")
    component = when(col("doc_id").isNotNull(), coalesce("root", "node", "doc_id"))
    return join_dimension(deduplicate_by_id(), roots_by_set, ["set_hash"]).select(
        "doc_id", "row_key", "n_rows", "n_shingles", component.alias("component_id")
    )


def group_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and that
    document is the one kept. Null texts and texts without words have no shingles and are never
    linked.

    Rows with the same id count as one document, using the text with the most shingles and breaking
    ties by hash. Rows with a null id are indistinguishable, so they are never linked and collapse
    into one kept row with a null component. Long texts are never truncated, other columns are
    ignored, and empty input produces an empty result.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    columns = ("doc_id", "n_shingles", "component_id", is_kept)
    return materialize_with_cleanup(
        lambda: _assign_components(docs, min_percent).select(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return one full row for each document that :func:`group_near_duplicates` keeps.

    All rows with a null id are retained, as are null and empty texts. All columns pass through
    unchanged regardless of name, and empty input produces an empty result.
    """
    key_col = temp_column_name()
    row_col = temp_column_name()
    is_kept = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    affected = materialize_with_cleanup(
        lambda: _assign_components(docs, min_percent).filter(
            ~is_kept | has_duplicate_id
        )
    )
    affected_ids = broadcast_if_small(affected.select(col("doc_id").alias(key_col)))
    unaffected = docs.join(affected_ids, col("doc_id") == col(key_col), "left_anti")
    kept_keys = affected.filter(is_kept).select(col("row_key").alias(key_col))
    if kept_keys.isEmpty():
        return unaffected
    rows = docs.select(row_key().alias(key_col), struct("*").alias(row_col))
    first_row = min_by(row_col, col(row_col).cast("string")).alias(row_col)
    deduped = (
        rows.join(broadcast_if_small(kept_keys), key_col)
        .groupBy(key_col)
        .agg(first_row)
    )
    return unaffected.union(deduped.select(f"{row_col}.*"))


def run_group_near_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Assign documents to near-duplicate groups and mark each group's smallest id as kept."""
    return group_near_duplicates(read_corpus(spark, data_dir), min_percent)
