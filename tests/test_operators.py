"""Check the generic operators against brute-force results, on skewed data and large-table plans."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    regexp_extract_all,
    spark_partition_id,
    when,
)

from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import join_dimension, join_as_of
from quarterbook.operators.ordering import with_running_sums, with_row_number
from quarterbook.operators.quantiles import lower_medians
from quarterbook.operators.sampling import stratified_sample
from quarterbook.operators.similarity import find_similar_pairs
from quarterbook.operators.substrings import find_substrings
from tests.helpers import executed_plans

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: 50% have key 0 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 1000)
    return spark.range(0, 30_000, numPartitions=10).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    dimension_df = spark.range(700).selectExpr("int(id) AS key", "hash(id) AS value")
    salted_df = join_dimension(skewed, dimension_df, ["key"], how)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(dimension_df, "key", how).collect()
    )


@pytest.mark.parametrize("input_partitions", [1, 10])
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, input_partitions):
    facts_df = skewed.repartition(input_partitions, "id")
    joined_df = join_dimension(
        facts_df, spark.range(1000).toDF("key"), ["key"], "inner"
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert len(hot_key_counts) > 1 and max(hot_key_counts.values()) <= 15_000 * 0.6


def test_as_of_join_returns_effective_value(spark):
    versions = [
        ("a", 10, "x"),
        ("a", 20, None),
        ("a", 30, "y"),
        ("a", None, "z"),
        ("b", 0, "w"),
    ]
    expected = {9: None, 10: "x", 19: "x", 25: None, 99: "y", None: None}
    joined_df = join_as_of(
        spark.createDataFrame(
            [("a", time) for time in expected], "key string, time int"
        ),
        spark.createDataFrame(versions, "key string, time int, value string"),
        "key",
        "time",
        "value",
    )
    assert dict(joined_df.select("time", "value").collect()) == expected


def test_row_numbers_follow_sort_order_across_range_partitions(skewed):
    numbered_df = with_row_number(skewed, [desc("id")], "serial", after=2**40)
    assert all(row.serial == 2**40 + 30_000 - row.id for row in numbered_df.collect())


def test_running_sums_split_hot_key_across_range_partitions(skewed):
    sum_exprs = {"position": lit(1), "total": col("id")}
    summed_df = with_running_sums(skewed.dropna(), ["id"], ["key"], **sum_exprs)
    groups = {}
    for row in sorted(summed_df.withColumn("task", spark_partition_id()).collect()):
        groups.setdefault(row.key, []).append(row)
    for rows in groups.values():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert [row.total for row in rows] == list(accumulate(row.id for row in rows))
    assert len({row.task for row in groups[0]}) >= 3
    rows_per_task = Counter(row.task for rows in groups.values() for row in rows)
    assert max(rows_per_task.values()) < 0.3 * rows_per_task.total()


def test_lower_medians_are_exact(spark):
    rng = random.Random(1)
    groups = [
        [5],
        [1, 2],
        [0] * 501 + [7] * 500,
        [rng.randrange(10**9) for _ in range(20_000)],
        [10**17 + cents for cents in range(11)],
    ]
    rows = [
        (i, Decimal(cents).scaleb(-2))
        for i, group in enumerate(groups)
        for cents in group
    ]
    df = spark.createDataFrame(rows, "period int, amount decimal(18,2)")
    medians = dict(lower_medians(df, ["period"], "amount", "median").collect())
    assert medians == {
        i: Decimal(median_low(group)).scaleb(-2) for i, group in enumerate(groups)
    }


def test_stratified_sample_is_exact_uniform_and_independent_of_partitioning(skewed):
    df = skewed.dropna()
    sample = stratified_sample(df, ["key"], "id", 20, seed=42).collect()
    stratum_sizes = dict(df.groupBy("key").count().collect())
    expected_counts = {key: -(-size // 20) for key, size in stratum_sizes.items()}
    assert Counter(row.key for row in sample) == expected_counts
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(stratum_sizes.values())
    )
    mean_percent_rank = sum(row.id for row in sample) / len(sample) / 30_000
    assert abs(mean_percent_rank - 0.5) < 1.5 / len(sample) ** 0.5

    repartitioned = stratified_sample(
        df.repartition(3), ["key"], "id", 20, seed=42
    ).collect()
    assert sorted(repartitioned) == sorted(sample)
    assert sorted(stratified_sample(df, ["key"], "id", 20, seed=1).collect()) != sorted(
        sample
    )


def test_find_substrings_returns_each_match_once(spark):
    rng = random.Random(2)

    def random_strings(count, max_length):
        lengths = (rng.randint(0, max_length) for _ in range(count))
        return ["".join(rng.choices("ab%\N{TOOTH}", k=length)) for length in lengths]

    texts = [*random_strings(60, 30), None]
    needles = [*random_strings(200, 7), None]
    matches_df = find_substrings(
        spark.createDataFrame(enumerate(texts), "id int, text string"),
        "id",
        "text",
        spark.createDataFrame(zip(needles), "needle string"),
    )
    expected = [
        (text_id, needle)
        for text_id, text in enumerate(texts)
        for needle in set(needles)
        if text and needle and needle in text
    ]
    assert sorted(matches_df.select("id", "needle").collect()) == sorted(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    cycle = [(5001, 5002), (5002, 5000), (5000, 5001), (5000, 5001), (9000, 9000)]
    edges_df = spark.createDataFrame([*pairwise(chain), *star, *cycle], "a int, b int")
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(1001, 1200), 2000], 1000)
        | dict.fromkeys([5001, 5002], 5000)
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


@pytest.mark.parametrize(
    ("at_least", "bucket_members"), [(0.8, 1024), (0.8, 8), (0.6, 16)]
)
def test_bucket_splitting_and_tiling_finds_all_similar_pairs(
    spark, at_least, bucket_members
):
    rng = random.Random(4)
    alphabet = "abcdefghijklmnopqrstuvwx"
    items = {"".join(rng.sample(alphabet, rng.randint(1, 14))) for _ in range(400)}
    near_duplicates = {
        "abcdefghijkl" + "".join(rng.sample(alphabet[12:], 2)) for _ in range(200)
    }
    items = sorted(items | near_duplicates | {""})
    tokens = regexp_extract_all("item", lit("."), 0)
    df = spark.createDataFrame(zip(items), "item string")

    scored_pairs = (
        (a, b, len({*a} & {*b}) / len({*a, *b})) for a, b in combinations(items, 2)
    )
    expected = [pair for pair in scored_pairs if pair[2] >= at_least]
    assert (
        sorted(find_similar_pairs(df, tokens, at_least, bucket_members).collect())
        == expected
    )


def test_buckets_that_fit_one_task_are_split_without_extra_shuffles(spark):
    rng = random.Random(5)
    alphabet = "abcdefghijklmnopqrstuvwx"
    items = sorted(
        {"".join(rng.sample(alphabet, rng.randint(2, 11))) for _ in range(6_000)}
    )
    tokens = regexp_extract_all("item", lit("."), 0)
    plan_counts = []
    for subset in (items[:50], items):
        with executed_plans(spark) as plans:
            df = spark.createDataFrame(zip(subset), "item string")
            actual = find_similar_pairs(df, tokens, 0.8).collect()
        plan_counts.append(len(plans))

    masks = [
        (item, sum(1 << alphabet.index(letter) for letter in item)) for item in items
    ]
    expected = [
        (a, b, similarity)
        for (a, x), (b, y) in combinations(masks, 2)
        if (similarity := (x & y).bit_count() / (x | y).bit_count()) >= 0.8
    ]
    assert sorted(actual) == expected and plan_counts[0] == plan_counts[1]
