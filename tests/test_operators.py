"""Tests for salted joins, ranking, quantiles, summaries, tiling and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from perkwise.operators import components, quantiles, ranking, skew, summaries, tiles
from perkwise.sources.sinks import create_local_df
from tests.support.expected import assert_same_rows


@pytest.fixture(scope="module")
def skewed_facts(shuffling_spark):
    """Return a fact table where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return shuffling_spark.range(60_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(shuffling_spark, skewed_facts, how):
    dimension_df = shuffling_spark.range(500).selectExpr(
        "id AS key", "id * 2 AS detail"
    )
    hot_keys = skew.HotKeys.find(skewed_facts.select("key"), about_rows=60_000)
    joined_df = skew.salted_join(
        skewed_facts, "key", [dimension_df], hot_keys, how, spread_by="id"
    )
    assert len(hot_keys.hashes["key"]) == 1
    assert_same_rows(
        joined_df.toArrow(), skewed_facts.join(dimension_df, "key", how).toArrow()
    )


def test_salting_balances_partitions(skewed_facts):
    non_null_df = skewed_facts.dropna()
    hot_keys = skew.HotKeys.find(non_null_df.select("key"), about_rows=40_000)
    salted_df = hot_keys.split(non_null_df, "key", "id").repartition(
        8, *hot_keys.salted("key")
    )
    sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1.5 * np.mean(sizes)


def test_uniform_distribution_has_no_hot_keys(spark):
    keys_df = spark.range(20_000).selectExpr(
        "id % 400 AS key", "bigint(NULL) AS absent"
    )
    assert skew.HotKeys.find(keys_df, about_rows=20_000).hashes == {
        "key": [],
        "absent": [],
    }


def test_row_numbers_and_running_totals_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = session.range(1000).select(xxhash64("id").alias("key"))
    rows = sorted(ranking.with_global_row_number(keys_df, "key").collect())
    assert [row.number for row in rows] == list(range(1000))
    totals_df = ranking.with_running_total(
        keys_df.withColumn("weight", lit(2)), "key", "weight", "total"
    )
    assert [row.total for row in sorted(totals_df.collect())] == list(range(2, 2001, 2))


def test_most_frequent_skips_null_and_breaks_ties_by_code_point(spark):
    rows = [(None, 9), ("\U0001f600", 2), ("～", 2), ("a", 1)]
    counts_df = create_local_df(spark, rows, "value string, holders bigint")
    assert counts_df.agg(ranking.most_frequent("value", "holders")).first()[0] == "～"


@pytest.mark.parametrize("bins", [4, quantiles.BINS_PER_ZOOM])
def test_exact_quantiles_match_numpy(spark, monkeypatch, bins):
    monkeypatch.setattr(quantiles, "BINS_PER_ZOOM", bins)
    rng = np.random.default_rng(0)
    columns = {
        "both_signs": rng.normal(size=3001),
        "narrow": 1e9 + rng.random(3001),
        "mostly_equal": np.where(rng.random(3001) < 0.7, 0.1, rng.random(3001)),
        "vast": np.exp(rng.normal(200, 100, 3001)),
    }
    quantile_specs = [
        (name, level) for name in columns for level in (0, 0.25, 1 / 3, 0.5, 0.9, 1)
    ]
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pa.table(columns)), quantile_specs
    )
    expected = {
        (name, level): np.quantile(columns[name], level)
        for name, level in quantile_specs
    }
    assert actual == pytest.approx(expected, rel=1e-13)


def test_quantiles_handle_small_inputs_and_reject_invalid_levels(spark):
    rows = [(1, 5, None), (2, None, None), (4, None, None)]
    df = create_local_df(spark, rows, "a int, b int, c int")
    actual = quantiles.exact_quantiles(df, [(name, 0.75) for name in "abc"])
    assert list(actual.values()) == [3, 5, None]
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_quantiles(df, [("a", 75)])


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = create_local_df(spark, [[1e12 + delta] for delta in (0, 1, 1, 2)], "x double")
    stats = summaries.describe_numeric_columns(df).first()
    assert stats.std_value == pytest.approx(np.std([0, 1, 1, 2], ddof=1), rel=1e-12)


@pytest.mark.parametrize("values", [[-2, 0, 0, 3, 8], [4, 4], list(range(50))])
def test_histograms_match_numpy(spark, values):
    df = create_local_df(spark, zip(values), "x int")
    bins = sorted(summaries.histogram(df, "x", 10, "n").collect())
    counts, edges = np.histogram(values, 10)
    assert [row.n for row in bins] == list(counts)
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == pytest.approx(
        edges
    )


@pytest.mark.parametrize(("rows", "blocks"), [(100, 3), (2, 4)])
def test_tiles_cover_every_pair_once(spark, rows, blocks):
    def count_pairs(left, right):
        n_pairs = (
            len(left) * (len(left) - 1) // 2
            if left is right
            else len(left) * len(right)
        )
        return pa.table({"pairs": [n_pairs]})

    def count_total_pairs(left, right):
        return (
            tiles.map_tiles(left, right, count_pairs, "pairs bigint")
            .groupBy()
            .sum()
            .first()[0]
        )

    blocked_table = tiles.BlockedTable(spark.range(rows), "id", blocks)
    assert count_total_pairs(blocked_table, blocked_table) == rows * (rows - 1) // 2
    assert (
        count_total_pairs(blocked_table, tiles.BlockedTable(spark.range(7), "id", 2))
        == rows * 7
    )


@pytest.mark.parametrize(("right_blocks", "n_tiles"), [(None, 21), (4, 24)])
def test_each_task_processes_at_most_one_tile(spark, right_blocks, n_tiles):
    def get_task_info(left_block, right_block):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "is_half": [left_block is right_block],
            }
        )

    left = tiles.BlockedTable(spark.range(200), "id", 6)
    right = (
        tiles.BlockedTable(spark.range(100), "id", right_blocks)
        if right_blocks
        else left
    )
    actual = sorted(
        tiles.map_tiles(
            left, right, get_task_info, "task bigint, is_half boolean"
        ).collect()
    )
    assert len(actual) == len({tile.task for tile in actual}) == n_tiles
    assert actual == sorted(actual, key=lambda tile: tile.is_half)


def test_map_groups_splits_large_group_and_replicates_shared_rows(spark):
    def count_rows(block, shared_rows):
        return pa.table({"rows": [len(block)], "shared": [len(shared_rows)]})

    group_df, shared_df = (
        spark.range(size).selectExpr("id", "0 AS key") for size in (100_000, 3)
    )
    block_sizes = tiles.map_groups(
        group_df, shared_df, "key", count_rows, "rows bigint, shared bigint"
    ).toPandas()
    assert block_sizes.rows.sum() == 100_000 and set(block_sizes.shared) == {3}
    assert block_sizes.rows.max() < 20_000


def test_connected_components_handles_long_chains_and_star_graphs(
    shuffling_spark, monkeypatch
):
    # Tiny batches prevent tasks from resolving components locally; a low row threshold enables salting.
    monkeypatch.setattr(components, "CONTRACTED_BATCHES", 1)
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(0)
    chain = rng.sample(range(-20, 60), 80)
    star = range(100, 160)
    edges = [*zip(chain, chain[1:]), *((node, star[-1]) for node in star), (500, 500)]
    rng.shuffle(edges)
    actual = components.connected_components(
        create_local_df(session, edges, "a int, b int")
    ).collect()
    expected = [
        (node, min(nodes))
        for nodes in (chain, star)
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
