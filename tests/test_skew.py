"""Tests that skew-handling operators match plain windows and joins with balanced partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from colsieve.bounded import collect_bounded, iter_batches
from colsieve.operators.running import with_running_aggregate, with_position
from colsieve.operators.skew import salted_lookup, with_group_totals
from tests.helpers import collect_sorted_tuples

N_ROWS = 30_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and partition coalescing, which hide skew on small test data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def rows(spark, as_on_a_cluster):
    skewed_key_expr = "if(id % 2 = 0, 0, id % 999) AS key"
    return spark.range(N_ROWS).selectExpr("id", skewed_key_expr, "hash(id) % 50 AS x")


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / N_ROWS


def test_group_totals_match_a_window(rows):
    actual_df = with_group_totals(rows, ["key"], {"total": F.sum("x")}, col("id"))
    expected_df = rows.withColumn("total", F.sum("x").over(Window.partitionBy("key")))
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert largest_task_share(actual_df) < 0.2 < 0.5 < largest_task_share(expected_df)


def test_salted_lookup_matches_a_left_join(rows):
    key_shares_df = (
        rows.where("key <> 7").groupBy("key").agg((count("*") / N_ROWS).alias("share"))
    )
    lookup_df = key_shares_df.withColumn("code", col("key") * 2)
    joined_df = salted_lookup(rows, lookup_df, "key", "share", col("id"))
    assert collect_sorted_tuples(joined_df, "id", "code") == collect_sorted_tuples(
        rows.join(lookup_df, "key", "left"), "id", "code"
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_blockwise_running_aggregate_matches_a_window(rows, aggregate):
    rows = rows.withColumn("id", col("id") - 1000)
    actual_df = with_running_aggregate(
        rows, ["key"], "id", col("x"), aggregate, block_bits=6
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_agg = aggregate("x").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select("id", preceding_agg, aggregate("x").over(window))
    assert collect_sorted_tuples(
        actual_df, "id", "before", "through"
    ) == collect_sorted_tuples(expected_df)
    assert largest_task_share(actual_df) < 0.2


def test_positions_increase_in_sort_order_across_partitions(rows):
    ordered_rows = collect_sorted_tuples(
        with_position(rows, ["key", "id"], "position"), "position", "key", "id"
    )
    assert [row[1:] for row in ordered_rows] == collect_sorted_tuples(rows, "key", "id")
    assert len({row[0] for row in ordered_rows}) == N_ROWS


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_iter_batches_yields_all_rows(spark):
    batches = iter_batches(spark.range(5), 2)
    assert [[row.id for row in batch] for batch in batches] == [[0, 1], [2, 3], [4]]
