"""Test consecutive row numbering against a plain Python sort."""

from featuretable.operators.numbering import add_row_positions
from tests.support import assert_rows_equal, make_df


def test_groups_spanning_partitions_are_numbered_in_order(spark, small_tasks):
    rows = (
        [("hot", value * 7 % 500) for value in range(500)]
        + [("hot", 3)] * 300
        + [(None, 2), (None, None), ("a", 1)]
    )
    groups = {
        group: sorted(
            (value for key, value in rows if key == group),
            key=lambda value: (value is not None, value),
        )
        for group in ("hot", None, "a")
    }
    numbered_df = add_row_positions(
        make_df(spark, "group string, serial long", rows).repartition(3),
        ["serial"],
        ["group"],
    )
    assert numbered_df.columns == ["group", "serial", "position", "group_size"]
    assert_rows_equal(
        numbered_df,
        [
            (group, value, index, len(values))
            for group, values in groups.items()
            for index, value in enumerate(values)
        ],
    )


def test_tied_rows_are_distributed_across_partitions(spark, small_tasks):
    numbered_df = add_row_positions(
        spark.range(4000).selectExpr("0 AS value"), ["value"]
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(range(4000))
    partition_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 1000


def test_overwrites_existing_positions_and_handles_empty_input(spark):
    df = make_df(spark, "`a.b` string, position int", [("y", 7), ("x", 9)])
    assert_rows_equal(add_row_positions(df, ["a.b"]), [("x", 0, 2), ("y", 1, 2)])
    assert add_row_positions(df.limit(0), ["a.b"]).isEmpty()
