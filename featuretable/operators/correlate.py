"""Pairwise-complete Pearson correlations between the columns of a wide table or the series of a long table."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featuretable.functions.expressions import column, quoted, string_array_sql
from featuretable.operators.combine import union_all
from featuretable.operators.numbering import add_row_positions
from featuretable.operators.schema import columns_of_type
from featuretable.runtime import broadcast_if_small, materialize

# Maximum columns per tile. Each task processes a pair of tiles, so none of its matrices exceeds 8 MB.
TILE_COLUMNS = 500

# Approximate number of value pairs a task processes per chunk, and number of salt buckets for a tile pair's keys.
_PRODUCTS_AT_ONCE, _TILE_SHARES = 2**18, 64

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"
_RANGES_SCHEMA = "least_a double, least_b double, greatest_a double, greatest_b double"
_CORRELATION_SQL = """CASE WHEN varies AND squares_a > 0 AND squares_b > 0
    THEN IF(a = b, 1D, greatest(-1D, least(1D, products / sqrt(squares_a) / sqrt(squares_b))))
END AS correlation"""


def _partition_moments(
    df: DataFrame, left_tile: Sequence[int], right_tile: Sequence[int]
) -> DataFrame:
    """Reduce each partition to one row of moments per column pair across the two tiles, using matrix products.

    The map function is nested so that Spark serializes it by value and executors do not need this package installed.
    In every matrix, entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also present.
    """
    positions = sorted({*left_tile, *right_tile})
    names = df.columns
    width = len(positions)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, squares, products = np.zeros((4, width, width))
        minima = np.full((width, width), np.inf)
        maxima = np.full((width, width), -np.inf)
        for batch in batches:
            values = np.column_stack(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            is_present = ~np.isnan(values)
            weights = is_present.astype(float)
            column_means = np.nansum(values, axis=0) / np.maximum(
                weights.sum(axis=0), 1
            )
            centered = np.where(is_present, values - column_means, 0.0)

            # Merge the batch into the running moments (Chan, Golub and LeVeque, 1979).
            batch_n = weights.T @ weights
            offset = centered.T @ weights / np.maximum(batch_n, 1)
            delta = column_means[:, None] + offset - mean
            batch_fraction = batch_n / np.maximum(n + batch_n, 1)
            squares += (
                (centered**2).T @ weights
                - batch_n * offset**2
                + n * batch_fraction * delta**2
            )
            products += (
                centered.T @ centered
                - batch_n * offset * offset.T
                + n * batch_fraction * delta * delta.T
            )
            mean += batch_fraction * delta
            n += batch_n

            # Min and max detect constant columns exactly. Columns with the same null mask share one pass.
            columns_by_mask: dict[bytes, list[int]] = {}
            for b in range(width):
                columns_by_mask.setdefault(is_present[:, b].tobytes(), []).append(b)
            for group in columns_by_mask.values():
                rows = values[is_present[:, group[0]]]
                minima[:, group] = np.fmin(
                    minima[:, group], np.fmin.reduce(rows, initial=np.inf)[:, None]
                )
                maxima[:, group] = np.fmax(
                    maxima[:, group], np.fmax.reduce(rows, initial=-np.inf)[:, None]
                )

        a, b = np.array(positions, np.int32)[np.indices((width, width))]
        pair_mask = (a <= b) & np.isin(a, left_tile) & np.isin(b, right_tile)
        matrices = [
            a,
            b,
            n,
            mean,
            mean.T,
            squares,
            squares.T,
            products,
            minima,
            minima.T,
            maxima,
            maxima.T,
        ]
        yield pa.record_batch([matrix[pair_mask] for matrix in matrices], names=fields)

    schema = f"{_MOMENTS_SCHEMA}, {_RANGES_SCHEMA}"
    fields = [field.split()[0] for field in schema.split(", ")]
    return df.select([names[position] for position in positions]).mapInArrow(
        summarize_partition, schema
    )


def _merge_moments(partial_moments_df: DataFrame) -> DataFrame:
    """Merge per-partition moments, correcting for the difference between each partition mean and the global mean."""
    pair_window = Window.partitionBy("a", "b")
    global_means = {
        side: F.try_divide(
            F.expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    shifted_df = partial_moments_df.withColumns(
        {
            f"shift_{side}": F.col(f"mean_{side}") - mean
            for side, mean in global_means.items()
        }
    )
    return shifted_df.groupBy("a", "b").agg(
        F.expr("bigint(sum(n)) AS pair_count"),
        F.expr(
            "min(least_a) < max(greatest_a) AND min(least_b) < max(greatest_b) AS varies"
        ),
        F.expr("sum(products + n * shift_a * shift_b) AS products"),
        F.expr("sum(squares_a + n * shift_a * shift_a) AS squares_a"),
        F.expr("sum(squares_b + n * shift_b * shift_b) AS squares_b"),
    )


def _correlate(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Compute the correlation matrix of ``features``, a mapping from feature name to column name."""
    spark = df.sparkSession
    if not features:
        return spark.createDataFrame(
            [],
            "feature_a string, feature_b string, pair_count bigint, correlation double",
        )
    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(features.values()))
    )
    # An all-null row does not affect the statistics, but ensures every pair is reported even for an empty input.
    null_row_df = spark.range(0, 1, numPartitions=1).selectExpr(
        *(f"double(NULL) AS {name}" for name in values_df.columns)
    )
    padded_df = values_df.union(null_row_df)
    tiles = batched(range(len(features)), TILE_COLUMNS)
    partial_dfs = (
        _partition_moments(padded_df, left, right)
        for left, right in combinations_with_replacement(tiles, 2)
    )
    moments_df = _merge_moments(union_all(partial_dfs))
    symmetric_pairs_sql = (
        "inline(array_distinct(array(struct(a AS x, b AS y), struct(b AS x, a AS y))))"
    )
    return moments_df.selectExpr("*", symmetric_pairs_sql).selectExpr(
        f"{string_array_sql(features)}[x] AS feature_a",
        f"{string_array_sql(features)}[y] AS feature_b",
        "pair_count",
        _CORRELATION_SQL,
    )


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``pair_count`` and ``correlation`` for every ordered pair of columns.

    Defaults to all numeric columns. The correlation is null if either column is constant over the rows where both
    are present. Each column is scanned once per tile of ``TILE_COLUMNS`` columns, and the shuffle size depends on the
    number of columns and partitions, not on the row count.
    """
    columns = columns_of_type(df, NumericType) if columns is None else columns
    return _correlate(df, {name: name for name in columns})


def _build_tile_pairs(values: DataFrame) -> DataFrame:
    """Return each key's values as ``left`` and ``right`` per tile pair, sorted by tile pair within partitions.

    Series are indexed (``number``) by frequency, so common series are concentrated in a few tiles. Tiles in which a
    key has no values produce no rows for that key.
    """
    tile = F.expr(f"number DIV {TILE_COLUMNS}").alias("tile")
    tiles_df = (
        values.repartition("key")
        .groupBy("key", tile)
        .agg(F.collect_list(F.struct("number", "value")))
    )
    pairs_df = tiles_df.toDF("key", "tile_a", "left").join(
        tiles_df.toDF("key", "tile_b", "right").hint("merge"), "key"
    )
    salted_df = pairs_df.filter("tile_a <= tile_b").withColumn(
        "share", F.pmod(F.xxhash64("key"), F.lit(_TILE_SHARES))
    )
    return (
        salted_df.drop("key")
        .hint("rebalance", "tile_a", "tile_b", "share")
        .sortWithinPartitions("tile_a", "tile_b")
    )


def _sparse_moments(tile_pairs_df: DataFrame) -> DataFrame:
    """Reduce each partition of :func:`_build_tile_pairs` output to the moments of its co-occurring series pairs.

    As in :func:`_partition_moments`, the helpers are nested so that executors do not need this package installed.
    """
    schema = f"{_MOMENTS_SCHEMA}, {_RANGES_SCHEMA}"
    max_buffered_pairs = TILE_COLUMNS**2
    chunk_size = _PRODUCTS_AT_ONCE
    fields = [field.split()[0] for field in schema.split(", ")]

    def iter_pair_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield single-observation moments for each pair of values sharing a key, in chunks with one row per field."""
        sizes = [
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        ]
        (a, x), (b, y) = (
            [array.to_numpy() for array in side.flatten().flatten()]
            for side in batch.columns
        )
        left_starts, right_starts = (size.cumsum() - size for size in sizes)
        ends = (sizes[0] * sizes[1]).cumsum()
        for chunk_start in range(0, ends[-1], chunk_size):
            pair_indices = np.arange(
                chunk_start, min(chunk_start + chunk_size, ends[-1])
            )
            row = np.searchsorted(ends, pair_indices, "right")
            i, j = np.divmod(ends[row] - 1 - pair_indices, sizes[1][row]) + np.stack(
                [left_starts[row], right_starts[row]]
            )
            i, j = np.stack([i, j])[:, a[i] < b[j]]
            pair_values = [x[i], y[j]]
            zeros = np.zeros(len(i))
            yield np.stack(
                [
                    a[i],
                    b[j],
                    zeros + 1,
                    *pair_values,
                    zeros,
                    zeros,
                    zeros,
                    *pair_values,
                    *pair_values,
                ]
            )

    def merge_by_pair(moments: np.ndarray) -> np.ndarray:
        """Merge moments by series pair, correcting for the difference between each mean and the pooled mean."""
        moments = moments[:, np.lexsort(moments[1::-1])]
        starts = np.flatnonzero(np.diff(moments[:2], prepend=-1).any(axis=0))
        pair_ids, n, means, squares, products, minima, maxima = np.split(
            moments, [2, 3, 5, 7, 8, 10]
        )
        total_n = np.add.reduceat(n, starts, 1)
        pooled_means = np.add.reduceat(n * means, starts, 1) / total_n
        deltas = means - np.repeat(pooled_means, np.diff(starts, append=n.size), axis=1)
        second_moments = np.add.reduceat(
            np.vstack([squares + n * deltas**2, products + n * deltas.prod(axis=0)]),
            starts,
            1,
        )
        extrema = np.minimum.reduceat(minima, starts, 1), np.maximum.reduceat(
            maxima, starts, 1
        )
        return np.vstack(
            [pair_ids[:, starts], total_n, pooled_means, second_moments, *extrema]
        )

    def to_record_batch(moments: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*moments[:2].astype(np.int32), *moments[2:]], names=fields
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((len(fields), 0))
        for chunk in (chunk for batch in batches for chunk in iter_pair_moments(batch)):
            buffer = merge_by_pair(np.hstack([buffer, chunk]))
            if buffer.shape[1] > max_buffered_pairs:
                yield to_record_batch(buffer)
                buffer = buffer[:, :0]
        yield to_record_batch(buffer)

    return tile_pairs_df.select("left", "right").mapInArrow(summarize_partition, schema)


def correlate_series(
    df: DataFrame, keys: Sequence[str], label: str, value: str
) -> DataFrame:
    """Correlate the series of a long table, which has at most one value per key and label, over their common keys.

    Any number of labels is supported; the cost scales with the number of co-occurring values. The result has the same
    columns as :func:`correlations`, but includes only pairs with a common key, once each, with the smaller label as
    ``feature_a``. Null labels and null or NaN values are ignored.
    """
    cells_df = df.select(
        F.struct(*map(column, keys)), column(label), column(value).cast("double")
    )
    valid_df = materialize(cells_df.toDF("key", "label", "value").dropna())
    ranked_labels_df = add_row_positions(
        valid_df.groupBy("label").agg((-F.count("*")).alias("rarity")),
        ["rarity", "label"],
    )
    label_index_df = broadcast_if_small(
        ranked_labels_df.selectExpr("label", "int(position) AS number")
    )
    moments_df = _merge_moments(
        _sparse_moments(_build_tile_pairs(valid_df.join(label_index_df, "label")))
    )
    labeled_df = moments_df.join(label_index_df.toDF("label_a", "a"), "a").join(
        label_index_df.toDF("label_b", "b"), "b"
    )
    return labeled_df.selectExpr(
        "least(label_a, label_b) AS feature_a",
        "greatest(label_a, label_b) AS feature_b",
        "pair_count",
        _CORRELATION_SQL,
    )


def rank_by_target(matrix_df: DataFrame, target: str) -> DataFrame:
    """Rank the features of a correlation matrix by signed correlation with ``target``, highest first, nulls last.

    Correlations equal to nine decimal places are ordered by name, so floating-point error cannot reorder the ranking.
    Only one row per feature is sorted.
    """
    target_correlation = F.max(
        F.when(F.col("feature_b") == target, F.col("correlation"))
    ).alias("correlation")
    features_df = matrix_df.groupBy(F.col("feature_a").alias("feature")).agg(
        target_correlation
    )
    rank_window = Window.orderBy(F.round("correlation", 9).desc_nulls_last(), "feature")
    return features_df.withColumn("position", F.row_number().over(rank_window))
