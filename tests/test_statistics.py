"""Test distributed statistics against NumPy and pandas, including code paths used only for large inputs."""

import numpy as np
import pandas as pd
import pytest

from featuretable import runtime
from featuretable.operators import quantiles
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.correlate import TILE_COLUMNS, correlations, rank_by_target
from featuretable.operators.impute import impute_group_median
from featuretable.operators.outliers import trim_until_stable
from tests.support import assert_rows_equal, make_df, get_physical_plan

PROBABILITIES = [0.0, 0.25, 0.5, 0.999, 1.0]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(7)
    return {
        "hot": rng.lognormal(0, 3, 40_001),
        "ties": rng.integers(0, 4, 9000).astype(float),
        "tie_ends_at_the_median": np.r_[np.zeros(3000), rng.uniform(1, 2, 3000)],
        "sorted": np.arange(-5000.0, 5000.0),
        "heavy_tails": rng.standard_cauchy(5000),
        "flat": np.full(500, 0.1),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.0]),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, float(value)) for key, samples in groups.items() for value in samples
    ] + [("hot", None), ("blank", None)]
    return runtime.materialize(
        make_df(spark, "key string, x double", rows).repartition(11)
    )


@pytest.fixture(
    params=[250_000, 1000, 20], ids=["direct", "narrowed_once", "narrowed_twice"]
)
def task_values(request, monkeypatch):
    monkeypatch.setattr(quantiles, "TASK_VALUES", request.param)


@pytest.mark.usefixtures("task_values")
def test_group_quantiles_are_exact(values, groups):
    actual = dict(
        quantiles.compute_quantiles(values, ["x"], PROBABILITIES, ["key"]).collect()
    )
    assert not any(actual.pop("blank") or [])
    assert actual == {
        key: pytest.approx(np.quantile(samples, PROBABILITIES), rel=1e-12)
        for key, samples in groups.items()
    }


@pytest.mark.usefixtures("task_values")
def test_global_medians_of_multiple_columns_are_exact(values, groups):
    df = values.selectExpr("x", "bigint(x) AS whole", "double(NULL) AS never")
    samples = np.concatenate(list(groups.values()))
    assert quantiles.compute_medians(df, df.columns).first()[0] == [
        np.median(samples),
        np.median(np.trunc(samples)),
        None,
    ]


def test_imputation_is_unchanged_above_task_and_broadcast_limits(values, monkeypatch):
    expected = impute_group_median(values, ["x"], ["key"]).collect()
    monkeypatch.setattr(quantiles, "TASK_VALUES", 1000)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_rows_equal(impute_group_median(values, ["x"], ["key"]), expected)


def test_statistics_are_broadcast_only_within_size_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_group_statistics(df, df.groupBy("id").count(), ["id"])
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in get_physical_plan(
        join_group_statistics(df, df.groupBy("id").count(), ["id"])
    )


def test_skewed_partition_is_split_when_statistics_are_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id, 0) AS key"
    )
    joined_df = join_group_statistics(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def reference_iqr_trim(samples):
    retained, iterations = samples, 0
    while True:
        q1, q3 = np.quantile(retained, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = retained[(retained >= lower - 1e-9) & (retained <= upper + 1e-9)]
        if len(inliers) == len(retained):
            stddev = retained.std(ddof=1) if len(retained) > 1 else None
            return (
                iterations,
                len(samples),
                len(retained),
                lower,
                upper,
                retained.mean(),
                stddev,
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("limit", [250_000, 1000])
def test_iqr_trimming_matches_reference_implementation(
    values, groups, monkeypatch, limit
):
    monkeypatch.setattr(quantiles, "TASK_VALUES", limit)
    trim_stats_df = trim_until_stable(values.where("key <> 'hot'"), "x", ["key"])
    assert_rows_equal(
        trim_stats_df,
        [
            (key, *reference_iqr_trim(samples))
            for key, samples in groups.items()
            if key != "hot"
        ],
    )


@pytest.mark.parametrize("tile_columns", [TILE_COLUMNS, 3])
def test_correlations_match_pandas(spark, monkeypatch, tile_columns):
    monkeypatch.setattr("featuretable.operators.correlate.TILE_COLUMNS", tile_columns)
    rng = np.random.default_rng(3)
    base = rng.normal(size=30_000)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far from zero": 1e6 + base + rng.normal(size=base.size),
            "drifting": np.arange(base.size) + 5000 * base,
            "gaps": np.where(base > 0, rng.normal(size=base.size) - base, np.nan),
            "flat beside gaps": np.where(base > 0, 0.1, base),
            "flat": 0.1,
            "never": np.nan,
        }
    )
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    wide_df = make_df(
        spark, ", ".join(f"`{name}` double" for name in pdf), rows
    ).coalesce(2)

    def compute_expected_row(a, b):
        complete_cases = pdf[pdf[a].notna() & pdf[b].notna()]
        has_variance = (
            complete_cases[a].nunique() > 1 and complete_cases[b].nunique() > 1
        )
        return (
            a,
            b,
            len(complete_cases),
            complete_cases[a].corr(complete_cases[b]) if has_variance else None,
        )

    assert_rows_equal(
        correlations(wide_df, list(pdf)),
        [compute_expected_row(a, b) for a in pdf for b in pdf],
    )


def test_ranks_by_signed_correlation_with_nulls_last_and_name_tiebreaker(spark):
    df = spark.range(5).selectExpr(
        "id AS target", "id * 0.1D AS copy", "-id AS inverse", "1 AS flat"
    )
    correlations_df = runtime.materialize(correlations(df, df.columns))
    assert_rows_equal(
        rank_by_target(correlations_df, "target"),
        [("copy", 1.0, 1), ("target", 1.0, 2), ("inverse", -1.0, 3), ("flat", None, 4)],
    )
    assert (
        rank_by_target(correlations_df, "absent").where("correlation IS NULL").count()
        == 4
    )
