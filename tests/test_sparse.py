"""Tests that sparse one-hot encoding and correlation match wide-format results and scale to high cardinality."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from featuretable.jobs import JOBS
from featuretable.operators import correlate
from featuretable.operators.encode import one_hot
from featuretable.operators.sparse import level_dictionary, sparse_one_hot
from featuretable.plans.preparation.levels import LevelStore
from featuretable.runtime import materialize
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, make_df, get_physical_plan, run_sql_file

TOWNS_SCHEMA = "id int, town string, `a.b` string, empty string"
COLUMNS = ["town", "empty", "a.b"]


def test_sparse_vectors_match_wide_encoding_and_keep_indices_for_new_rows(spark):
    levels = [None, "", "Z", "a", "é", "～", "😀"]
    df = make_df(
        spark,
        TOWNS_SCHEMA,
        [(n, levels[n % 7], levels[n % 5], None) for n in range(35)] + [(None,) * 4],
    )
    dictionary_df = materialize(level_dictionary(df, COLUMNS))
    vectors_df = sparse_one_hot(df, ["id"], COLUMNS, dictionary_df)
    assert "Python" not in get_physical_plan(vectors_df)
    assert_rows_equal(
        one_hot(df, COLUMNS),
        [(key, *map(int, vector.toArray())) for key, vector in vectors_df.collect()],
    )

    new_df = make_df(
        spark, TOWNS_SCHEMA, [(1, "a", "unseen", "new"), (1, "a", "Z", None)]
    )
    assert sparse_one_hot(new_df, ["id"], COLUMNS, dictionary_df).collect() == [
        (1, SparseVector(8, [1, 5], [1, 1]))
    ]


def test_extending_stored_dictionary_preserves_indices_and_baselines(spark, tmp_path):
    store = LevelStore(spark, tmp_path)
    june_df = make_df(spark, TOWNS_SCHEMA, [(1, "m", "x", None), (2, "n", "y", None)])
    assert store.dictionary().isEmpty()
    june_version = store.learn("june", june_df, COLUMNS)
    assert_rows_equal(
        store.dictionary().drop("added_by"),
        level_dictionary(june_df, COLUMNS).collect(),
    )

    july_df = make_df(
        spark,
        TOWNS_SCHEMA,
        [
            (3, "a", "y", "p"),
            (4, "m", "z", "q"),
            (4, "m", "z", "q"),
            (5, None, None, None),
        ],
    )
    july_version = store.learn("july", july_df, COLUMNS)
    added_levels = [
        ("town", "a", 2, "july"),
        ("empty", "q", 3, "july"),
        ("a.b", "z", 4, "july"),
    ]
    assert_rows_equal(
        store.dictionary(),
        [("town", "n", 0, "june"), ("a.b", "y", 1, "june"), *added_levels],
    )
    assert_rows_equal(
        spark.read.parquet(f"{july_version}/levels"),
        [*added_levels, ("empty", "p", None, "july")],
    )
    assert store.learn("again", june_df.union(july_df), COLUMNS) == july_version

    for version, size, active_indices in (
        (june_version, 2, [[1], [], []]),
        (july_version, 5, [[1, 2], [3, 4], []]),
    ):
        rows = (
            sparse_one_hot(july_df, ["id"], COLUMNS, store.dictionary(version))
            .orderBy("id")
            .collect()
        )
        assert [vector for _, vector in rows] == [
            SparseVector(size, indices, [1] * len(indices))
            for indices in active_indices
        ]


def test_sparse_one_hot_scales_to_100k_levels(spark, small_tasks):
    df = spark.range(150_000).selectExpr(
        "id", "format_string('%06d', greatest(id - 49999, 0)) AS zip"
    )
    dictionary_df = materialize(level_dictionary(df, ["zip"]))
    assert dictionary_df.where("feature_index + 1 = int(level)").count() == 100_000
    rows = (
        sparse_one_hot(df, ["id"], ["zip"], dictionary_df)
        .where("id IN (7, 149999)")
        .orderBy("id")
        .collect()
    )
    assert rows == [
        (7, SparseVector(100_000, [], [])),
        (149_999, SparseVector(100_000, [99_999], [1])),
    ]


def test_published_vectors_match_returned_rows_and_support_model_training(
    spark, datasets, tmp_path
):
    result_df = JOBS["sparse_feature_vectors"](
        spark, str(datasets["odd"]), str(tmp_path)
    )
    vectors_df = spark.read.parquet(str(tmp_path / "00000001" / "feature_vectors"))
    dictionary_df = spark.read.parquet(str(tmp_path / "00000001" / "level_dictionary"))
    assert_rows_equal(
        vectors_df.select("ccn"), zip(run_sql_file(datasets["odd"], "facilities").ccn)
    )
    levels = {index: (name, level) for name, level, index in dictionary_df.collect()}
    active_entries = [
        (ccn, int(index), vector.size)
        for ccn, vector in vectors_df.collect()
        for index in vector.indices
    ]
    assert_rows_equal(
        result_df,
        [(ccn, *levels[index], index, size) for ccn, index, size in active_entries],
    )
    model = LinearRegression(regParam=1).fit(
        vectors_df.selectExpr("features", "double(ccn) AS label")
    )
    assert model.numFeatures == len(levels)


@pytest.mark.parametrize("tile", [3, 500])
def test_series_correlations_match_pandas_wide_format(
    spark, small_tasks, monkeypatch, tile
):
    monkeypatch.setattr(correlate, "TILE_COLUMNS", tile)
    monkeypatch.setattr(correlate, "_PRODUCTS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    wide_pdf = pd.DataFrame(
        rng.integers(0, 9, (200, 8)) + rng.integers(0, 9, (200, 1)),
        columns=list("aAbcdefg"),
    )
    wide_pdf = wide_pdf.mask(rng.uniform(size=wide_pdf.shape) < np.linspace(0, 0.97, 8))
    wide_pdf = wide_pdf.assign(
        constant=0.1, flat_with_b=wide_pdf.a.mask(wide_pdf.b.notna(), 0.7), alone=np.nan
    )
    wide_pdf.loc[200, "alone"] = 1
    expected = []
    for a, b in combinations(sorted(wide_pdf), 2):
        if len(pair_pdf := wide_pdf[[a, b]].dropna()):
            expected.append(
                (
                    a,
                    b,
                    len(pair_pdf),
                    (
                        pair_pdf[a].corr(pair_pdf[b])
                        if (pair_pdf.nunique() > 1).all()
                        else None
                    ),
                )
            )

    long_rows = (
        wide_pdf.assign(c=wide_pdf.c + 1e6)
        .reset_index()
        .melt("index")
        .itertuples(index=False)
    )
    long_df = make_df(
        spark,
        "key long, label string, x double",
        [*long_rows, (1, None, 5.0), (999, "a", None)],
    )
    assert_rows_equal(
        correlate.correlate_series(long_df, ["key"], "label", "x"), expected
    )


def test_correlations_scale_to_20k_sparse_measures(spark, tmp_path):
    # Each group of four measures is reported by three facilities. Odd-numbered measures are lower-is-better.
    rows = [
        {
            "provider_number": str(n // 4 * 3 + key),
            "measure_id": f"M{n:05d}",
            "measure_value": str(n + key * key),
        }
        for n in range(20_000)
        for key in range(3)
    ]
    dictionary_rows = [
        {"measure_id": f"M{n:05d}", "lower_is_better": n % 2 == 1}
        for n in range(20_000)
    ]
    numbered_rows = [row | {"row_no": row_no} for row_no, row in enumerate(rows)]
    write_tables(
        tmp_path, {"qm_mds": numbered_rows, "measure_dictionary": dictionary_rows}
    )
    pairs = (
        pair
        for start in range(0, 20_000, 4)
        for pair in combinations(range(start, start + 4), 2)
    )
    expected = [(f"M{a:05d}", f"M{b:05d}", 3, (-1) ** (a + b)) for a, b in pairs]
    assert_rows_equal(JOBS["measure_correlations"](spark, str(tmp_path)), expected)
