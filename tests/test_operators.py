"""Unit tests for the generic operators on DataFrames small enough to verify by hand."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuretable.operators import folds
from featuretable.operators.audit import broken_rules, count_violations
from featuretable.operators.clean import (
    infer_date_columns,
    standardize_labels,
    validate_codes,
)
from featuretable.operators.combine import join_onto_spine, union_with_source
from featuretable.operators.dedupe import keep_first, keep_last
from featuretable.operators.encode import (
    bucket_rare,
    frequency_encode,
    one_hot,
    to_long,
)
from featuretable.operators.impute import (
    fill_unknown,
    add_missing_flags,
    impute_by_type,
    impute_group_median,
)
from featuretable.operators.matrix import build_training_matrix
from featuretable.operators.outliers import iqr_filter
from featuretable.operators.rollup import roll_up, roll_up_scenarios, sum_or_zero
from featuretable.operators.scale import (
    center_by_group,
    scale_out_of_fold,
    standard_scale,
    zscore_by_peers,
)
from featuretable.operators.schema import (
    conform_schema,
    normalize_headers,
    select_available,
    split_columns_by_type,
)
from featuretable.plans.layouts import INCENTIVE_ROLES, KEY_ROLE, PENALTY_ROLES
from featuretable.plans.settings import OWNERSHIP_CLASSES, STATE_CODES
from tests.support import assert_rows_equal, make_df


def make_single_column_df(spark, data_type, values):
    return make_df(spark, f"x {data_type}", [(value,) for value in values])


def test_normalize_headers_raises_on_collision(spark):
    assert normalize_headers(
        make_df(spark, "`Fine ($)` int, `No.` int", [])
    ).columns == ["fine", "no"]
    with pytest.raises(ValueError, match="a_b"):
        normalize_headers(make_df(spark, "`A b` int, `a-B` int", []))


def test_conform_schema_renames_matched_roles_and_nulls_missing_roles(spark):
    df = make_df(
        spark,
        "penalty_date string, note string, cms_ccn string, cmp string",
        [("d", "n", "1", "5")],
    )
    conformed_df = conform_schema(df, PENALTY_ROLES)
    assert conformed_df.first().asDict() == {
        "provider_number": "1",
        "issued_date": "d",
        "fine_amount": "5",
        "payment_denial": None,
        "note": "n",
    }
    assert conform_schema(df, INCENTIVE_ROLES).count() == 0


def test_conform_schema_keeps_conflicting_column_with_unused_prefix(spark):
    df = make_df(
        spark,
        "provider_number string, cms_certification_number string",
        [("old", "new")],
    )
    assert conform_schema(df, [KEY_ROLE]).first().asDict() == {
        "provider_number": "new",
        "unused_provider_number": "old",
    }


def test_selects_columns_by_presence_and_type(spark):
    df = make_df(spark, "id bigint, b string, a double, day date", [])
    assert select_available(df, ["a", "absent", "b"]).columns == ["a", "b"]
    assert split_columns_by_type(df, exclude=["id"]) == (["a"], ["b", "day"])


def test_validate_codes(spark):
    codes_df = validate_codes(
        make_single_column_df(spark, "string", [" tx", "PR", "ZZ", "Texas"]),
        ["x"],
        STATE_CODES,
    )
    assert [row.x for row in codes_df.collect()] == ["TX", "PR", None, None]


def test_ownership_recoding_requires_full_label_match(spark):
    labels_df = make_single_column_df(
        spark,
        "string",
        ["GOVERNMENT - COUNTY", "for profit", "government - city", None],
    )
    recoded_df = standardize_labels(labels_df, ["x"], "title", OWNERSHIP_CLASSES)
    assert [row.x for row in recoded_df.collect()] == [
        "Government",
        "For-Profit",
        "Government - City",
        None,
    ]


def test_infer_date_columns_casts_only_date_columns(spark):
    df = make_df(
        spark,
        "survey_type string, end_date string, code string",
        [("Fire", "2025-01-02", "20250102"), ("", "x", "")],
    )
    assert_rows_equal(
        infer_date_columns(df),
        [("Fire", datetime(2025, 1, 2), "20250102"), ("", None, "")],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_first_or_last_row(spark, partitions):
    rows = [
        ("a", 1, None),
        ("a", 2, "x"),
        (None, 4, "y"),
        (None, 3, "z"),
        ("b", None, "p"),
        ("b", 0, "q"),
    ]
    df = make_df(spark, "key string, place int, cell string", rows).repartition(
        partitions
    )
    assert_rows_equal(
        keep_first(df, ["key"], ["place"]),
        [("a", 1, None), (None, 3, "z"), ("b", None, "p")],
    )
    assert_rows_equal(
        keep_last(df, ["key"], ["place"], n=F.count("*")),
        [("a", 2, "x", 2), (None, 4, "y", 2), ("b", 0, "q", 2)],
    )


def test_roll_up_drops_null_keys_and_sums_nulls_to_zero(spark):
    df = make_df(
        spark,
        "key string, x double",
        [("a", 1.0), ("a", 1.0), ("b", None), (None, 5.0)],
    )
    assert_rows_equal(
        roll_up(df, ["key"], {"x": sum_or_zero}), [("a", 2.0), ("b", 0.0)]
    )
    assert_rows_equal(roll_up(df, ["key"], {}), [("a",), ("b",)])


def test_roll_up_scenarios_supports_many_scenarios(spark):
    df = spark.range(80).selectExpr("id % 2 AS key", "id AS x")
    totals_df = roll_up_scenarios(
        df,
        ["key"],
        {"x": F.sum},
        "below",
        {limit: F.col("x") < limit for limit in range(70)},
    )
    assert_rows_equal(
        totals_df,
        [
            (key, limit, sum(range(key, limit, 2)))
            for key in (0, 1)
            for limit in range(key + 1, 70)
        ],
    )


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    union_df = union_with_source(
        {
            "p": make_df(spark, "a int", [(1,), (1,)]),
            "q": make_df(spark, "b int, a int", [(3, 2)]),
        },
        "source",
    )
    assert_rows_equal(
        union_df.select("source", "a", "b"),
        [("p", 1, None), ("p", 1, None), ("q", 2, 3)],
    )


def test_join_preserves_spine_rows_and_never_matches_null_keys(spark):
    features_df = make_df(
        spark, "x string, y int", [("a", 1), ("orphan", 2), (None, 3)]
    )
    joined_df = join_onto_spine(
        make_single_column_df(spark, "string", ["a", "b", None]), [features_df], ["x"]
    )
    assert_rows_equal(joined_df, [("a", 1), ("b", None), (None, None)])


def test_global_median_is_computed_after_group_imputation(spark):
    rows = [
        (1, "AL", 0.98),
        (2, "AL", None),
        (3, "AL", None),
        (4, "TX", 1.02),
        (5, None, None),
        (6, None, 7.0),
        (7, "NY", None),
    ]
    df = make_df(spark, "id int, state string, x double", rows).withColumn(
        "never", F.lit(None).cast("double")
    )
    imputed_df = impute_group_median(
        add_missing_flags(df, ["x"]), ["x", "never"], ["state"]
    )
    assert_rows_equal(
        imputed_df,
        [(row_id, state, x or 0.98, None, int(x is None)) for row_id, state, x in rows],
    )


def test_impute_by_type_interpolates_medians_and_breaks_mode_ties_by_sort_order(spark):
    day = date(2025, 1, 2)
    rows = [
        ("k", 1, "b", day),
        ("k", 2, "a", day),
        ("k", 3, "c", day),
        ("k", 10, None, day),
        (None, None, None, None),
    ]
    imputed_df = impute_by_type(
        make_df(spark, "id string, `n.` int, `a b` string, day date", rows),
        exclude=["id"],
    )
    assert tuple(imputed_df.filter("id IS NULL").first()) == (None, 2.5, "a", day)


def test_fill_unknown_fills_only_string_columns(spark):
    df = make_df(
        spark, "id string, `a.b` string, x double, day date", [(None, None, None, None)]
    )
    assert_rows_equal(fill_unknown(df, exclude=["id"]), [(None, "Unknown", None, None)])


def test_rare_level_bucketing_and_frequency_encoding(spark):
    df = make_single_column_df(spark, "string", ["a", "a", "b", None])
    assert_rows_equal(
        bucket_rare(df, ["x"], min_count=2), [("a",), ("a",), ("Other",), (None,)]
    )
    assert_rows_equal(
        frequency_encode(df, ["x"]), [("a", 2), ("a", 2), ("b", 1), (None, 0)]
    )


def test_one_hot_drops_first_level(spark):
    encoded_df = one_hot(
        make_df(spark, "id int, x string", enumerate(["b", "a", "c", None])), ["x"]
    )
    assert encoded_df.columns == ["id", "x_b", "x_c"]
    assert_rows_equal(encoded_df, [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 0)])


def test_one_hot_handles_case_variants_and_special_characters(spark):
    levels = ["!", "A", "a", "b.`c` '${d}'"]
    long_df = to_long(
        one_hot(make_df(spark, "id int, x string", enumerate(levels)), ["x"]),
        ["id"],
        "int",
    )
    assert_rows_equal(
        long_df,
        [
            (i, f"x_{level}", int(levels[i] == level))
            for i in range(4)
            for level in levels[1:]
        ],
    )


def test_one_hot_rejects_too_many_levels(spark):
    with pytest.raises(ValueError, match="at most 2 levels"):
        one_hot(make_single_column_df(spark, "string", "abc"), ["x"], max_levels=2)


def test_standard_scale_uses_population_stddev(spark):
    df = make_df(
        spark,
        "a int, flat double, never double",
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
    )
    assert_rows_equal(
        standard_scale(df, df.columns),
        [(-1.0, 0.0, None), (1.0, 0.0, None), (None, 0.0, None)],
    )


def test_peer_zscores_use_sample_stddev(spark):
    expected = [
        ("a", 10.0, -1.0),
        ("a", 20.0, 0.0),
        ("a", 30.0, 1.0),
        ("a", None, None),
        ("lone", 7.0, None),
        (None, 1.0, None),
    ]
    expected += [("flat", 0.1, None)] * 21
    df = make_df(
        spark, "key string, x double", [row[:2] for row in expected]
    ).repartition(7)
    assert_rows_equal(zscore_by_peers(df, "x", {"z": ["key"]}), expected)


def test_center_by_group(spark):
    df = make_df(
        spark, "key string, x double", [("a", 1.0), ("a", 4.0), ("b", 9.0), (None, 2.0)]
    )
    assert_rows_equal(
        center_by_group(df, ["x"], ["key"]),
        [("a", 1.0, -1.5), ("a", 4.0, 1.5), ("b", 9.0, 0.0), (None, 2.0, None)],
    )


def test_out_of_fold_scaling_fits_on_other_folds_only(spark):
    df = make_df(
        spark, "fold int, x double", [(0, 1.0), (0, 3.0), (1, 100.0), (1, None)]
    )
    assert_rows_equal(
        scale_out_of_fold(df, ["x"], "fold"),
        [(0, -99.0), (0, -97.0), (1, 98.0), (1, 0.0)],
    )
    assert_rows_equal(
        scale_out_of_fold(df.filter("fold = 0"), ["x"], "fold"), [(0, None), (0, None)]
    )


def test_iqr_filter_drops_outliers_and_nulls_and_skips_string_columns(spark):
    df = make_single_column_df(spark, "int", [1, 2, 3, 10, None]).withColumn(
        "note", F.lit("text")
    )
    assert_rows_equal(iqr_filter(df, ["note", "x"]).select("x"), [(1,), (2,), (3,)])
    assert iqr_filter(df, ["x"], multiplier=3).count() == 4


def test_iqr_filter_depends_on_column_order(spark):
    df = make_df(spark, "a int, b int", [(0, 0), (0, 0), (0, 0), (0, 5), (9, 5)])
    assert (iqr_filter(df, ["a", "b"]).count(), iqr_filter(df, ["b", "a"]).count()) == (
        3,
        4,
    )


def test_training_matrix_is_imputed_trimmed_scaled_and_encoded(spark):
    rows = [
        (1, 1.0, 0, "a"),
        (2, 3.0, 0, "b"),
        (3, None, 0, "b"),
        (4, 1.0, 1, None),
        (5, 99.0, 0, "c"),
    ]
    df = make_df(spark, "id int, x double, rare int, level string", rows).withColumn(
        "never", F.lit(None).cast("int")
    )
    matrix_df = build_training_matrix(df, ["id"], flags=["rare"])
    assert matrix_df.columns == ["id", "x", "rare", "level_b"]
    x = np.array([1, 3, 2, 1])
    rare = np.array([0, 0, 0, 1])
    assert_rows_equal(
        matrix_df,
        zip(
            [1, 2, 3, 4],
            (x - x.mean()) / x.std(),
            (rare - rare.mean()) / rare.std(),
            [0, 1, 1, 1],
        ),
    )


def test_folds_are_balanced_and_keep_groups_together(spark):
    df = make_single_column_df(spark, "string", [*"aaaabbcd", None, None, None, None])
    assigned_df = folds.assign_group_folds(df, "x", "fold", folds=3)
    assert_rows_equal(assigned_df.groupBy("fold").count(), [(0, 4), (1, 4), (2, 4)])
    assert assigned_df.distinct().count() == 5
    assert_rows_equal(
        folds.assign_group_folds(df.repartition(5), "x", "fold", folds=3),
        assigned_df.collect(),
    )


@pytest.mark.parametrize("groups", [3, 57, 5000])
def test_folds_are_balanced_for_any_group_count(spark, groups):
    assigned_df = folds.assign_group_folds(
        spark.range(12_000).selectExpr(f"id % {groups} AS x"), "x", "fold"
    )
    assert assigned_df.distinct().count() == groups
    fold_sizes = dict(assigned_df.groupBy("fold").count().collect())
    assert sorted(fold_sizes) == list(range(min(groups, 5)))
    assert all(
        abs(size - 12_000 / len(fold_sizes)) <= 12_000 / groups + 1
        for size in fold_sizes.values()
    )


def test_skewed_groups_leave_no_fold_empty(spark):
    assigned_df = folds.assign_group_folds(
        make_single_column_df(spark, "string", [*"a" * 90, *"bcdef"]), "x", "fold"
    )
    assert_rows_equal(
        assigned_df.groupBy("fold").count(), [(0, 90), (1, 1), (2, 1), (3, 1), (4, 2)]
    )


def test_audit_rules_skip_null_values(spark):
    df = make_single_column_df(spark, "int", [-1, 2, None])
    rules = {"negative": F.col("x") < 0, "odd": F.col("x") % 2 != 0}
    assert_rows_equal(count_violations(df, rules), [("negative", 2, 1), ("odd", 2, 1)])
    assert_rows_equal(
        df.select(broken_rules(rules)), [("negative,odd",), (None,), (None,)]
    )
