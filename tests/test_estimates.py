"""Tests that jobs with approximate or non-unique results stay within their bounds of the exact result."""

import numpy as np
import pytest

from featuretable.jobs import JOBS
from tests.support import run_sql_file

on_all_datasets = pytest.mark.parametrize(
    "dataset", ["sample", "odd", "blank", "empty"]
)


def assert_near_quantile(estimate, values, probability, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + rank_error) * len(values) + 1


@on_all_datasets
def test_approx_cardinalities(spark, datasets, dataset):
    keys = run_sql_file(datasets[dataset], "typed_keys")
    listings = run_sql_file(datasets[dataset], "cleaned_listings")
    listings["state"] = listings.stated_state
    estimates = JOBS["approx_cardinalities"](spark, str(datasets[dataset])).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 21
    for table, column, non_null_count, estimate in estimates:
        values = (
            keys.ccn[keys.table_name == table] if column == "ccn" else listings[column]
        )
        assert non_null_count == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.03)


@on_all_datasets
def test_approx_median_imputation(spark, datasets, dataset):
    imputed = (
        JOBS["approx_state_median_impute"](spark, str(datasets[dataset]))
        .toArrow()
        .to_pandas()
    )
    observed = (
        run_sql_file(datasets[dataset], "roster_numbers")
        .sort_values(["ccn", "feature"])
        .observed
    )
    imputed = imputed.sort_values(["ccn", "feature"])
    np.testing.assert_array_equal(imputed.observed, observed)
    np.testing.assert_array_equal(imputed.was_missing, observed.isna())
    np.testing.assert_array_equal(
        imputed.value[imputed.was_missing == 0], observed.dropna()
    )
    for _, feature_rows in imputed.groupby("feature"):
        has_state_median = feature_rows.state.isin(feature_rows.dropna().state)
        state_imputed_values = feature_rows.value[
            has_state_median | (feature_rows.was_missing == 0)
        ]
        for state, missing_rows in feature_rows[feature_rows.was_missing == 1].groupby(
            "state", dropna=False
        ):
            state_values = feature_rows.observed[feature_rows.state == state].dropna()
            [fill_value] = missing_rows.value.unique()
            if state_imputed_values.empty:
                assert np.isnan(fill_value)
            else:
                assert_near_quantile(
                    fill_value,
                    state_values if len(state_values) else state_imputed_values,
                    0.5,
                    0.01,
                )


@on_all_datasets
def test_group_folds(spark, datasets, dataset):
    assignments = (
        JOBS["group_folds"](spark, str(datasets[dataset])).toArrow().to_pandas()
    )
    facilities = run_sql_file(datasets[dataset], "facilities")
    assert sorted(zip(assignments.ccn, assignments.state)) == sorted(
        zip(facilities.ccn, facilities.state.fillna("Unknown"))
    )
    assert list(assignments.state == "Unknown") == list(
        assignments.region_name == "Unknown"
    )
    for group_col, fold_col in [
        ("state", "state_fold"),
        ("region_name", "region_fold"),
    ]:
        assert (assignments.groupby(group_col)[fold_col].nunique() == 1).all()
        assert set(assignments[fold_col]) == set(
            range(min(5, assignments[group_col].nunique()))
        )
