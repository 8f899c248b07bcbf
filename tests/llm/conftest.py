"""Fixtures for the training-data operator tests."""

import pytest


@pytest.fixture
def small_batches(spark):
    """Use a small Arrow batch size so that groups of rows span batch boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "37")
    yield
    spark.conf.unset(config_key)
