"""Reader for the config file that lists the measures for which lower values are better."""

import yaml
from pyspark.sql import SparkSession

from featuretable.sources.filesystem import exists, read_text


def read_lower_is_better(spark: SparkSession, path: str) -> list[str]:
    """Return the measure IDs listed under ``lower_is_better`` in a YAML file, exactly as written.

    A missing or malformed file raises an error, since ignoring it would silently invert scores.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"The measure direction file {path} does not exist.")
    config = yaml.load(read_text(spark, path), Loader=yaml.BaseLoader) or {}
    measure_ids = (
        (config.get("lower_is_better") or []) if isinstance(config, dict) else None
    )
    if not isinstance(measure_ids, list) or not all(
        isinstance(measure_id, str) for measure_id in measure_ids
    ):
        raise ValueError(
            f"{path} must hold a list of measure ids under 'lower_is_better'."
        )
    return measure_ids
