"""Registry of the jobs that run on a directory of Parquet tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from featuretable.plans.archive import queries as archive
from featuretable.plans.events import queries as events
from featuretable.plans.gold import queries as gold
from featuretable.plans.measures import queries as measures
from featuretable.plans.preparation import queries as preparation
from featuretable.plans.quality import queries as quality
from featuretable.plans.rating import queries as rating
from featuretable.plans.roster import queries as roster
from featuretable.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        gold,
        roster,
        events,
        measures,
        archive,
        quality,
        preparation,
        rating,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
