"""A persisted, append-only dictionary of one-hot levels.

Refitting the dictionary would shift every index after a new level, such as a new city, and invalidate a model's weights.
New levels get the next available indices instead. An older vector is therefore a prefix of a newer one, so stored
vectors stay valid and a model can be warm-started from its zero-padded weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.sparse import index_new_levels
from featuretable.runtime import materialize
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.versions import VersionedFolder

_SCHEMA = "column_name string, level string, feature_index int, added_by string"


class LevelStore:
    """A level dictionary stored under ``root``. If ``root`` is omitted, a new one is created in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.store = VersionedFolder(spark, root)
        self._levels = SegmentedTable(self.store, _SCHEMA, name="levels")

    def learn(self, added_by: str, df: DataFrame, columns: Sequence[str]) -> str:
        """Append the unseen levels of ``columns``, tagged with ``added_by``, and return the version containing them.

        Only the new levels are written, atomically. If there are none, the current version is unchanged.
        """
        new_levels_df = materialize(index_new_levels(df, columns, self._levels.scan()))
        if self.store.current() is None or not new_levels_df.isEmpty():
            self._levels.add(new_levels_df.withColumn("added_by", F.lit(added_by)))
        return self.store.current()

    def dictionary(self, version: str | None = None) -> DataFrame:
        """Return the indexed levels in the current version, or in the ``version`` a model was trained with."""
        return self._levels.scan(version).filter("feature_index IS NOT NULL")
