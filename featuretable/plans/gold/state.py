"""Incremental state: the domain summaries stored alongside Gold.

Each summary is a segmented table, so a new version writes only its delivery's data and references earlier versions for
the rest. Penalties and citations are aggregated by day and partitioned by month. Days outside the lookback window are
filtered out, and months outside it are pruned without being read.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from featuretable.functions.dates import month_of, make_recent_month_filter
from featuretable.operators.dedupe import keep_first, keep_last
from featuretable.operators.rollup import EVENT_DAY, roll_up, filter_lookback_window
from featuretable.plans.events.citations import SEVERITY_TOTALS
from featuretable.plans.events.penalties import PENALTY_TOTALS
from featuretable.plans.events.surveys import SURVEY_DATE_TOTALS
from featuretable.plans.gold.features import BENCHMARKS_EXTRACT
from featuretable.plans.gold.summaries import Tables
from featuretable.plans.measures.panel import LATEST_ORDER, SERIES_KEY
from featuretable.plans.settings import Settings
from featuretable.runtime import map_concurrently
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.versions import VersionedFolder

SCORES = "scores"

# Month partitions, keyed by event domain.
MonthsByDomain = Mapping[str, Collection[str]]

_MONTH_COLUMN = "event_month"
_EVENT_TOTALS = {"penalties": PENALTY_TOTALS, "citations": SEVERITY_TOTALS}

# Each summary's keys and the function that merges its rows across deliveries. Other tables are fully overwritten.
_MERGE_SPECS = {
    "roster": (["ccn"], partial(keep_first, order=["row_no"])),
    "penalties": (
        ["ccn", EVENT_DAY, _MONTH_COLUMN],
        partial(roll_up, totals=PENALTY_TOTALS),
    ),
    "surveys": (["ccn"], partial(roll_up, totals=SURVEY_DATE_TOTALS)),
    "citations": (
        ["ccn", EVENT_DAY, _MONTH_COLUMN],
        partial(roll_up, totals=SEVERITY_TOTALS),
    ),
    "incentives": (["ccn"], partial(keep_first, order=["row_no"])),
    "measures": (SERIES_KEY, partial(keep_last, order=LATEST_ORDER)),
}
DOMAINS = tuple(_MERGE_SPECS)


class GoldState:
    """The state tables in the ``version`` folder, which is being published as the store's next version."""

    def __init__(self, store: VersionedFolder, version: str, settings: Settings):
        self.store, self.version = store, version
        self._window = (settings.as_of, settings.window_months)

    def take_in(
        self,
        summaries: Tables,
        benchmarks: DataFrame | None,
        overwrite_months: MonthsByDomain,
    ) -> None:
        """Carry the current state forward, merging in a delivery's daily summaries and replacing benchmarks if given.

        For a domain's ``overwrite_months``, the new summaries replace the stored ones instead of being merged.
        """
        month_filter = make_recent_month_filter(*self._window)

        def stage_domain(domain: str) -> None:
            df = summaries.get(domain)
            if df is not None and domain in _EVENT_TOTALS:
                df = df.withColumn(_MONTH_COLUMN, month_of(EVENT_DAY))
            self._table(domain).stage(
                self.version,
                df,
                live=month_filter,
                overwritten=overwrite_months.get(domain, ()),
            )

        map_concurrently(self.store.spark, stage_domain, DOMAINS)
        self.put(BENCHMARKS_EXTRACT, benchmarks)

    def put(self, name: str, df: DataFrame | None) -> None:
        """Overwrite the benchmarks or scores table, or carry the current one forward if ``df`` is None."""
        self._table(name).stage(self.version, df, replace=True)

    def read(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping missing ones. Events are aggregated per key over the lookback window."""
        return {
            name: self._read(name)
            for name in names
            if self._table(name).segments(self.version)
        }

    def _read(self, name: str) -> DataFrame:
        if name not in _EVENT_TOTALS:
            return self._table(name).read(self.version)
        daily_df = self._table(name).scan(
            self.version, make_recent_month_filter(*self._window)
        )
        return roll_up(
            filter_lookback_window(daily_df, EVENT_DAY, *self._window),
            ["ccn"],
            _EVENT_TOTALS[name],
        )

    def _table(self, name: str) -> SegmentedTable:
        if name not in _MERGE_SPECS:
            return SegmentedTable(self.store, name=name)
        (keys, merge), partition_column = _MERGE_SPECS[name], (
            _MONTH_COLUMN if name in _EVENT_TOTALS else None
        )
        return SegmentedTable(
            self.store,
            keys=keys,
            combine=partial(merge, keys=keys),
            partition_by=partition_column,
            name=name,
        )
