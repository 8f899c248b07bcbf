"""Read the Parquet input tables: string-typed extracts, an archive of delivered files and two lookup tables."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from featuretable.operators.clean import nullify_missing_values
from featuretable.operators.combine import LookupValues, to_lookup_values
from featuretable.runtime import collect_lookup
from featuretable.sources.filesystem import join_path


def _build_extract_schema(
    string_columns: str, numbered: bool = True, dated: bool = True
) -> str:
    fields = ["row_no bigint"] if numbered else []
    fields += [f"{name} string" for name in string_columns.split()]
    return ", ".join([*fields, "received_at timestamp_ntz"] if dated else fields)


_MEASURES_SCHEMA = _build_extract_schema(
    "provider_number measure_id measure_value period_start period_end"
)

# Explicit schemas avoid a schema inference job per table, and streaming reads require them.
SCHEMAS = {
    "provider_info": _build_extract_schema("""
        provider_number provider_name legal_business_name parent_organization_name address city county state zip
        ownership_type chain_owner in_hospital sprinkler_status resident_and_family_councils
        number_of_certified_beds average_number_of_residents_per_day
        overall_rating staffing_rating rn_staffing_rating qm_rating"""),
    "penalties": _build_extract_schema(
        "provider_number issued_date penalty_type fine_amount payment_denial"
    ),
    "survey_dates": _build_extract_schema(
        "provider_number survey_type health_survey_date prior_health_survey_date fire_safety_survey_date",
        numbered=False,
    ),
    "survey_summary": _build_extract_schema(
        "provider_number survey_date deficiency_count complaint_count revisit_count",
        numbered=False,
    ),
    "health_citations": _build_extract_schema(
        "provider_number survey_date survey_type deficiency_tag scope_severity_code deficiency_text"
    ),
    "vbp_performance": _build_extract_schema(
        "provider_number fiscal_year performance_score incentive_multiplier"
    ),
    "qm_claims": _MEASURES_SCHEMA,
    "qm_mds": _MEASURES_SCHEMA,
    "state_us_averages": _build_extract_schema(
        "state measure_id state_mean state_std us_mean us_std", dated=False
    ),
    "extract_files": "file_id bigint, kind string, file_name string, content string, received_at timestamp_ntz",
    "measure_dictionary": "measure_id string, unit string, lower_is_better boolean, bounds_confirmed boolean",
    "state_codes": "state string, region_name string",
}


class TableFolder:
    """Reader for tables at ``<folder>/<name>.parquet``, each a single file or a folder of part files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def table(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a raw table, optionally limited to some of its :meth:`parts`."""
        paths = (
            join_path(self.folder, part)
            for part in ([f"{name}.parquet"] if parts is None else parts)
        )
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def parts(self, name: str) -> DataFrame:
        """List a table's files without reading them, as ``part`` (path relative to the folder) and ``bytes``."""
        files_df = self.spark.read.load(
            join_path(self.folder, f"{name}.parquet"), "binaryFile"
        )
        return files_df.selectExpr(
            f"regexp_extract(path, '.*/({name}[.]parquet(/.*)?)$') AS part",
            "length AS bytes",
        )

    def extract(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read an extract, replacing missing-value placeholders with null."""
        return nullify_missing_values(self.table(name, parts))

    def extracts(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several extracts into a dict keyed by name."""
        return {name: self.extract(name) for name in names}

    def stream_table(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming part files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file when it is matched by a glob, so write the name as one.
        return reader.parquet(join_path(self.folder, f"{name}[.]parquet"))

    def stream_extract(
        self, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an extract as a stream, replacing missing-value placeholders with null."""
        return nullify_missing_values(self.stream_table(name, files_per_batch))

    @cached_property
    def regions(self) -> dict[str, str]:
        """Mapping from each valid state code to its region."""
        return dict(collect_lookup(self.table("state_codes"), "state codes"))

    @property
    def states(self) -> list[str]:
        """The valid state codes."""
        return sorted(self.regions)

    def measures(self, condition: str = "true") -> LookupValues:
        """Return the measure IDs matching a SQL condition such as ``lower_is_better``, for a dictionary of any size."""
        return to_lookup_values(
            self.table("measure_dictionary").filter(condition).select("measure_id")
        )
