"""Input table schemas and readers for a data directory."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalshift.sources.filesystem import StoragePath, path_exists
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table

_DAILY_RECORD_SCHEMA = (
    "subject_id bigint, id string, day date, raw_json string, loaded_at timestamp_ntz"
)

REFERENCE_SCHEMAS = {
    "subjects": "subject_id bigint, cohort string, watch_source string, utc_shift_hours int, time_zone string",
    "regime_boundaries": "subject_id bigint, signal_name string, boundary_date date",
    "event_notes": "note_id bigint, subject_id bigint, event_date date, event_kind string, note_text string",
}

LANDING_SCHEMAS = {
    "api_pages": """page_id bigint, subject_id bigint, endpoint string, fetched_at timestamp_ntz, page_no int,
        http_status int, body string""",
    "stream_responses": """response_id bigint, subject_id bigint, activity_id string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "health_exports": "export_id bigint, subject_id bigint, exported_at timestamp_ntz, xml_text string",
}

RAW_SCHEMAS = {
    "raw_sleep": _DAILY_RECORD_SCHEMA,
    "raw_readiness": _DAILY_RECORD_SCHEMA,
    "raw_activities": """subject_id bigint, id string, name string, sport_type string, start_date timestamp_ntz,
        elapsed_time bigint, distance double, raw_json string, loaded_at timestamp_ntz""",
    "raw_streams": """subject_id bigint, activity_id string, stream_type string, stream_json string,
        original_size bigint, resolution string, series_type string, loaded_at timestamp_ntz""",
    "raw_heart_rate": """subject_id bigint, id string, source string, start_date timestamp_ntz,
        end_date timestamp_ntz, heart_rate double, unit string, creation timestamp_ntz, raw_json string,
        loaded_at timestamp_ntz""",
    "raw_body_composition": """subject_id bigint, id string, type string, source string, start_date timestamp_ntz,
        end_date timestamp_ntz, value double, unit string, creation timestamp_ntz, raw_json string,
        loaded_at timestamp_ntz""",
}

SCHEMAS = {**REFERENCE_SCHEMAS, **LANDING_SCHEMAS, **RAW_SCHEMAS}

# Key columns for each grain. String IDs are unique only within a subject.
RECORD_KEY = ["subject_id", "id"]
ACTIVITY_KEY = ["subject_id", "activity_id"]
SAMPLE_KEY = [*ACTIVITY_KEY, "sample_index"]
DAY_KEY = ["subject_id", "activity_date"]
SERIES_KEY = ["subject_id", "signal_name"]

# Loads upsert individual records in RECORD_TABLES and replace all of a subject's rows in EXPORT_TABLES.
RECORD_TABLES = ("raw_sleep", "raw_readiness", "raw_activities")
EXPORT_TABLES = ("raw_heart_rate", "raw_body_composition")

# These tables also store each row's provenance: the source page or response, the record's position within
# the page, and the load type. Rows that predate the first load are marked GIVEN.
PROVENANCE_TABLES = (*RECORD_TABLES, "raw_streams")
PROVENANCE_SCHEMA = "source_id bigint, position bigint, loaded_by string"
GIVEN, BATCH, STREAM = "given", "batch", "stream"

# Rows per Parquet page for tables with thousands of rows per subject.
LONG_PAGE_ROWS = 2000


def get_stored_schema(name: str) -> str:
    """Return the schema that all loaders use to write the table."""
    return (
        f"{SCHEMAS[name]}, {PROVENANCE_SCHEMA}"
        if name in PROVENANCE_TABLES
        else SCHEMAS[name]
    )


def with_default_provenance(df: DataFrame) -> DataFrame:
    """Add default provenance columns for rows that did not come from a load."""
    return df.selectExpr(
        "*",
        "bigint(NULL) AS source_id",
        "bigint(NULL) AS position",
        f"'{GIVEN}' AS loaded_by",
    )


def get_stored_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the input table stored in ``folder``. Uses Zstandard, which compresses JSON far better than Snappy."""
    make_table = partial(
        Table,
        spark,
        f"{folder}/{name}",
        get_stored_schema(name),
        bucketed=True,
        compression="zstd",
    )
    if name in EXPORT_TABLES:
        return make_table(["subject_id"], spread_by="id", page_rows=LONG_PAGE_ROWS)
    keys_by_table = {
        **dict.fromkeys(RECORD_TABLES, RECORD_KEY),
        "raw_streams": ACTIVITY_KEY,
    }
    return make_table(keys_by_table.get(name, ["subject_id"]))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    return (
        path_exists(spark, f"{data_dir}/{name}.parquet")
        or get_stored_table(spark, data_dir, name).exists()
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, subjects: IdSet | None = None
) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory, falling back to the table stored by a refresh."""
    path = f"{data_dir}/{name}.parquet"
    if path_exists(spark, path):
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        return (
            df if subjects is None else subjects.restrict(df, spread_by=df.columns[1])
        )
    stored_table = get_stored_table(spark, data_dir, name)
    if not stored_table.exists():
        raise FileNotFoundError(
            f"found neither {path} nor a stored table {stored_table.path}"
        )
    return stored_table.read(subjects).drop("source_id", "position", "loaded_by")


def get_table_versions(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Map each table name to a version string that changes whenever the table does."""
    paths = {name: StoragePath(spark, f"{data_dir}/{name}.parquet") for name in names}
    return {
        name: (
            path if path.matches() else get_stored_table(spark, data_dir, name)
        ).version()
        for name, path in paths.items()
    }


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    columns: Collection[str] = (),
) -> DataFrame:
    """Read ``<name>.parquet`` as a streaming file source, optionally selecting only ``columns``.

    The source may be empty but must exist. Stored tables cannot be streamed because their commits also delete rows.
    """
    if not path_exists(spark, f"{data_dir}/{name}.parquet"):
        hint = (
            "; a stored table cannot be streamed"
            if get_stored_table(spark, data_dir, name).exists()
            else ""
        )
        raise FileNotFoundError(f"found no feed {data_dir}/{name}.parquet{hint}")
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[name])
            if field.name in columns or not columns
        ]
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
