"""Parse measurements from phone XML exports, each of which contains a subject's full history."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalshift.functions.parsing import number, wall_clock
from vitalshift.operators.partitioning import repartition_if_small
from vitalshift.operators.ranking import first_per_key
from vitalshift.session import materialize
from vitalshift.sources.export_xml import (
    CHUNK,
    guess_child,
    read_document,
    read_stretch,
)
from vitalshift.sources.stretches import FileFormat, read_files_in_splits

# Record types defined by the export format.
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
BODY_MASS = "HKQuantityTypeIdentifierBodyMass"
BODY_FAT = "HKQuantityTypeIdentifierBodyFatPercentage"
LEAN_BODY_MASS = "HKQuantityTypeIdentifierLeanBodyMass"
BODY_MASS_INDEX = "HKQuantityTypeIdentifierBodyMassIndex"
BODY_TYPES = (BODY_MASS, BODY_FAT, LEAN_BODY_MASS, BODY_MASS_INDEX)

EXPORT_KEY = ["subject_id", "export_id", "exported_at"]
LATEST_EXPORT_ORDER = ["exported_at DESC", "export_id DESC"]

_RECORD_ATTRIBUTES = (
    "type",
    "sourceName",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
)
_PARSED_CHUNK_SCHEMA = f"well_formed boolean, records array<struct<{', '.join(f'{name} string' for name in _RECORD_ATTRIBUTES)}>>"
PARSED_EXPORT_SCHEMA = f"subject_id bigint, export_id bigint, exported_at timestamp_ntz, {_PARSED_CHUNK_SCHEMA}"


def parse_exports(
    exports_df: DataFrame, record_types: Collection[str], split_bytes: int | None = None
) -> DataFrame:
    """Parse each export's top-level records of ``record_types`` into ``records`` arrays and checkpoint the result.

    Exports are read from ``xml_text`` (string or binary) if that column exists. Otherwise they are streamed from
    the file at ``uri``, of size ``file_bytes``, at about ``split_bytes`` per task. An unreadable file fails the
    task and is not treated as malformed.

    A large export produces multiple rows. Only the last has ``well_formed`` set, because validation requires
    reading the entire document. Spark's built-in parser stops at the end of the root element.
    """
    if "xml_text" not in exports_df.columns:
        xml_format = FileFormat(
            StructType.fromDDL(_PARSED_CHUNK_SCHEMA),
            guess_child,
            partial(read_stretch, record_types=record_types),
        )
        parsed_df = read_files_in_splits(
            exports_df.select(*EXPORT_KEY, "uri", "file_bytes"), xml_format, split_bytes
        )
        return parsed_df.drop("uri", "file_bytes")

    schema = StructType.fromDDL(PARSED_EXPORT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, document in zip(
                batch.select(EXPORT_KEY).to_pylist(), batch["xml_text"]
            ):
                for parsed_chunks in read_document(
                    _iter_chunks(document.as_py() or ""), record_types
                ):
                    yield pa.RecordBatch.from_pylist(
                        [key | chunk for chunk in parsed_chunks], arrow_schema
                    )

    return materialize(
        repartition_if_small(
            exports_df.select(*EXPORT_KEY, "xml_text"), "export_id"
        ).mapInArrow(parse_batches, schema)
    )


def _iter_chunks(document: str | bytes) -> Iterator[str | bytes]:
    return (document[start : start + CHUNK] for start in range(0, len(document), CHUNK))


def get_export_validity(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed export with its ``well_formed`` flag."""
    return parsed_df.where("well_formed IS NOT NULL").drop("records")


def get_latest_exports(parsed_df: DataFrame) -> DataFrame:
    """Return the ``export_id`` of each subject's latest well-formed export."""
    latest_df = first_per_key(
        get_export_validity(parsed_df).where("well_formed"),
        ["subject_id"],
        LATEST_EXPORT_ORDER,
    )
    return latest_df.select("subject_id", "export_id")


def extract_export_records(
    parsed_df: DataFrame, id_attributes: Sequence[str]
) -> DataFrame:
    """Return one typed row per record. Source records have no ID, so one is built from ``id_attributes``."""
    id_parts = ", ".join(
        f"coalesce(record.{attribute}, 'None')" for attribute in id_attributes
    )
    records_df = parsed_df.selectExpr(
        "subject_id",
        "export_id",
        "exported_at AS loaded_at",
        "explode(records) AS record",
    )
    return records_df.selectExpr(
        "*",
        f"concat_ws('_', {id_parts}) AS id",
        "record.type AS type",
        "record.sourceName AS source",
        f"{wall_clock('record.startDate')} AS start_date",
        f"{wall_clock('record.endDate')} AS end_date",
        f"{number('record.value')} AS value",
        "record.unit AS unit",
        f"{wall_clock('record.creationDate')} AS creation",
    )


def extract_heart_rate_records(parsed_df: DataFrame) -> DataFrame:
    """Return heart-rate records as ``raw_heart_rate`` rows. ``heart_rate`` is null for non-numeric values."""
    records_df = extract_export_records(parsed_df, ["startDate", "sourceName"]).where(
        f"type = '{HEART_RATE}'"
    )
    return records_df.selectExpr(
        "*", "value AS heart_rate", _raw_json_sql("id", "heart_rate")
    )


def extract_body_composition_records(parsed_df: DataFrame) -> DataFrame:
    """Return body measurements as ``raw_body_composition`` rows."""
    records_df = extract_export_records(
        parsed_df, ["startDate", "sourceName", "type"]
    ).where(f"type IN {BODY_TYPES}")
    return records_df.selectExpr("*", _raw_json_sql("id, type", "value"))


def _raw_json_sql(id_columns_sql: str, value_alias: str) -> str:
    """Build SQL that serializes the raw attributes to JSON, preserving the UTC offsets that parsed timestamps drop."""
    return f"""to_json(struct({id_columns_sql}, source, record.startDate AS start_date, record.endDate AS end_date,
        record.value AS {value_alias}, unit, record.creationDate AS creation),
        map('ignoreNullFields', 'false')) AS raw_json"""
