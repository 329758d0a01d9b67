"""Helpers for building input rows and writing them to a data directory. All values are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vitalshift.sources.catalog import SCHEMAS

LOADED_AT = datetime(2025, 7, 1)
WATCH_SOURCE = "Test’s Wrist Watch"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=number)


def timestamp_at(number: int, hour: float = 12, seconds: float = 0) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=number, hours=hour, seconds=seconds)


def hours_after_load(hours: int) -> datetime:
    return LOADED_AT + timedelta(hours=hours)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def write_tables(folder: Path, **tables: list[dict] | pa.Table) -> str:
    """Append one Parquet part file to each named table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def _serialize_payload(payload) -> str | None:
    return (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )


def raw_record(
    id: str, day_offset: int | None, payload, subject: int = 1, loaded: int = 0
) -> dict:
    """Build a raw_sleep or raw_readiness row."""
    record_date = None if day_offset is None else day(day_offset)
    return {
        "subject_id": subject,
        "id": id,
        "day": record_date,
        "raw_json": _serialize_payload(payload),
        "loaded_at": hours_after_load(loaded),
    }


def sleep_record(
    day_offset: int | None,
    subject: int = 1,
    id: str | None = None,
    loaded: int = 0,
    **fields,
) -> dict:
    return raw_record(
        id or f"n{day_offset}",
        day_offset,
        {"type": "long_sleep", "total_sleep_duration": 25000, **fields},
        subject,
        loaded,
    )


def nights(values, subject: int = 1, field: str = "average_hrv") -> list[dict]:
    return [
        sleep_record(day_offset, subject, **{field: value})
        for day_offset, value in enumerate(values)
    ]


def activity(
    id: str,
    start: datetime | None,
    subject: int = 1,
    loaded: int = 0,
    payload=None,
    **columns,
) -> dict:
    defaults = {
        "name": "Test",
        "sport_type": "Run",
        "elapsed_time": 600,
        "distance": 2000.0,
    }
    base_row = {
        "subject_id": subject,
        "id": id,
        "start_date": start,
        "loaded_at": hours_after_load(loaded),
    }
    return {
        **base_row,
        **defaults,
        "raw_json": _serialize_payload(payload or {}),
        **columns,
    }


def streams(
    activity_id: str, subject: int = 1, loaded: int = 0, **values_by_type
) -> list[dict]:
    base_row = {
        "subject_id": subject,
        "activity_id": activity_id,
        "loaded_at": hours_after_load(loaded),
    }
    return [
        {
            **base_row,
            "stream_type": stream_type,
            "stream_json": _serialize_payload(values),
        }
        for stream_type, values in values_by_type.items()
    ]


def heart_rate_reading(
    timestamp: datetime | None,
    value: float | None,
    subject: int = 1,
    source: str | None = WATCH_SOURCE,
) -> dict:
    base_row = {
        "subject_id": subject,
        "id": "r",
        "raw_json": "{}",
        "loaded_at": LOADED_AT,
    }
    return {**base_row, "source": source, "start_date": timestamp, "heart_rate": value}


def measurement(
    timestamp: datetime | None,
    measurement_type: str,
    value: float | None,
    subject: int = 1,
) -> dict:
    base_row = {
        "subject_id": subject,
        "id": "m",
        "raw_json": "{}",
        "loaded_at": LOADED_AT,
    }
    return {
        **base_row,
        "type": measurement_type,
        "start_date": timestamp,
        "value": value,
    }


def subject_row(
    subject: int = 1, shift_hours: int | None = 0, zone: str | None = None, **columns
) -> dict:
    defaults = {"cohort": "general", "watch_source": WATCH_SOURCE}
    return {
        "subject_id": subject,
        "utc_shift_hours": shift_hours,
        "time_zone": zone,
        **defaults,
        **columns,
    }


def boundary(signal: str | None, day_offset: int | None, subject: int = 1) -> dict:
    return {
        "subject_id": subject,
        "signal_name": signal,
        "boundary_date": None if day_offset is None else day(day_offset),
    }


def note(
    note_id: int,
    day_offset: int | None,
    event_kind: str | None,
    text: str | None = "note",
    subject: int = 1,
) -> dict:
    event_date = None if day_offset is None else day(day_offset)
    return {
        "note_id": note_id,
        "subject_id": subject,
        "event_date": event_date,
        "event_kind": event_kind,
        "note_text": text,
    }


def api_page(
    page_id: int,
    endpoint: str,
    body,
    subject: int = 1,
    fetched: int = 0,
    status: int | None = 200,
) -> dict:
    base_row = {
        "page_id": page_id,
        "subject_id": subject,
        "endpoint": endpoint,
        "page_no": 1,
    }
    return {
        **base_row,
        "fetched_at": hours_after_load(fetched),
        "http_status": status,
        "body": _serialize_payload(body),
    }


def stream_response(
    response_id: int,
    activity_id: str,
    body,
    subject: int = 1,
    fetched: int = 0,
    status=200,
) -> dict:
    base_row = {
        "response_id": response_id,
        "subject_id": subject,
        "activity_id": activity_id,
    }
    return {
        **base_row,
        "fetched_at": hours_after_load(fetched),
        "http_status": status,
        "body": _serialize_payload(body),
    }


def export(
    export_id: int, xml: str | None, subject: int = 1, exported: int = 0
) -> dict:
    return {
        "export_id": export_id,
        "subject_id": subject,
        "exported_at": hours_after_load(exported),
        "xml_text": xml,
    }
