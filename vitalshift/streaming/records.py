"""Flows that maintain the latest version of each raw record.

The target table serves as the deduplication state: each batch is compared with its keys and versions,
so record payloads never accumulate in Spark's state store.
"""

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import union_all
from vitalshift.plans.ingest.loads import Loader
from vitalshift.session import side_by_side
from vitalshift.sources import pages
from vitalshift.sources.catalog import RECORD_KEY, SCHEMAS, get_stored_table
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Warehouse
from vitalshift.streaming.flow import Flow

LATEST_RECORD_ORDER = ["loaded_at DESC"]


def build_current_sleep_flow(raw_sleep: DataFrame, warehouse: Warehouse) -> Flow:
    """Build a flow that upserts the most recently loaded version of each sleep record."""
    table = warehouse.table(
        "live_sleep", SCHEMAS["raw_sleep"], RECORD_KEY, bucketed=True
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert_best(batch_df, LATEST_RECORD_ORDER, IdSet(batch_df))

    return Flow("live_sleep", warehouse, raw_sleep, process_batch, table.read)


def build_landed_records_flow(api_pages: DataFrame, warehouse: Warehouse) -> Flow:
    """Build a flow that loads each batch of API pages without a high-water mark. Missing raw tables start empty.

    The result contains every record whose stored version came from an API page, regardless of which loader wrote it.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader = Loader(
            warehouse.spark, warehouse.path, warehouse.path, {"api_pages": batch_df}
        )
        with side_by_side(warehouse.spark) as submit:
            for endpoint in pages.ENDPOINTS:
                submit(loader.load_pages, endpoint)

    def read_result() -> DataFrame:
        columns = [
            *RECORD_KEY,
            "source_id AS page_id",
            "position",
            "raw_json",
            "loaded_at",
        ]
        return union_all(
            get_stored_table(warehouse.spark, warehouse.path, table_name)
            .read()
            .selectExpr(f"'{endpoint}' AS endpoint", *columns)
            for endpoint, table_name in pages.ENDPOINT_TABLES.items()
        ).filter("page_id IS NOT NULL")

    return Flow(
        "live_pages",
        warehouse,
        api_pages.filter(f"endpoint IN {pages.ENDPOINTS}"),
        process_batch,
        read_result,
    )
