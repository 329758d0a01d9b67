"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 16

# Performance and memory tuning. These settings do not affect results.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One row can hold a whole export or sample array, so keep batch sizes small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every streaming query would recompile the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config, overridden by ``settings``."""
    builder = SparkSession.builder.appName("vitalshift").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vitalshift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/vitalshift-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits steps to a thread pool, so independent Spark jobs can use idle cores.

    On exit, wait for all steps to finish, then raise the first failure in submission order.
    """
    futures: list[Future] = []

    def submit(step: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield submit
    for future in futures:
        future.result()
