"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.partitioning import repartition_if_small

# Columns the operators require in each table. Extra columns pass through or are ignored.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory). Documents that fit one file split are repartitioned across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"{data_dir}/{name}.parquet lacks {', '.join(missing)}")
    return repartition_if_small(df) if name == "documents" else df
