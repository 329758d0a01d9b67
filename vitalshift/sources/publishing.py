"""Publish results to stable paths for users and BI tools."""

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalshift.sources.filesystem import StoragePath, path_exists

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": True}, "parquet": {}}


@dataclass
class ExportDirectory:
    """The output directory ``<parent>/<name>``, which contains only the files of the latest completed write.

    Writes are staged in ``<parent>/_staged`` and renamed into place once complete, so a failed write leaves
    the published data unchanged. The previous version is archived under ``<parent>/_earlier/<name>``. CSV files
    have a header, and nulls are written as empty fields.
    """

    spark: SparkSession
    parent: str
    name: str
    file_format: str = "csv"
    _edition: str | None = field(default=None, init=False)

    @property
    def path(self) -> str:
        """The path of the published output."""
        return f"{self.parent}/{self.name}"

    def write(self, df: DataFrame) -> DataFrame:
        """Stage and publish ``df``, then read back and return the published data."""
        self.stage(df)
        self.publish()
        return self.read(df.schema)

    def stage(self, df: DataFrame) -> None:
        """Write the next version to the staging directory without publishing it."""
        if (
            path_exists(self.spark, f"{self.path}/commit=*")
            and self.file_format == "parquet"
        ):
            raise ValueError(
                f"{self.path} is a table of a warehouse; publish to a folder of its own"
            )
        version_dir = f"{self.name}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
        df.write.options(**_FORMAT_OPTIONS[self.file_format]).save(
            f"{self.parent}/_staged/{version_dir}", self.file_format
        )
        self._edition = version_dir

    def publish(self) -> None:
        """Move the staged version to the output path, archiving any previous version."""
        if not self._edition:
            raise ValueError(f"nothing is staged for {self.path}")
        if path_exists(self.spark, self.path):
            StoragePath(self.spark, self.path).move_to(
                f"{self.parent}/_earlier/{self._edition}"
            )
        StoragePath(self.spark, f"{self.parent}/_staged/{self._edition}").move_to(
            self.path
        )
        self._edition = None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the published data. Without a schema, all CSV columns are read as strings."""
        return self.spark.read.options(**_FORMAT_OPTIONS[self.file_format]).load(
            self.path, self.file_format, schema
        )
