"""List files, write markers and move directories on any Spark-supported file system. Never deletes data."""

from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Fingerprint of a file's current state. It changes when the file is moved or rewritten.
FILE_VERSION_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

FILE_METADATA_EXPRS = (
    "_metadata.file_path AS uri",
    "_metadata.file_size AS file_bytes",
)

# Maps Hadoop URI schemes to PyArrow schemes for the file systems that Python tasks can also open.
_EXECUTOR_FS_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


@dataclass
class StoragePath:
    """A Hadoop path or glob pattern. All methods avoid per-file JVM calls."""

    spark: SparkSession
    path: str

    def __post_init__(self):
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def matches(self) -> list[str]:
        """Return a sorted list of the existing paths that match the pattern."""
        if not (statuses := self._files.globStatus(self._path)):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def is_file(self) -> bool:
        """Return whether the path is a single file. The path must exist."""
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return a version string that changes when a data file at or under the path is added, removed or modified."""
        status = self._files.getFileStatus(self._path)
        if status.isFile():
            fingerprint = status.getLen(), status.getModificationTime()
        else:
            fingerprint = (
                list_files(self.spark, self.path)
                .selectExpr("count(*)", "bit_xor(file_version)")
                .first()
            )
        return f"{self.uri()}@{fingerprint[0]}:{fingerprint[1]}"

    def write_text(self, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self._files.exists(self._path):
            return ""
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        destination = StoragePath(self.spark, target)._path
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path, destination
        ):
            raise OSError(f"could not move {self.path} to {target}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    return bool(StoragePath(spark, path).matches())


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``uri``, ``file_bytes`` and ``file_version`` of each data file at or under ``path``.

    No files are opened. Spark lists many directories in parallel, and the rows are not collected to the driver.
    """
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    metadata_df = files_df.selectExpr(
        *FILE_METADATA_EXPRS, f"{FILE_VERSION_EXPR} AS file_version"
    )
    # Without coalescing, Spark would plan as many tasks as it needs to read the file contents.
    return metadata_df.coalesce(spark.sparkContext.defaultParallelism)


def is_executor_readable(uri: str) -> bool:
    """Return whether ``get_executor_filesystem`` supports the URI's scheme."""
    return uri.partition(":")[0] in _EXECUTOR_FS_SCHEMES


def get_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for a Python task, using the executor's credentials."""
    scheme, _, location = uri.partition(":")
    if scheme not in _EXECUTOR_FS_SCHEMES:
        raise ValueError(
            f"tasks cannot open {uri}; use one of {', '.join(_EXECUTOR_FS_SCHEMES)}"
        )
    return fs.FileSystem.from_uri(
        f"{_EXECUTOR_FS_SCHEMES[scheme]}:{quote(location, safe='/:@%')}"
    )
