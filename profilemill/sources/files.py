"""Folder operations on any file system that Spark supports."""

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_MAX_BYTES_PER_BATCH = 32 * 2**30
# By default, Spark ignores new files whose timestamp is over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


class Folder:
    """A path with the Hadoop file system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        # Every JVM call is a round trip, so fetch all paths as a single string: "{dir/a,dir/b}".
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(entries)
        return sorted(entry[:-1] for entry in listing.split(f"{self.address()}/")[1:])

    def has_data(self) -> bool:
        """Return whether the folder has any entry that Spark's readers do not skip as hidden."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def add_empty_file(self, name: str) -> None:
        """Create an empty file in the folder, failing if it already exists."""
        self._system.create((self / name)._location, False).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to a path that does not exist yet. A concurrent rename to that path is not an error."""
        if (
            not self._system.rename(self._location, target._location)
            and not target.exists()
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: "Folder") -> None:
        """Copy the folder to a path that does not exist yet. Only suitable for small folders."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._system,
            self._location,
            target._system,
            target._location,
            False,
            hadoop_conf,
        )

    def remove(self) -> None:
        """Delete the folder recursively. Only use on folders written by the current run."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on exit. Only use on folders written by the current run."""
        self._system.deleteOnExit(self._location)

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


def parquet_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and limits the size of each micro-batch."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(maxFileAge=_MAX_FILE_AGE, **limit)
