"""Spark session setup, configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from profilemill.sources.files import Folder

_REQUIRED_SETTINGS = {
    # A type mismatch nulls only the affected field, not the whole profile.
    "spark.sql.json.enablePartialResults": "true",
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, so time range filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Encrypted emails are uniformly distributed, so min/max statistics cannot prune row groups, but a Bloom filter can.
    # The filter is sized adaptively to the emails in each row group, up to 1 MB.
    "parquet.bloom.filter.enabled#email": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#email": "10",
}

# Spark prints binary literals in hex, so without redaction AES keys would appear in explain output. Spark does not
# apply this redaction to the plan graphs in its event log.
_REDACTION_CONF_KEY = "spark.sql.redaction.string.regex"
_KEY_LITERAL_PATTERN = "0x[0-9A-F]{32,64}"

_PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The remaining settings reduce micro-batch overhead: skip call site capture for each expression, share
    # generated code across the cloned sessions that run streams, and log plans in short form.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("profilemill").config(
        map={**_PREFERRED_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(_REDACTION_CONF_KEY, None) is None:
        spark.conf.set(_REDACTION_CONF_KEY, _KEY_LITERAL_PATTERN)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that all executors can access."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="profilemill-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a DataFrame backed by that copy.

    The copy truncates the lineage, survives executor loss and has a known size, which helps Spark choose
    join strategies. It is deleted when the application exits. Jobs that no longer need their copies after
    returning should use :class:`Scratch` instead.
    """
    folder = Folder(rows.sparkSession, work_folder(rows.sparkSession, "scratch"))
    materialized_df = _write_and_read_back(rows, folder)
    folder.remove_at_exit()
    return materialized_df


class Scratch:
    """Context manager that materializes DataFrames like :func:`materialize` and deletes the files on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, work_folder(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        return _write_and_read_back(rows, self._folder / uuid.uuid4().hex, partition_by)


def _write_and_read_back(
    rows: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    # The shuffle files are not read again after the write, so let the executors clean them up.
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(folder.path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
