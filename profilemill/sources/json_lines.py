"""Read and write JSON Lines files with one profile per line and optional ``ingest_id`` and ``arrival_ts`` keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from profilemill.operators.messages import expand_profile, parse_messages
from profilemill.schemas import ARCHIVE, LONG, PROFILE, STRING, build_struct


def read_profile_json(
    spark: SparkSession, path: str, schema: StructType = PROFILE
) -> DataFrame:
    """Return one row per non-blank line, with the ``schema`` fields and a ``flaw`` if the line is not a JSON object.

    A missing ``ingest_id`` defaults to a negative hash of the file path, line number and content. It is stable across
    loads and differs between duplicate lines. A missing ``arrival_ts`` defaults to the file's modification time.
    """
    line = col("value")
    messages = (
        _read_numbered_lines(spark, path)
        .where(trim(line) != "")
        .select(
            xxhash64("file", "line_no", line).bitwiseOR(-(2**63)).alias("line_id"),
            "file_ts",
            line.cast("binary").alias("value"),
        )
    )
    parsed = expand_profile(
        parse_messages(
            messages, build_struct(schema, ingest_id=LONG, arrival_ts=STRING)
        )
    )
    return parsed.select(
        coalesce("ingest_id", "line_id").alias("ingest_id"),
        coalesce(col("arrival_ts").try_cast("timestamp"), "file_ts").alias(
            "arrival_ts"
        ),
        "flaw",
        *schema.names,
    )


def write_profile_json(archive: DataFrame, path: str) -> None:
    """Write archived records in the format that :func:`read_profile_json` reads."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    archive.select(*ARCHIVE.names).write.json(
        path, timestampFormat=timestamp_format, ignoreNullFields=False
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file`` and ``line_no``, independent of input splits and without shuffling the lines."""
    lines = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("file_ts"),
        monotonically_increasing_id().alias("row"),
    )
    splits = lines.groupBy("file", "split").agg(
        F.min("row").alias("first_row"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("rows")
    # Small enough to broadcast: one row per input split planned by the driver.
    offsets = broadcast(
        splits.select(
            "file", "split", (preceding_rows - col("first_row")).alias("shift")
        )
    )
    return lines.join(offsets, ["file", "split"]).withColumn(
        "line_no", col("row") + col("shift")
    )
