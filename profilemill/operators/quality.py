"""Data quality checks for topic messages and for the archive before it is loaded."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    length,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    trim,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, IntegerType, StructType

from profilemill.functions.dates import calendar_age, exact_age, parse_iso_timestamp
from profilemill.functions.json_text import json_type, parse_variant
from profilemill.functions.text import decode_message
from profilemill.operators.frames import with_column_evaluated_once
from profilemill.schemas import PROFILE, leaf_paths, walk_fields
from profilemill.session import configure, materialize

# Offsets are unique within a topic partition, so this also bounds the number of messages per slice.
_OFFSETS_PER_SLICE = 2**13
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def validate_ages(archive: DataFrame) -> DataFrame:
    """Compare each record's stated age with the age in completed years on the day it was fetched."""
    birth_ts = col("born")
    arrival_ts = col("arrival_ts")
    stated_age = col("stated_age")
    records = archive.select(
        "ingest_id",
        arrival_ts,
        col("dob.age").alias("stated_age"),
        parse_iso_timestamp(col("dob.date")).alias("born"),
    )
    ages = records.distinct().withColumns(
        {
            "exact_age": exact_age(birth_ts, arrival_ts),
            "calendar_age": calendar_age(birth_ts, arrival_ts),
        }
    )
    status = (
        when(birth_ts.isNull(), "no_birth_date")
        .when(col("exact_age").isNull(), "future_birth")
        .when(stated_age.isNull(), "no_stated_age")
        .when(stated_age == col("exact_age"), "match")
        .otherwise("mismatch")
    )
    return ages.select(
        "ingest_id", "stated_age", "exact_age", "calendar_age", status.alias("verdict")
    )


def field_completeness(archive: DataFrame) -> DataFrame:
    """Report record, null, blank and distinct counts and the maximum length for each profile leaf field."""
    paths = leaf_paths(PROFILE)
    value = col("value")
    record_count = col("count")
    flattened = archive.select(
        "ingest_id",
        *(col(path).cast("string").alias(f"_{n}") for n, path in enumerate(paths)),
    )
    unpivoted = flattened.distinct().select(
        posexplode(array(*flattened.columns[1:])).alias("leaf", "value")
    )

    # Add a zero-count row per leaf field so that every field is reported even when the archive is empty.
    placeholders = archive.sparkSession.range(len(paths), numPartitions=1).select(
        col("id").cast("int").alias("leaf"),
        lit(None).cast("string").alias("value"),
        lit(0).alias("count"),
    )
    report = (
        unpivoted.groupBy("leaf", "value")
        .count()
        .unionByName(placeholders)
        .groupBy("leaf")
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum(when(value.isNull(), record_count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", record_count).otherwise(0)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return report.select(
        get(lit(paths), col("leaf")).alias("field"), *report.columns[1:]
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report unknown keys and type mismatches against the profile schema, with first and last seen times.

    Messages with the same inferred schema have the same issues, so they are aggregated first and
    only one sample per schema is inspected.
    """
    configure(messages.sparkSession)
    parsed = parse_variant(decode_message(col("value")))
    schema_stats = messages.groupBy(schema_of_variant(parsed).alias("shape")).agg(
        F.min("ingest_id").alias("ingest_id"),
        count("*").alias("messages"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    samples = messages.join(materialize(schema_stats.drop("shape")), "ingest_id")
    parsed_samples = with_column_evaluated_once(samples, "document", parsed)
    document = col("document")
    structs = {"": PROFILE} | {
        f"{path}.": dtype
        for path, dtype in walk_fields(PROFILE)
        if isinstance(dtype, StructType)
    }
    members = (
        struct(
            lit(prefix).alias("prefix"),
            try_variant_get(
                document, f"$.{prefix}".rstrip("."), "map<string, variant>"
            ).alias("members"),
        )
        for prefix in structs
    )
    keys = parsed_samples.select("*", inline(array(*members))).select(
        "*", explode("members").alias("key", "member")
    )

    # A key containing a dot is always unknown, even if it matches the path of a declared field.
    path = concat("prefix", "key")
    actual_type = json_type(col("member"))
    declared_types = from_json(
        lit(
            json.dumps(
                {name: _json_type_of(dtype) for name, dtype in walk_fields(PROFILE)}
            )
        ),
        "map<string, string>",
    )
    expected_type = when(
        ~col("key").contains("."), try_element_at(declared_types, path)
    )
    issue = when(expected_type.isNull(), "unknown_key").when(
        (actual_type != expected_type) & (actual_type != "null"), "wrong_type"
    )
    checked_keys = keys.select(
        *schema_stats.columns[1:],
        path.alias("path"),
        issue.alias("issue"),
        actual_type.alias("json_type"),
    )
    issues = checked_keys.where(col("issue").isNotNull()).distinct()
    return issues.groupBy("path", "issue", "json_type").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def audit_offsets(
    messages: DataFrame, offsets_per_slice: int = _OFFSETS_PER_SLICE
) -> DataFrame:
    """Report offset gaps and out-of-order messages (by send time) for each topic partition.

    The topic is read once, so the metrics are consistent even while it grows. Each slice of offsets is audited
    independently, then adjusted using the last offset and latest send time of the preceding slices.
    """
    slices = materialize(_audit_slices(messages, offsets_per_slice))
    preceding_window = (
        Window.partitionBy("slice.topic_partition")
        .orderBy("slice.number")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    slice_state = slices.select(
        "slice",
        _offset_gap(
            F.max("last_offset").over(preceding_window), col("first_offset")
        ).alias("gap"),
        F.max("latest_sent").over(preceding_window).alias("sent_before"),
    )
    gap = col("gap")
    late_timestamps = F.filter(
        "sent_in_order", lambda sent_ts: sent_ts < col("sent_before")
    )
    return (
        slices.join(slice_state, "slice")
        .groupBy(col("slice.topic_partition").alias("topic_partition"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(gap > 0)).alias("gap_count"),
            F.sum(col("missing_offsets") + gap).alias("missing_offsets"),
            F.max(greatest("longest_gap", gap)).alias("longest_gap"),
            F.sum(col("out_of_order") + size(late_timestamps)).alias("out_of_order"),
        )
    )


def _audit_slices(messages: DataFrame, offsets_per_slice: int) -> DataFrame:
    offset = col("topic_offset")
    sent_ts = col("sent_ts")
    gap = col("gap")
    slice_key = struct(
        "topic_partition", floor(offset / offsets_per_slice).alias("number")
    )
    slice_window = Window.partitionBy("slice").orderBy(offset)
    annotated = messages.select(slice_key.alias("slice"), offset, sent_ts).withColumns(
        {
            "gap": _offset_gap(lag(offset).over(slice_window), offset),
            "is_late": coalesce(
                sent_ts
                < F.max(sent_ts).over(slice_window.rangeBetween(*_PRECEDING_FRAME)),
                lit(False),
            ),
        }
    )
    return annotated.groupBy("slice").agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(gap > 0).alias("gap_count"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("longest_gap"),
        count_if("is_late").alias("out_of_order"),
        F.max(sent_ts).alias("latest_sent"),
        collect_list(when(offset.isNotNull() & ~col("is_late"), sent_ts)).alias(
            "sent_in_order"
        ),
    )


def _offset_gap(previous_offset: Column, offset: Column) -> Column:
    return greatest(offset - previous_offset - 1, lit(0))


def _json_type_of(dtype: DataType) -> str:
    return (
        "object"
        if isinstance(dtype, StructType)
        else "number" if isinstance(dtype, IntegerType) else "string"
    )
