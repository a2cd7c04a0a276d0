"""Corpus table access and Spark helpers shared by several operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import DataType

from profilemill.operators.graph import connected_components
from profilemill.operators.skew import lookup_join
from profilemill.sources.dataset import table_path

# A task's arrays take several times the memory of its batch, so Spark's default is too large for small executors.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, marked nondeterministic so that Spark evaluates it only once per row."""
    limit_arrow_batch_size(spark)
    return arrow_udf(func, return_type).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def left_join_replacing_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, matching ``join_key`` against the lookup's ``key`` column.

    The lookup's other columns replace any with the same names and are null for unmatched rows. Spark's adaptive query
    execution handles skewed keys.
    """
    key_col = unique_column_name(df, "own_key")
    lookup_col = unique_column_name(df, "found")
    fields = [field for field in lookup_df.columns if field != "key"]
    packed_df = lookup_df.select(struct("key", *fields).alias(lookup_col))
    joined_df = df.withColumn(key_col, join_key).join(
        packed_df, col(key_col) == col(lookup_col)["key"], "left"
    )
    return joined_df.withColumns(
        {field: col(lookup_col)[field] for field in fields}
    ).drop(key_col, lookup_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for documents in ``fold``, one of ``num_folds`` deterministic, roughly equal-sized folds."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def count_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def with_roots(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``node`` of each connected component. ``links_df`` has rows of linked ``members``."""
    roots_df = connected_components(links_df).select("node", "root")
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(nodes_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` among nodes with the same ``root``."""
    return lookup_join(
        nodes_df,
        nodes_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
