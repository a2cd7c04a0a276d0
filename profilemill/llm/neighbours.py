"""Pair each document with its neighbour in ID order, without a single-partition sort of the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, posexplode, xxhash64

from profilemill.llm.corpus import make_arrow_udf
from profilemill.session import shuffle_partitions

_BLOCKS_PER_PARTITION = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the next text in descending ID order, wrapping around at the end.

    IDs must be unique and non-null. Null text becomes an empty string. A single document is paired with itself, and
    empty input returns an empty DataFrame.

    IDs are range-partitioned into blocks using a bounded sample of IDs as boundaries. Each boundary document is also
    replicated to the next higher block, so a window partitioned by block finds every neighbour.
    """
    spark = docs.sparkSession
    ids_df = docs.select("doc_id")
    sampled_df = ids_df.orderBy(xxhash64("doc_id")).limit(
        _BLOCKS_PER_PARTITION * shuffle_partitions(spark)
    )
    bounds = np.unique(
        sampled_df.union(ids_df.agg(F.max("doc_id")))
        .dropna()
        .toArrow()["doc_id"]
        .to_numpy()
    )

    def assign_blocks(doc_ids: pa.Array) -> pa.Array:
        values = doc_ids.fill_null(0).to_numpy()
        blocks = np.minimum(np.searchsorted(bounds, values), len(bounds) - 1)
        return pa.array(
            [
                [block, (block + 1) % len(bounds)] if is_boundary else [block]
                for block, is_boundary in zip(blocks.tolist(), bounds[blocks] == values)
            ]
        )

    block_ids = make_arrow_udf(spark, assign_blocks, "array<long>")("doc_id")
    texts_df = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text"), block_ids.alias("places")
    )
    exploded_df = texts_df.select(
        "doc_id", "text", posexplode("places").alias("lent", "block")
    )
    neighbour_text = lag("text").over(
        Window.partitionBy("block").orderBy(desc("lent"), "doc_id")
    )
    return (
        exploded_df.withColumn("next_text", neighbour_text)
        .where(col("lent") == 0)
        .select("doc_id", "text", "next_text")
    )
