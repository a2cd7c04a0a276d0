"""Document fingerprints as bottom-k sketches (Broder, 1997): the ``k`` least hashes of a text's word shingles.

A sketch is a sorted array of longs, so that merging and every estimate are plain column expressions. All sketches
that meet in one expression must have been made with the same ``k`` and width. A sketch with fewer than ``k``
hashes is its whole set, and estimates from such sketches are exact.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from profilemill.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from profilemill.llm.corpus import make_arrow_udf
from profilemill.llm.shingles import shingle_sets
from profilemill.operators.skew import first_per_key

SKETCH_SIZE = 128


def sketch(
    spark: SparkSession, text: Column | str, k: int = SKETCH_SIZE, width: int = 5
) -> Column:
    """The sketch of a whole text. Equal texts have equal sketches; that of a null or blank text is empty."""
    if k < 2 or width < 1:
        raise ValueError("k must be at least 2, and width positive")

    def least_hashes(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(Ragged.of_bytes(texts), width)
        lengths = np.minimum(sets.lengths, k)
        return Ragged(
            sets.values[concat_ranges(sets.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        ).to_lists()

    return make_arrow_udf(spark, least_hashes, "array<long>")(text)


def with_sketch(docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5) -> DataFrame:
    """Add the ``sketch`` of each row's ``text``, in place of any column of that name and without a shuffle.

    A text of any length is hashed whole. Repeated rows get the same sketch, and an empty table stays empty.
    """
    return docs.withColumn("sketch", sketch(docs.sparkSession, "text", k, width))


def with_similarity(
    docs: DataFrame, others: Sequence[str], k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """:func:`with_sketch`, and each of the text columns ``others`` replaced by how it compares with ``text``.

    That is a struct of its own ``sketch``, its ``resemblance`` to the text, and the text's ``containment`` in it.
    """
    sketches = {name: sketch(docs.sparkSession, name, k, width) for name in others}
    sketched = with_sketch(docs, k, width).withColumns(sketches)

    def compared(other: Column) -> Column:
        measures = (
            how(col("sketch"), other, k).alias(how.__name__)
            for how in (resemblance, containment)
        )
        return struct(other.alias("sketch"), *measures)

    return sketched.withColumns({name: compared(col(name)) for name in others})


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sets of shingles."""
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches_by_key(
    parts: DataFrame, key: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged ``sketch`` per ``key``, such as a book from its chapters or a source from its documents.

    The hashes are made distinct and cut to ``k`` per task before those of a key meet, so a key may be hot.
    """
    keyed = parts.select(
        struct(*key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    least = first_per_key(keyed, ["key"], [col("hash").asc_nulls_last()], k)
    return (
        least.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_cardinality(a: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated size of the set, from how far its ``k``-th hash is into the range of hashes."""
    covered = (try_element_at(a, lit(k)).cast("double") + 2.0**63) / 2.0**64
    return coalesce(try_divide(lit(k - 1), covered), size(a).cast("double"))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated Jaccard similarity, from 0 to 1. Two empty sketches are alike, and a null one gives null."""
    common, own, other = _sampled_sizes(a, b, k)
    return when(
        a.isNotNull() & b.isNotNull(),
        coalesce(try_divide(common, own + other - common), lit(1.0)),
    )


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has too.

    It is 1 if ``a`` is empty. It is null if a sketch is, or if ``a`` is so much the smaller that none of it was
    sampled.
    """
    common, own, _ = _sampled_sizes(a, b, k)
    return when((size(a) == 0) & b.isNotNull(), 1.0).otherwise(try_divide(common, own))


def sketch_to_hex(a: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(a, lambda value: lpad(F.hex(value), 16, "0")), "")


def _sampled_sizes(a: Column, b: Column, k: int) -> tuple[Column, Column, Column]:
    """The sizes of the intersection and of both sets within the range of hashes that both sketches cover fully."""
    last_a, last_b = (
        coalesce(try_element_at(one, lit(k)), lit(2**63 - 1)) for one in (a, b)
    )
    own = size(F.filter(a, lambda value: value <= last_b))
    other = size(F.filter(b, lambda value: value <= last_a))
    return size(array_intersect(a, b)), own, other
