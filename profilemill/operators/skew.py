"""Joins and top-N-per-key selection that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from profilemill.operators.frames import estimated_bytes
from profilemill.session import shuffle_partitions

HEAVY_KEY_ROWS = 10_000
_MAX_HEAVY_KEYS = 4096
_TILE_ROWS = 256


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with their row number in ``rank_col`` if given.

    For ``n`` up to 1,000 Spark applies the limit before the shuffle as well as after it, so each task
    shuffles at most ``n`` rows per key.
    """
    row_number_col = rank_col or "_position"
    ranked = rows.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    top_n = ranked.where(col(row_number_col) <= n)
    return top_n if rank_col else top_n.drop(row_number_col)


def build_heavy_key_predicate(
    rows: DataFrame, key: Sequence[str], heavy_rows: int = HEAVY_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with more than ``heavy_rows`` rows, or None if there are none.

    Triggers a Spark job over the key columns. Only the hashes of the few thousand heaviest keys are collected;
    any other key has too small a share of the rows to cause skew. The predicate only affects partitioning,
    never the result.
    """
    key_hash = xxhash64(*key)
    heavy_key_counts = (
        rows.groupBy(key_hash.alias("digest")).count().where(col("count") > heavy_rows)
    )
    heavy_keys = (
        heavy_key_counts.orderBy(desc("count")).limit(_MAX_HEAVY_KEYS).collect()
    )
    return key_hash.isin([row.digest for row in heavy_keys]) if heavy_keys else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    heavy_rows: int = HEAVY_KEY_ROWS,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed keys in ``rows``.

    A lookup below Spark's broadcast threshold is left for Spark to broadcast. Otherwise each heavy key
    is salted across many tasks, and its lookup rows are replicated for every salt value.
    Adaptive query execution (AQE) cannot do this itself when the lookup is an aggregate or the join feeds one.
    """
    key = list(key)
    is_heavy_key = (
        None
        if _is_broadcastable(lookup)
        else build_heavy_key_predicate(rows, key, heavy_rows)
    )
    if is_heavy_key is None:
        return rows.join(lookup, key, how)
    num_salts = shuffle_partitions(rows.sparkSession)
    # Unlike a random salt, this is stable across task retries. The partition ID spreads out exact duplicates.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), lit(num_salts)).cast(
        "int"
    )
    salted = rows.withColumn("_salt", when(is_heavy_key, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        explode(sequence(lit(0), when(is_heavy_key, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, balancing partitions by output size.

    On each side, a key's rows are hashed into buckets of about ``tile_rows``. Each pair of left and right buckets
    is joined as a separate tile. Both inputs are read twice, so they should be cheap to compute.
    """
    key = list(key)
    sides = {"_left": left, "_right": right}
    bucket_counts = [
        rows.groupBy(*key).agg(ceil(count("*") / tile_rows).alias(f"{side}_bands"))
        for side, rows in sides.items()
    ]
    grid = bucket_counts[0].join(bucket_counts[1], key)
    tiled = []
    for (side, rows), other_side in zip(sides.items(), reversed(sides)):
        bucket = pmod(xxhash64(*rows.columns), col(f"{side}_bands"))
        other_buckets = explode(sequence(lit(0), col(f"{other_side}_bands") - 1))
        replicated = lookup_join(rows, grid, key).select(
            *rows.columns, bucket.alias(side), other_buckets.alias(other_side)
        )
        # AQE would coalesce partitions by input size, which does not reflect this join's output size.
        tiled.append(
            replicated.repartition(shuffle_partitions(rows.sparkSession), *key, *sides)
        )
    return tiled[0].join(tiled[1].hint("merge"), [*key, *sides]).drop(*sides)


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within its broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold
