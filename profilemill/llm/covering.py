"""Multi-shingle blocking keys, such that two similar sets always share at least one (Pagh, CoveringLSH, 2018).

Templated documents have no rare shingles, so each shingle's posting list contains a large fraction of them. A
combination of shingles is far more selective. Shingles are hashed into enough buckets that two similar sets differ
by fewer than ``bits`` shingles in some bucket. Each shingle also gets a vector of ``bits`` bits, and each non-zero mask
selects those whose vector has odd parity under it. Fewer than ``bits`` vectors cannot span the space, so some mask
selects none of the differing shingles and yields the same combination for both sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
)

from profilemill.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from profilemill.llm.corpus import limit_arrow_batch_size
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, shuffle_partitions

_MAX_BITS = 10
_KEYS_PER_BATCH = 1 << 17


def covering_keys(
    sets_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return one row per set and ``key``. Any two sets with Jaccard similarity of at least ``threshold`` share a key.

    ``sets_df`` has ``n_shingles``, ``shared`` (the shared shingles) and ``crowd`` (the number of candidates each set
    must be distinguished from). The output replaces the last two with ``key``. More candidates result in more keys,
    each combining more shingles.
    """
    spark = sets_df.sparkSession
    limit_arrow_batch_size(spark)
    passthrough_schema = sets_df.drop("shared", "crowd").schema

    # Similar sets fall in the same or adjacent size bands, so they are matched in the band of the larger set.
    band = floor(log(1.01 / float(threshold), col("n_shingles")))
    radius_ratio = 2 * (1 - threshold) / (1 + threshold)
    bands_df = sets_df.groupBy(band.alias("band")).agg(
        expr(
            f"max(n_shingles) * {radius_ratio.numerator} div {radius_ratio.denominator}"
        ).alias("radius"),
        least(greatest(floor(log(4.0, avg("crowd"))), lit(1)), lit(_MAX_BITS)).alias(
            "bits"
        ),
    )
    banded_df = lookup_join(
        sets_df.withColumn("band", explode(array(band, band + 1))),
        scratch.keep(bands_df),
        ["band"],
    )

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, keys in _iter_key_batches(batch):
                yield batch.select(passthrough_schema.names).take(
                    row_indices
                ).append_column("key", pa.array(keys))

    return banded_df.repartition(shuffle_partitions(spark)).mapInArrow(
        explode_keys, f"{passthrough_schema.toDDL()}, key long"
    )


def hash_combinations(
    shingles: np.ndarray, radius: int, bits: int, seed: int = 0
) -> np.ndarray:
    """Hash combinations of ``shingles``. Sets that differ by at most ``radius`` shingles share at least one hash."""
    num_buckets = radius // bits + 1
    bits = radius // num_buckets + 1
    hashes = mix64(shingles.view(np.uint64) + GOLDEN_GAMMA)
    sums = np.zeros((num_buckets, 1 << bits), np.uint64)
    np.add.at(
        sums,
        ((hashes >> 32) % num_buckets, (hashes & 0xFFFFFFFF) % ((1 << bits) - 1) + 1),
        mix64(hashes),
    )

    # The Walsh-Hadamard transform computes the even-parity sum minus the odd-parity sum for all masks at once.
    for bit in range(bits):
        halves = sums.reshape(-1, 2, 1 << bit)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    selected_sums = (sums[:, :1] - sums[:, 1:]).ravel()
    return (
        selected_sums
        + mix64(np.arange(len(selected_sums), dtype=np.uint64) + (seed << 40))
    ).view(np.int64)


def _iter_key_batches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their keys in batches of bounded size."""
    shared_shingles = Ragged.of_lists(batch["shared"])
    start_row = 0
    keys = []
    num_keys = 0
    for row, hash_params in enumerate(
        zip(*(batch[name].to_pylist() for name in ("radius", "bits", "band")))
    ):
        keys.append(hash_combinations(shared_shingles.row(row), *hash_params))
        num_keys += len(keys[-1])
        if num_keys >= _KEYS_PER_BATCH or row + 1 == len(batch):
            yield np.repeat(
                np.arange(start_row, row + 1), list(map(len, keys))
            ), np.concatenate(keys)
            start_row, keys, num_keys = row + 1, [], 0
