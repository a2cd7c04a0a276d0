"""Find accounts with the same nationality and birth date whose names are within an edit distance of two.

Blocking on nationality and birth date alone is not selective enough, since a placeholder date can put
a large share of all accounts in one block. Candidate pairs are generated from signatures instead. When a
name is split into chunks, two edits affect at most two of them, so a similar name contains all the other
chunks at nearly the same offsets. Each signature is a hash of the name with two chunks removed.

Three chunks produce few signatures and are enough for most names. Names in an oversized signature bucket
are reprocessed with twice as many chunks, which removes less text and makes signatures more selective.
Truly similar names keep colliding, so refinement stops once a level no longer halves the comparison count,
and the remaining buckets are compared with a tiled join. No bucket is truncated, so every pair is found.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from profilemill.functions.dates import parse_iso_timestamp, utc_date
from profilemill.functions.text import full_name, normalize_text
from profilemill.operators.frames import union_all, with_column_evaluated_once
from profilemill.operators.skew import first_per_key, lookup_join, tiled_join
from profilemill.session import Scratch, materialize, shuffle_partitions

MAX_EDITS = 2
# Up to this many names per signature, pairwise comparison is cheaper than another refinement level.
LARGE_BLOCK_THRESHOLD = 256

# Spark's levenshtein is quadratic in string length even with a threshold, so use it only on short strings.
_SHORT_TEXT_LENGTH = 64

_NAME_KEY = ["nat", "birth_day", "name"]

# Possible alignments of a name with a similar name of equal or shorter length, as
# (length difference, shift of the text between the two edited chunks).
_ALIGNMENTS = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]


def near_duplicate_profiles(
    archive: DataFrame, max_bucket_size: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return near-duplicate account pairs as their latest records' ingest IDs and their names' edit distance."""
    # Names are plaintext, so intermediate data that contains them is removed before the job returns.
    with Scratch(archive.sparkSession) as scratch:
        accounts = scratch.keep(_latest_account_records(archive))
        names = scratch.keep(
            accounts.groupBy(*_NAME_KEY).agg(
                F.min("ingest_id").alias("name_id"), count("*").alias("count")
            )
        )
        exact_matches = names.where(col("count") > 1).select(
            "name_id", col("name_id").alias("other_name_id"), lit(0).alias("distance")
        )
        name_pairs = scratch.keep(
            _find_similar_names(
                names.drop("count"), max_bucket_size, scratch
            ).unionByName(exact_matches)
        )
        account_name_ids = materialize(
            lookup_join(accounts, names, _NAME_KEY).select("ingest_id", "name_id")
        )
        left_accounts = materialize(
            tiled_join(account_name_ids, name_pairs, ["name_id"]).drop("name_id")
        )

    right_accounts = account_name_ids.select(
        col("ingest_id").alias("other_id"), col("name_id").alias("other_name_id")
    )
    pairs = tiled_join(left_accounts, right_accounts, ["other_name_id"])
    return pairs.where(
        (col("distance") > 0) | (col("ingest_id") < col("other_id"))
    ).select(
        least("ingest_id", "other_id").alias("left_id"),
        greatest("ingest_id", "other_id").alias("right_id"),
        "distance",
    )


def _latest_account_records(archive: DataFrame) -> DataFrame:
    """Return the latest record per email, dropping it if its nationality, birth date or name is null."""
    records = archive.select(
        "ingest_id",
        "arrival_ts",
        "nat",
        normalize_text(col("email")).alias("account"),
        normalize_text(full_name(col("name"))).alias("name"),
        utc_date(parse_iso_timestamp(col("dob.date"))).alias("birth_day"),
    )
    latest = first_per_key(
        records.dropna(subset=["account"]),
        ["account"],
        [desc("arrival_ts"), desc("ingest_id")],
    )
    return latest.dropna(subset=_NAME_KEY).select("ingest_id", *_NAME_KEY)


def _find_similar_names(
    names: DataFrame, max_bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return the distinct ID pairs of similar but non-identical names in each block, with their ``distance``."""
    num_partitions = shuffle_partitions(names.sparkSession)
    matches = []
    num_chunks = MAX_EDITS + 1
    pending = None
    pending_cost = float("inf")
    while True:
        # Each name explodes into many rows, so use more partitions than the input size alone would need.
        signatures = _build_signatures(
            names.repartition(num_partitions, "name_id"), num_chunks
        )
        large_buckets = scratch.keep(
            signatures.groupBy("signature")
            .count()
            .where(col("count") > max_bucket_size)
        )
        cost = large_buckets.agg(F.sum(F.pow("count", 2))).first()[0]
        if not cost:
            return union_all(
                [*matches, _verify_candidate_pairs(signatures, _merge_join)]
            ).distinct()
        if cost > pending_cost / 2:
            return union_all(
                [*matches, _verify_candidate_pairs(pending, tiled_join)]
            ).distinct()
        matches.append(
            _verify_candidate_pairs(
                lookup_join(signatures, large_buckets, ["signature"], "left_anti"),
                _merge_join,
            )
        )
        pending = scratch.keep(
            lookup_join(signatures, large_buckets, ["signature"], "left_semi")
        )
        pending_cost = cost
        names = pending.select("name_id", *_NAME_KEY).distinct()
        num_chunks *= 2


def _build_signatures(names: DataFrame, num_chunks: int) -> DataFrame:
    """For each alignment and pair of chunks, hash the blocking key and the name with those chunks removed.

    ``length`` is the expected length of a matching name. ``own`` marks signatures of the unshifted alignment.
    """
    length_diff, shift, first, second = (
        col(name) for name in ("longer", "moved", "first", "second")
    )
    length = F.length("name").cast("long") - length_diff
    effective_chunks = greatest(least(length, lit(num_chunks)), lit(MAX_EDITS))

    def chunk_start(chunk: Column) -> Column:
        return floor(chunk * length / effective_chunks).cast("int")

    def slice_name(start: Column, end: Column) -> Column:
        return substring("name", start + 1, end - start)

    alignments = array(
        *(
            struct(lit(diff).alias("longer"), lit(offset).alias("moved"))
            for diff, offset in _ALIGNMENTS
        )
    )
    chunk_pairs = (
        names.select("name_id", *_NAME_KEY, inline(alignments))
        .where(length > 0)
        .withColumn("first", explode(sequence(lit(0), effective_chunks - 2)))
        .withColumn("second", explode(sequence(first + 1, effective_chunks - 1)))
        # Adjacent chunks have no text between them, so they need only one alignment per length.
        .where((second > first + 1) | (shift == least(length_diff, lit(1))))
    )
    prefix = slice_name(lit(0), chunk_start(first))
    middle = slice_name(chunk_start(first + 1) + shift, chunk_start(second) + shift)
    suffix = slice_name(chunk_start(second + 1) + length_diff, F.length("name"))
    signature = xxhash64(
        "nat", "birth_day", length, first, second, prefix, middle, suffix
    )
    is_unshifted = (length_diff == 0) & (shift == 0)
    return chunk_pairs.select(
        signature.alias("signature"),
        length.alias("length"),
        is_unshifted.alias("own"),
        "name_id",
        *_NAME_KEY
    )


def _merge_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Force a sort-merge join. Spark underestimates the exploded signatures' size and would broadcast them."""
    return left.join(right.hint("merge"), key)


def _verify_candidate_pairs(
    signatures: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Return name pairs that share a signature and block and are within ``MAX_EDITS``, longer name first."""
    join_keys = ["signature", "nat", "birth_day"]
    name = col("name")
    other_name = col("other_name")
    targets = signatures.where("own").select(
        *join_keys, name.alias("other_name"), col("name_id").alias("other_name_id")
    )
    probes = signatures.withColumn("is_longer", F.length(name) > col("length"))
    candidates = join_fn(probes, targets, join_keys).where(
        col("is_longer") | (col("name_id") > col("other_name_id"))
    )
    distances = candidates.select(
        "name_id",
        "other_name_id",
        _bounded_edit_distance(name, other_name).alias("distance"),
    )
    # Prevent predicate pushdown into the join, which would compute the distance twice.
    return with_column_evaluated_once(distances, "distance", col("distance")).where(
        col("distance") > 0
    )


def _bounded_edit_distance(name: Column, other_name: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds two.

    Long names are first stripped of their common prefix and suffix. If the remainders are still long, they differ at
    both ends, so the distance is two if and only if one edit at each end leaves identical middle sections.
    """

    def remainder_distance(remainders: Column) -> Column:
        a, b = remainders[0], remainders[1]
        edit_offsets = [(1, 1), (1, 0), (0, 1)]
        middle_matches = (
            substring(a, 1 + i, F.length(a) - i - k)
            == substring(b, 1 + j, F.length(b) - j - l)
            for (i, j), (k, l) in product(edit_offsets, edit_offsets)
        )
        is_short = least(F.length(a), F.length(b)) <= _SHORT_TEXT_LENGTH
        return (
            when(is_short, levenshtein(a, b, MAX_EDITS))
            .when(reduce(or_, middle_matches), MAX_EDITS)
            .otherwise(-1)
        )

    def strip_prefix_and_reverse(pair: Column, _: Column) -> Column:
        """Strip the common prefix, found by binary search, and reverse both strings."""

        def extend_prefix(matched_length: Column, exponent: Column) -> Column:
            step = F.pow(2, exponent).cast("int")
            left, right = (
                substring(pair[side], matched_length + 1, step) for side in (0, 1)
            )
            return when(
                (left == right) & (F.length(left) == step), matched_length + step
            ).otherwise(matched_length)

        exponents = sequence(floor(log2(F.length(pair[0]) + 1)), lit(0))
        return aggregate(
            exponents,
            lit(0),
            extend_prefix,
            lambda prefix_length: transform(
                pair, lambda text: reverse(substr(text, prefix_length + 1))
            ),
        )

    long_name_distance = aggregate(
        lit(["start", "end"]),
        array(name, other_name).cast("array<string>"),
        strip_prefix_and_reverse,
        remainder_distance,
    )
    return when(
        F.length(name) <= _SHORT_TEXT_LENGTH, levenshtein(name, other_name, MAX_EDITS)
    ).otherwise(long_name_distance)
