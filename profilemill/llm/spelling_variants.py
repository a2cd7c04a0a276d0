"""Detect and normalize spelling variants: rare words at edit distance one from a much more frequent word.

A single insertion, deletion or substitution changes a word's letter-count vector by a squared distance of at most two.
These distances are computed per block from a Gram matrix, and only pairs within two are compared letter by letter.

Each block contains words of two adjacent lengths. Blocking on length alone would be quadratic in the vocabulary size,
so each block also has a range of edit positions and contains only words that match outside that range. Oversized blocks
are split by bisecting the range. A pair belongs to the one block whose range contains its first mismatch, so no pair is
missed or double-counted. Tasks emit only a neighbour count and the best neighbour per word, never the pairs themselves.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    left,
    lit,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from profilemill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from profilemill.llm.corpus import (
    make_arrow_udf,
    left_join_replacing_columns,
    limit_arrow_batch_size,
    unique_column_name,
)
from profilemill.operators.frames import union_all
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize, shuffle_partitions

# A character class for the ASCII letters and the upper part of Latin-1.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = str.maketrans(_CAPITALS, _CAPITALS.lower())
_UPPER = str.maketrans(_CAPITALS.lower(), _CAPITALS)
_MAX_DISTANCE = 2
_STRIP_ROWS = 128
# Letters share columns when the alphabet is larger. Collisions never move true neighbours further apart.
_COUNT_COLUMNS = 128
# Maximum word length for which the dot products are exact in single precision.
_SINGLE_PRECISION_LETTERS = 2000
_LETTERS_PER_COMPARISON = 1 << 18
_NEIGHBOUR_SCHEMA = "word string, n long, n_near long, best_n long, best string"


def extract_words(
    docs: DataFrame, min_length: int = 1, char_class: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` characters in ``char_class``.

    The full ``text`` is scanned, and only A to Z are lowercased. Null or empty text produces no rows.
    """
    matches = regexp_extract_all("text", lit(f"{char_class}{{{min_length},}}+"), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", translate("word", _CAPITALS, _CAPITALS.lower()))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    long_words = occurrences.where(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def group_variants(
    words: DataFrame, dominance: int = 10, block_words: int = 2048
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``, given its count ``n``.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. ``n_near`` is a
    word's neighbour count. Its ``form`` is its most frequent neighbour, with ties broken in code-point order, provided
    that neighbour is at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is
    the canonical spelling, found by following ``form`` links until a word has none.

    Words are never truncated, and the counts of duplicate words are summed. Rows without a word or a positive count are
    dropped, other columns are ignored, and empty input gives empty output. ``block_words`` is the size threshold for
    splitting a block and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    limit_arrow_batch_size(words.sparkSession)
    with Scratch(words.sparkSession) as scratch:
        valid_words = words.where((col("word") != "") & (col("n") > 0))
        word_counts = scratch.keep(
            valid_words.groupBy(make_valid_utf8("word").alias("word")).agg(
                F.sum("n").cast("long").alias("n")
            )
        )
        blocks = _assign_blocks(word_counts, block_words, scratch).repartition(
            shuffle_partitions(words.sparkSession), "block"
        )
        neighbour_stats = blocks.sortWithinPartitions(
            "block", desc("n"), "word"
        ).mapInArrow(_find_neighbours, _NEIGHBOUR_SCHEMA)

        neighbour = struct((-col("best_n")).alias("rarity"), "best")
        dominant_neighbour = when(col("best_n") >= dominance * col("n"), neighbour)
        word_stats = (
            union_all([word_counts, neighbour_stats])
            .groupBy("word", "n")
            .agg(
                coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
                F.min(dominant_neighbour).alias("form"),
            )
        )
        word_forms = scratch.keep(
            word_stats.withColumns(
                {"form": col("form.best"), "form_n": -col("form.rarity")}
            )
        )
        variants = word_forms.where(col("form").isNotNull())
        resolved_variants = lookup_join(
            variants, _resolve_roots(variants, scratch), ["form"], "left"
        )
        all_words = union_all(
            [resolved_variants, word_forms.where(col("form").isNull())]
        )
        root = coalesce("root", "form", "word").alias("root")
        return materialize(
            all_words.select("word", "form", root, "n", "n_near", "form_n")
        )


def normalize_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace every Latin word in ``text`` with its root from ``groups``, the output of :func:`group_variants`.

    The case of an uppercase or capitalized word is applied to the ASCII letters of its root. Everything else is
    unchanged: other words, null and empty texts, duplicate rows, other columns and empty input. The vocabulary is
    joined, so it can be any size, and each text is matched only against the variants it contains.
    """
    variants = groups.where(col("word") != col("root")).select("word", "root")
    min_length = variants.agg(F.min(F.length("word"))).first()[0]
    if min_length is None:
        return docs
    digest = unhex(md5("text"))
    roots_col = unique_column_name(docs, "roots")
    words = extract_words(docs.select(digest.alias("doc_id"), "text"), min_length)
    variants_by_text = lookup_join(words, variants, ["word"]).groupBy(
        col("doc_id").alias("key")
    )
    docs_with_roots = left_join_replacing_columns(
        docs,
        digest,
        materialize(
            variants_by_text.agg(collect_set(array("word", "root")).alias(roots_col))
        ),
    )
    replace_variants_udf = make_arrow_udf(
        docs.sparkSession, _replace_variants, "string"
    )
    affected_text = when(col(roots_col).isNotNull(), make_valid_utf8("text"))
    return docs_with_roots.withColumn(
        "text", coalesce(replace_variants_udf(affected_text, roots_col), "text")
    ).drop(roots_col)


def _replace_variants(texts: pa.Array, roots: pa.Array) -> pa.Array:
    def normalize_text(text: str, root_by_word: dict[str, str]) -> str:
        return re.sub(
            f"{LATIN_LETTERS}+",
            lambda match: _match_case(
                match[0], root_by_word.get(match[0].translate(_LOWER))
            ),
            text,
        )

    rows = zip(texts.to_pylist(), roots.to_pylist())
    return pa.array(
        [text and normalize_text(text, dict(pairs)) for text, pairs in rows],
        pa.string(),
    )


def _match_case(word: str, root: str | None) -> str:
    if root is None:
        return word
    n_upper = len(root) if word.isupper() else int(word[0].isupper())
    return root[:n_upper].translate(_UPPER) + root[n_upper:]


def _assign_blocks(words: DataFrame, block_words: int, scratch: Scratch) -> DataFrame:
    """Return one row per word and block it belongs to.

    A block covers pairs whose shorter word has ``length`` letters and whose first mismatch is in ``[first, stop)``.
    A single-position range cannot be bisected, but its words differ in at most two letters, so the alphabet size bounds
    the block size.
    """
    word_length = F.length("word")
    pending = words.withColumn(
        "length", explode(array(word_length, word_length - 1))
    ).where(col("length") > 0)
    pending = pending.withColumns({"first": lit(0), "stop": col("length")})
    finalized = []
    while True:
        split_blocks = scratch.keep(_bisect_blocks(pending))
        block_sizes = (
            split_blocks.where(col("stop") - col("first") > 1).groupBy("block").count()
        )
        oversized_blocks = scratch.keep(
            block_sizes.where(col("count") > block_words).select("block")
        )
        if oversized_blocks.isEmpty():
            return union_all([*finalized, split_blocks])
        finalized.append(
            lookup_join(split_blocks, oversized_blocks, ["block"], "left_anti")
        )
        pending = lookup_join(split_blocks, oversized_blocks, ["block"], "left_semi")


def _bisect_blocks(blocks: DataFrame) -> DataFrame:
    first, stop = col("first"), col("stop")
    midpoint = shiftright(first + stop, 1)
    subranges = array(
        *(
            struct(a.alias("first"), b.alias("stop"))
            for a, b in ((first, midpoint), (midpoint, stop))
        )
    )
    prefix_and_suffix = left("word", first), right("word", col("length") - stop)
    split_blocks = blocks.select("word", "n", "length", inline(subranges)).where(
        first < stop
    )
    return split_blocks.withColumn(
        "block", xxhash64("length", first, stop, *prefix_and_suffix)
    )


def _find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour of each word that has neighbours in its block.

    Each block must be sorted by descending count, so that the best neighbour is the one with the lowest row index.
    """
    for batch in rebatch_by_key(batches, "block"):
        counts = np.zeros(len(batch), np.int64)
        best_indices = np.full(len(batch), len(batch))
        code_points = np.frombuffer(
            "".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32
        )
        words = Ragged(
            code_points, lengths_to_offsets(pc.utf8_length(batch["word"]).to_numpy())
        )
        block_specs = np.column_stack(
            [batch[name].to_numpy() for name in ("length", "first", "stop")]
        )
        for pairs in find_candidate_pairs(words, batch["block"].to_numpy()):
            verified_pairs = _verify_candidate_pairs(words, block_specs, pairs)
            np.add.at(counts, verified_pairs.ravel(), 1)
            np.minimum.at(
                best_indices, verified_pairs.ravel(), verified_pairs[:, ::-1].ravel()
            )
        matched_words = batch.filter(counts > 0)
        best_neighbours = batch.take(best_indices[counts > 0])
        yield pa.record_batch(
            [
                matched_words["word"],
                matched_words["n"],
                counts[counts > 0],
                best_neighbours["n"],
                best_neighbours["word"],
            ],
            ["word", "n", "n_near", "best_n", "best"],
        )


def find_candidate_pairs(words: Ragged, block_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs within each block whose letter-count vectors have a squared distance of at most two.

    ``block_ids`` must be sorted.
    """
    columns = (
        pc.dictionary_encode(pa.array(words.values)).indices.to_numpy() % _COUNT_COLUMNS
    )
    n_columns = columns.max() + 1
    counts = np.bincount(
        words.row_numbers() * n_columns + columns, minlength=words.size * n_columns
    ).reshape(-1, n_columns)
    counts = counts.astype(
        np.float32 if words.lengths.max() <= _SINGLE_PRECISION_LETTERS else np.float64
    )
    half_norms = np.square(counts).sum(axis=1) / 2
    block_ends = np.searchsorted(block_ids, block_ids, "right")

    buffered_pairs = []
    n_letters = 0
    lengths = words.lengths
    for row_start in range(0, words.size, _STRIP_ROWS):
        row_end = min(row_start + _STRIP_ROWS, words.size)
        column_end = block_ends[row_end - 1]
        gram = counts[row_start:row_end] @ counts[row_start:column_end].T
        gram -= half_norms[row_start:column_end]
        candidate_indices = np.flatnonzero(
            gram >= half_norms[row_start:row_end, None] - _MAX_DISTANCE / 2
        )
        a = row_start + candidate_indices // (column_end - row_start)
        b = row_start + candidate_indices % (column_end - row_start)
        pairs = np.column_stack([a, b])[(a < b) & (b < block_ends[a])]
        for chunk in np.array_split(
            pairs, 1 + lengths[pairs[:, 0]].sum() // _LETTERS_PER_COMPARISON
        ):
            buffered_pairs.append(chunk)
            n_letters += lengths[chunk[:, 0]].sum()
            if n_letters >= _LETTERS_PER_COMPARISON:
                yield np.concatenate(buffered_pairs)
                buffered_pairs, n_letters = [], 0
    if buffered_pairs:
        yield np.concatenate(buffered_pairs)


def _verify_candidate_pairs(
    words: Ragged, block_specs: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the ``pairs`` at edit distance one whose word length and edit position match their block."""
    word_lengths = words.offsets[pairs + 1] - words.offsets[pairs]
    matches_block = (word_lengths.min(axis=1) == block_specs[pairs[:, 0], 0]) & (
        block_specs[pairs[:, 0]] == block_specs[pairs[:, 1]]
    ).all(axis=1)
    pairs = pairs[matches_block]
    max_length = word_lengths.max(axis=1)[matches_block]
    length, first, stop = block_specs[pairs[:, 0]].T
    positions = Ragged(concat_ranges(0, length), lengths_to_offsets(length))

    def compute_match_lengths(starts: np.ndarray, direction: int) -> np.ndarray:
        a, b = (
            words.values[np.repeat(start, length) + direction * positions.values]
            for start in starts.T
        )
        mismatches = np.append(np.flatnonzero(a != b), len(a))
        return np.minimum(
            mismatches[np.searchsorted(mismatches, positions.offsets[:-1])]
            - positions.offsets[:-1],
            length,
        )

    prefix_length = compute_match_lengths(words.offsets[pairs], 1)
    suffix_length = compute_match_lengths(words.offsets[pairs + 1] - 1, -1)
    edit_position = np.minimum(prefix_length, length - 1)
    return pairs[
        (prefix_length + suffix_length >= max_length - 1)
        & (first <= edit_position)
        & (edit_position < stop)
    ]


def _resolve_roots(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` of each ``form`` that is itself a variant.

    Uses pointer jumping: each iteration doubles the number of links followed.
    """
    edges = variants.select(col("word").alias("form"), col("form").alias("root"))
    roots = scratch.keep(
        edges.join(variants.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = roots.select(
            col("form").alias("root"), col("root").alias("further")
        )
        joined = scratch.keep(lookup_join(roots, next_hops, ["root"], "left"))
        if joined.where(col("further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("form", coalesce("further", "root").alias("root"))
