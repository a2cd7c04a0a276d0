"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text's code length under a language is the number
of bits an arithmetic coder would need with those counts fixed, and the language with the shortest code length is
predicted. Escape probabilities use method C with exclusion (Moffat, 1990).

The counts are stored unpruned in a DataFrame and sent to tasks in pages of bounded size. Every context used to encode
a byte ends with the preceding byte, so pages hold whole branches keyed by that byte and their code lengths are additive.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    struct,
    unhex,
    zip_with,
)

from profilemill.llm.arrays import (
    Ragged,
    lookup_sorted,
    make_struct_array,
    mark_run_starts,
)
from profilemill.llm.corpus import (
    BATCH_BYTES,
    make_arrow_udf,
    left_join_replacing_columns,
    limit_arrow_batch_size,
    unique_column_name,
    with_struct_fields,
)
from profilemill.session import materialize

UNDETERMINED = "und"

_BITS_PER_BYTE = np.uint64(8)
_SLICE_BYTES = 1 << 21
# Code lengths within this relative tolerance are tied, so ties do not depend on how sums are split across pages.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. An n-gram packs a context in its high bytes and the next byte lowest."""

    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language: its ``byte_counts`` and the contexts ending in a byte in ``branches``."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        byte_counts: np.ndarray,
        branches: range,
    ):
        self.branches = branches
        self.levels: list[_ContextLevel] = []
        level_ngrams = np.flatnonzero(byte_counts).astype(np.uint64)
        level_counts = byte_counts[byte_counts > 0]
        for length in range(order + 1):
            if length:
                level_ngrams, inverse = np.unique(
                    _last_bytes(ngrams, length + 1), return_inverse=True
                )
                level_counts = np.bincount(inverse, counts)
            context_starts = np.flatnonzero(
                mark_run_starts(level_ngrams >> _BITS_PER_BYTE)
            )
            # PPM exclusion: after an escape, bytes seen in this context are excluded from the next lower order's counts.
            excluded_counts = np.zeros(len(level_ngrams))
            if self.levels:
                lower_level = self.levels[-1]
                excluded_counts = lower_level.counts[
                    np.searchsorted(
                        lower_level.ngrams, _last_bytes(level_ngrams, length)
                    )
                ]
            self.levels.append(
                _ContextLevel(
                    ngrams=level_ngrams,
                    counts=level_counts,
                    contexts=level_ngrams[context_starts] >> _BITS_PER_BYTE,
                    totals=np.add.reduceat(level_counts, context_starts),
                    followers=np.diff(context_starts, append=len(level_ngrams)),
                    excluded=np.add.reduceat(excluded_counts, context_starts),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte given its context, or 0 outside ``branches``."""
        probs = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        branch = _last_bytes(ngrams >> _BITS_PER_BYTE, 1)
        pending = np.flatnonzero(
            (branch >= self.branches.start) & (branch < self.branches.stop)
        )
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, context_found = lookup_sorted(
                level.contexts, suffixes >> _BITS_PER_BYTE
            )
            ngram_idx, ngram_found = lookup_sorted(level.ngrams, suffixes)
            numerator = np.where(
                ngram_found, level.counts[ngram_idx], level.followers[context_idx]
            )
            denominator = (
                level.totals[context_idx]
                - excluded_counts[pending]
                + level.followers[context_idx]
            )
            probs[pending[context_found]] *= (
                numerator[context_found] / denominator[context_found]
            )
            excluded_counts[pending[context_found]] = level.excluded[
                context_idx[context_found]
            ]
            pending = pending[~ngram_found]
        probs[pending] /= max(1, 256 - len(self.levels[0].ngrams))
        return -np.log2(probs)


@dataclass(frozen=True)
class ModelPage:
    order: int
    languages: list[str]
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return this page's partial code lengths in bits, by lowercased text (rows) and language (columns)."""
        bits = np.zeros((len(texts), len(self.languages)))
        offset = 0
        for chunk in _to_lowercase_bytes(texts).slices(_SLICE_BYTES):
            encoded = pc.dictionary_encode(pa.array(_extract_ngrams(chunk, self.order)))
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for lang, tree in self.trees.items():
                lang_bits = chunk.sums(tree.code_lengths(unique_ngrams)[inverse])
                bits[offset : offset + chunk.size, self.languages.index(lang)] = (
                    lang_bits
                )
            offset += chunk.size
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Paged PPM model. ``counts`` holds ``n`` per ``lang`` and ``ngram``; each page maps languages to branch ranges."""

    order: int
    counts: DataFrame
    byte_counts: dict[str, np.ndarray]
    pages: list[dict[str, range]]

    def page(self, page_idx: int) -> ModelPage:
        predicate, trees = lit(False), {}
        for lang, branches in self.pages[page_idx].items():
            predicate |= (col("lang") == lang) & _branch_key().between(
                branches.start, branches.stop - 1
            )
        table = self.counts.where(predicate).toArrow()
        for lang, branches in self.pages[page_idx].items():
            lang_counts = table.filter(pc.equal(table["lang"], lang))
            ngrams = lang_counts["ngram"].to_numpy().view(np.uint64)
            trees[lang] = ContextTree(
                ngrams,
                lang_counts["n"].to_numpy(),
                self.order,
                self.byte_counts[lang],
                branches,
            )
        return ModelPage(self.order, list(self.byte_counts), trees)


def train_language_model(
    docs: DataFrame, order: int = 3, page_ngrams: int = 1_000_000
) -> LanguageModel:
    """Train a PPM model by counting contexts of up to ``order`` bytes per ``lang`` in the full, lowercased ``text``.

    Rows with a null language or null or empty text are ignored, and empty input yields a model with no languages.
    Duplicate rows are counted each time. Counts are never pruned: ``page_ngrams`` limits how many n-grams are sent to
    the executors at a time, unless a single branch exceeds it, and does not affect results.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    limit_arrow_batch_size(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = _to_lowercase_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for chunk in texts.slices(BATCH_BYTES // 2):
                    ngrams, counts = np.unique(
                        _extract_ngrams(chunk, order), return_counts=True
                    )
                    yield pa.record_batch(
                        [pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts],
                        ["l", "g", "n"],
                    )

    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, ngram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )

    # Compute two histograms in one pass, each with at most 256 rows per language: n-grams per branch and byte counts.
    by_branch = struct(lit(0), _branch_key(), lit(1).cast("long"))
    by_byte = struct(lit(1), col("ngram").bitwiseAND(0xFF), col("n") + 0)
    entries = counts.select(
        "lang", inline(array(by_branch, by_byte)).alias("tally", "byte", "amount")
    )
    histograms = defaultdict(lambda: np.zeros((2, 256)))
    for lang, hist_idx, byte, count in sorted(
        entries.groupBy("lang", "tally", "byte").sum("amount").collect()
    ):
        histograms[lang][hist_idx, byte] = count
    pages = _plan_pages(
        {lang: hist[0] for lang, hist in histograms.items()}, page_ngrams
    )
    return LanguageModel(
        order, counts, {lang: hist[1] for lang, hist in histograms.items()}, pages
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each row's untruncated ``text``.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to the first language
    by name. Text that is null or has no letters gets ``und``, a score of 0 and null ``bits_per_byte``, as does all
    text if the model has no languages. Duplicate rows get the same result, and empty input yields empty output.

    A single-page model needs no shuffle. Each additional page adds a pass over the texts and a join to sum the results.
    """
    labels = pa.array([*model.byte_counts, UNDETERMINED])
    first_page = model.page(0)

    def predict(texts: pa.Array, remaining_bits: pa.Array) -> pa.Array:
        bits = (
            first_page.code_lengths(texts)
            if first_page.trees
            else np.zeros((len(texts), 1))
        )
        remaining_matrix = (
            remaining_bits.flatten().to_numpy().reshape(-1, bits.shape[1])
        )
        bits[
            remaining_bits.is_valid().to_numpy(zero_copy_only=False)
        ] += remaining_matrix
        min_bits = bits.min(axis=1)
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letters & bool(first_page.trees)
        best_idx = (bits <= min_bits[:, None] * (1 + _ROUNDING_TOLERANCE)).argmax(
            axis=1
        )
        return make_struct_array(
            lang_pred=labels.take(np.where(is_classifiable, best_idx, len(labels) - 1)),
            score=np.where(
                is_classifiable, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
            ),
            bits_per_byte=pa.array(
                min_bits / np.maximum(Ragged.of_bytes(texts).lengths, 1),
                mask=~is_classifiable,
            ),
        )

    bits_col = unique_column_name(docs, "further_bits")
    text = make_valid_utf8("text")
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        predict,
        "lang_pred string, score double, bits_per_byte double",
    )
    return with_struct_fields(
        _with_remaining_page_bits(docs, model, bits_col), predict_udf(text, bits_col)
    ).drop(bits_col)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, max_bits: float = 8.0
) -> DataFrame:
    """Keep rows written in one of the model's languages, and fill null ``lang`` values with the prediction.

    Drop a row if its prediction is ``und``, its score is below ``min_score``, or the best language needs more than
    ``max_bits`` per byte, e.g. for a script not seen in training. A model with no languages would drop every row,
    so it raises ``ValueError`` if any text contains a letter.
    """
    if not model.byte_counts and not docs.where(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "the model knows no language: train it on documents of which some have a lang"
        )
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    filtered = predictions.where(
        (col("score") >= min_score) & (col("bits_per_byte") <= max_bits)
    )
    return filtered.select(
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def _branch_key() -> Column:
    return shiftright("ngram", 8).bitwiseAND(0xFF)


def _plan_pages(
    branch_sizes: dict[str, np.ndarray], page_ngrams: int
) -> list[dict[str, range]]:
    """Partition branches into pages. A language's ranges cover all bytes, so even unseen ones map to exactly one page."""
    pages, page_size = [{}], 0
    for lang, sizes in branch_sizes.items():
        range_start = 0
        for branch in np.flatnonzero(sizes).tolist():
            if page_size and page_size + sizes[branch] > page_ngrams:
                if lang in pages[-1]:
                    pages[-1][lang], range_start = range(range_start, branch), branch
                pages.append({})
                page_size = 0
            pages[-1][lang] = range(range_start, 256)
            page_size += sizes[branch]
    return pages


def _with_remaining_page_bits(
    docs: DataFrame, model: LanguageModel, output_col: str
) -> DataFrame:
    """Add each text's per-language code lengths summed over all pages but the first; null for a single-page model."""
    join_key = unhex(sha2(coalesce("text", lit("")), 256))
    totals = None
    for page_idx in range(1, len(model.pages)):
        score_udf = make_arrow_udf(
            docs.sparkSession, _make_page_scorer(model.page(page_idx)), "array<double>"
        )
        scored = docs.select(
            join_key.alias("key"), score_udf(make_valid_utf8("text")).alias("bits")
        ).dropDuplicates(["key"])
        if totals is not None:
            scored = scored.join(totals, "key").withColumn(
                "bits", zip_with("bits", output_col, lambda a, b: a + b)
            )
        totals = materialize(scored.select("key", col("bits").alias(output_col)))
    return (
        docs.withColumn(output_col, lit(None).cast("array<double>"))
        if totals is None
        else left_join_replacing_columns(docs, join_key, totals)
    )


def _make_page_scorer(page: ModelPage) -> Callable[[pa.Array], pa.Array]:
    def compute_code_lengths(texts: pa.Array) -> pa.Array:
        return Ragged(
            page.code_lengths(texts).ravel(),
            np.arange(len(texts) + 1) * len(page.languages),
        ).to_lists()

    return compute_code_lengths


def _to_lowercase_bytes(texts: pa.Array) -> Ragged:
    return Ragged.of_bytes(pc.utf8_lower(texts))


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * n_bytes) - 1)


def _extract_ngrams(texts: Ragged, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes before it into an n-gram, left-padding each text with spaces."""
    ngrams = texts.values.astype(np.uint64)
    for lag in range(1, order + 1):
        lagged_bytes = np.roll(texts.values, lag)
        for position in range(lag):
            lagged_bytes[texts.offsets[:-1][texts.lengths > position] + position] = ord(
                " "
            )
        ngrams |= lagged_bytes.astype(np.uint64) << np.uint64(8 * lag)
    return ngrams
