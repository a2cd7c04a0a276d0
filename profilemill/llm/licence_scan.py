"""Licence detection using a generalised suffix automaton.

A single automaton indexes the words of all licence templates and phrases. Streaming a text through it yields, for each
word, the longest template substring ending there. Long matches are then chained when they appear in the same order in
the text and the template, so a licence is still detected with its holder's name filled in or a clause omitted.

The scan is a single pass with no shuffle. The index shipped to executors depends only on the templates.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    greatest,
    inline,
    make_valid_utf8,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from profilemill.llm.arrays import (
    Ragged,
    lookup_sorted,
    lengths_to_offsets,
    mark_run_starts,
)
from profilemill.llm.corpus import make_arrow_udf, with_struct_fields
from profilemill.llm.licence_texts import PHRASES, TEMPLATES
from profilemill.llm.shingles import lower_ascii, word_spans
from profilemill.llm.suffix_automaton import SuffixAutomaton

_UNKNOWN_WORD_ID = -1
_RANGE_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_MENTION_TYPE = pa.struct(
    {"label": pa.string(), "phrase": pa.string(), **_RANGE_FIELDS}
)
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        **_RANGE_FIELDS,
        "coverage": pa.float64(),
        "covered": pa.list_(pa.struct(_RANGE_FIELDS)),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "licence_mentions": pa.list_(_MENTION_TYPE),
        "licence_spans": pa.list_(_SPAN_TYPE),
    }
)
_PASSAGE_TYPE = pa.struct(
    {
        "label": pa.string(),
        "coverage": pa.float64(),
        **_RANGE_FIELDS,
        "passage": pa.string(),
    }
)


class Match(NamedTuple):
    """An exact match of ``length`` words, at offset ``start`` in a text and offset ``source`` in a template."""

    start: int
    source: int
    length: int


class _Chain(NamedTuple):
    """A chain of matches against one template. The field order makes chains sort from worst to best."""

    words: int
    coverage: float
    precedence: int
    matches: list[Match]

    @property
    def extent(self) -> tuple[int, int]:
        return self.matches[0].start, self.matches[-1].start + self.matches[-1].length


class LicenceIndex:
    """Search index over licence ``templates`` (label to text) and ``phrases`` (phrase to label).

    Phrases must match in full. Templates may match partially: matches of at least ``min_match`` words are chained
    across gaps of up to ``max_gap`` words.
    """

    def __init__(
        self,
        templates: Mapping[str, str] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        min_match: int = 5,
        max_gap: int = 50,
    ):
        if min_match < 1 or max_gap < 0:
            raise ValueError("min_match must be positive, and max_gap not negative")
        self._labels = sorted(templates)
        self._phrases = list(phrases.items())
        self._min_match = min_match
        self._max_gap = max_gap
        texts = pa.array(
            [*(templates[label] for label in self._labels), *phrases], pa.string()
        )
        words, offsets = _words(Ragged.of_bytes(texts))
        self._vocabulary = pc.unique(words)
        self._entries = Ragged(self._tokens(words), offsets)
        if not self._entries.size or not self._entries.lengths.all():
            raise ValueError(
                "a template or phrase is needed, and each must have a word"
            )

        self._automaton = SuffixAutomaton(
            self._entries.row(entry_id).tolist()
            for entry_id in range(self._entries.size)
        )
        self._pairs = np.unique(
            self._pair_codes(self._entries.values[:-1], self._entries.values[1:])
        )
        self._seeds = self._automaton.suffix_states(min_match)
        self._phrases_ending = self._phrases_by_state()

    def scan(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch in Ragged.of_bytes(texts).slices()
                for row in self._scan(batch)
            ],
            _SCAN_RESULT_TYPE,
        )

    def _scan(self, texts: Ragged) -> list[dict]:
        words, offsets = _words(texts)
        rows = [
            {"n_words": count, "licence_mentions": [], "licence_spans": []}
            for count in np.diff(offsets).tolist()
        ]
        tokens = Ragged(self._tokens(words), offsets).padded(0, 1, _UNKNOWN_WORD_ID)
        positions, lengths, states = self._matching_statistics(tokens.values)
        row_ids = np.searchsorted(tokens.offsets, positions, "right") - 1
        ends = positions - tokens.offsets[row_ids] + 1

        for row_id, start, end, phrase_id in sorted(
            self._mentions(row_ids, ends, lengths, states)
        ):
            phrase, label = self._phrases[phrase_id]
            rows[row_id]["licence_mentions"].append(
                {"label": label, "phrase": phrase, "start": start, "end": end}
            )
        is_long = lengths >= self._min_match
        for row_id, row_matches in groupby(
            self._matches(row_ids[is_long], ends[is_long], states[is_long]),
            lambda record: record[0],
        ):
            rows[row_id]["licence_spans"] = self._spans(
                row_matches, rows[row_id]["n_words"]
            )
        return rows

    def _tokens(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
            .astype(np.int64)
        )

    def _pair_codes(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        return left_tokens * len(self._vocabulary) + right_tokens

    def _phrases_by_state(self) -> dict[int, np.ndarray]:
        """Build a lookup from automaton state to phrase ID for each phrase length.

        A state maps to the phrase that is a suffix of its substrings of at least that length, or -1 if there is none.
        """
        ids_by_length = {}
        for phrase_id, (phrase, _) in enumerate(self._phrases):
            tokens = self._entries.row(len(self._labels) + phrase_id).tolist()
            phrase_ids = ids_by_length.setdefault(
                len(tokens), np.full(len(self._seeds), -1)
            )
            state = self._automaton.matching_statistics(tokens)[1][-1]
            if phrase_ids[state] >= 0:
                raise ValueError(f"another phrase has the same words as {phrase!r}")
            phrase_ids[state] = phrase_id
        return {
            length: phrase_ids[self._automaton.suffix_states(length)]
            for length, phrase_ids in ids_by_length.items()
        }

    def _matching_statistics(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return positions in ``tokens``, with the length and state of the longest match ending at each.

        Most bigrams in ordinary text appear in no template. A vectorised prefilter skips them, so the automaton,
        which processes one token at a time, only sees runs that could contain a relevant match.
        """
        is_candidate = tokens != _UNKNOWN_WORD_ID
        if min([self._min_match, *self._phrases_ending]) > 1 and len(self._pairs):
            pair_starts = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
            pair_starts = pair_starts[
                lookup_sorted(
                    self._pairs,
                    self._pair_codes(tokens[pair_starts], tokens[pair_starts + 1]),
                )[1]
            ]
            is_candidate[:] = False
            is_candidate[pair_starts] = is_candidate[pair_starts + 1] = True
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        stream = np.where(is_candidate[positions], tokens[positions], _UNKNOWN_WORD_ID)
        return positions, *self._automaton.matching_statistics(stream.tolist())

    def _mentions(
        self,
        row_ids: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> Iterator[list[int]]:
        for length, phrase_ids in self._phrases_ending.items():
            hits = np.flatnonzero((phrase_ids[states] >= 0) & (lengths >= length))
            yield from np.column_stack(
                [
                    row_ids[hits],
                    ends[hits] - length,
                    ends[hits],
                    phrase_ids[states[hits]],
                ]
            ).tolist()

    def _matches(
        self, row_ids: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> list[list[int]]:
        """Return sorted ``[row_id, template_id, *Match]`` records for maximal matches of at least ``min_match`` words."""
        occurrences = self._automaton.end_places(self._seeds[states])
        occurrences = occurrences.where(
            occurrences.values < self._entries.offsets[len(self._labels)]
        )
        seed_ids = occurrences.row_numbers()
        template_ids = (
            np.searchsorted(self._entries.offsets, occurrences.values, "right") - 1
        )
        shifts = (
            occurrences.values
            + 1
            - self._entries.offsets[template_ids]
            - ends[seed_ids]
        )
        columns = np.stack(
            [row_ids[seed_ids], template_ids, shifts, ends[seed_ids] - self._min_match]
        )
        row_ids, template_ids, shifts, starts = columns[:, np.lexsort(columns[::-1])]

        follows_gap = mark_run_starts(starts - np.arange(len(starts)))
        run_starts = np.flatnonzero(
            mark_run_starts(row_ids)
            | mark_run_starts(template_ids)
            | mark_run_starts(shifts)
            | follows_gap
        )
        lengths = np.diff(run_starts, append=len(starts)) + self._min_match - 1
        locations = np.column_stack([row_ids, template_ids, starts, starts + shifts])[
            run_starts
        ]
        return sorted(np.column_stack([locations, lengths]).tolist())

    def _spans(self, matches: Iterator[list[int]], n_words: int) -> list[dict]:
        """Chain matches into non-overlapping spans, preferring the most matched words, then the shorter template."""
        chains = []
        for template_id, template_matches in groupby(matches, lambda record: record[1]):
            for chain in chain_matches(
                [Match(*record[2:]) for record in template_matches], self._max_gap
            ):
                n_matched = sum(match.length for match in chain)
                chains.append(
                    _Chain(
                        n_matched,
                        n_matched / len(self._entries.row(template_id)),
                        -template_id,
                        chain,
                    )
                )

        spans, is_assigned = [], np.zeros(n_words, bool)
        for chain in sorted(chains, reverse=True):
            start, end = chain.extent
            if not is_assigned[start:end].any():
                is_assigned[start:end] = True
                covered = [
                    {"start": match.source, "end": match.source + match.length}
                    for match in chain.matches
                ]
                label = self._labels[-chain.precedence]
                spans.append(
                    dict(
                        label=label,
                        start=start,
                        end=end,
                        coverage=chain.coverage,
                        covered=covered,
                    )
                )
        return sorted(spans, key=lambda span: span["start"])


def chain_matches(matches: list[Match], max_gap: int) -> Iterator[list[Match]]:
    """Group one template's matches, sorted by start, into collinear chains (same order in text and template).

    Each match extends the chain that maximises the total matched words. Any overlap with its predecessor is trimmed.
    """
    scores, predecessors, trimmed, candidates = [], [], [], []
    for match_idx, match in enumerate(matches):
        candidates = [
            idx
            for idx in candidates
            if matches[idx].start + matches[idx].length + max_gap >= match.start
        ]
        best = (match.length, -1, 0)
        for idx in candidates:
            previous = matches[idx]
            gaps = (
                match.start - previous.start - previous.length,
                match.source - previous.source - previous.length,
            )
            overlap = max(0, -min(gaps))
            if overlap < match.length and gaps[1] <= max_gap:
                best = max(best, (scores[idx] + match.length - overlap, idx, overlap))
        score, idx, overlap = best
        scores.append(score)
        predecessors.append(idx)
        trimmed.append(
            Match(match.start + overlap, match.source + overlap, match.length - overlap)
        )
        candidates.append(match_idx)

    unvisited = set(range(len(matches)))
    for idx in sorted(unvisited, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unvisited:
            unvisited.remove(idx)
            chain.append(trimmed[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def read_templates(folder: str | Path) -> dict[str, str]:
    """Load the ``.txt`` files in a local folder as templates, keyed by lowercased file stem."""
    return {
        path.stem.lower(): path.read_text(encoding="utf-8")
        for path in sorted(Path(folder).glob("*.txt"))
    }


def scan_licences(
    docs: DataFrame, index: LicenceIndex | None = None, min_coverage: float = 0.5
) -> DataFrame:
    """Scan each row's full, untruncated ``text`` and add licence columns. Positions are zero-based word offsets.

    - ``n_words``: the word count. A word is a run of ASCII letters, digits and non-ASCII characters; A-Z is lowercased.
    - ``licence_mentions``: ``label``, ``phrase``, ``start`` and exclusive ``end`` of every occurrence of a phrase.
    - ``licence_spans``: ``label``, ``start`` and ``end`` of each chain of matches, with the matched template ranges
      (``covered``) and the fraction of the template matched (``coverage``). Ties go to the label that sorts first.
    - ``licences``: the sorted labels of all mentions and of spans with at least ``min_coverage``.
    - ``licence_score``: 1 if there is a mention, otherwise the highest coverage, or 0 if nothing matches.

    Null text is treated as empty: no words, no matches and a score of 0. Duplicate rows get the same result, empty
    input returns an empty DataFrame, and existing columns with these names are overwritten.
    """
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        (index or LicenceIndex()).scan,
        from_arrow_type(_SCAN_RESULT_TYPE),
    )
    scanned_df = with_struct_fields(docs, scan_udf(col("text").cast("binary")))
    mentions = col("licence_mentions")
    spans = col("licence_spans")
    qualifying_spans = F.filter(spans, lambda span: span["coverage"] >= min_coverage)
    return scanned_df.withColumns(
        {
            "licences": sort_array(
                array_union(mentions["label"], qualifying_spans["label"])
            ),
            "licence_score": greatest(
                (size(mentions) > 0).cast("double"), array_max(spans["coverage"])
            ),
        }
    )


def licence_passages(
    docs: DataFrame, index: LicenceIndex | None = None, min_coverage: float = 0.5
) -> DataFrame:
    """Extract matched licence passages verbatim, one per row, for review or attribution.

    Returns ``doc_id``, ``label``, ``coverage`` and the ``passage`` from the first to the last matching word, with its
    ``start`` and exclusive ``end`` in code points. Texts that are null, empty or have no span reaching ``min_coverage``
    produce no rows. Duplicate rows produce duplicate passages, and other input columns are ignored.
    """
    scanned_df = scan_licences(
        docs.select("doc_id", make_valid_utf8("text").alias("text")), index
    )
    spans = F.filter("licence_spans", lambda span: span["coverage"] >= min_coverage)
    extract_udf = make_arrow_udf(
        docs.sparkSession, _extract_passages, from_arrow_type(pa.list_(_PASSAGE_TYPE))
    )
    passages_df = scanned_df.where(size(spans) > 0).select(
        "doc_id", extract_udf("text", spans).alias("passages")
    )
    return passages_df.select("doc_id", inline("passages"))


def _extract_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = Ragged.of_bytes(texts)
    starts, lengths = word_spans(rows, _is_word_byte(lower_ascii(rows.values)))

    def iter_passages(row_id: int, row_spans: list[dict]) -> Iterator[dict]:
        byte_offset, end = rows.offsets[row_id], 0
        for span in row_spans:
            first_word = starts.offsets[row_id] + span["start"]
            last_word = starts.offsets[row_id] + span["end"] - 1
            start_byte = starts.values[first_word]
            end_byte = starts.values[last_word] + lengths[last_word]
            start = end + len(rows.values[byte_offset:start_byte].tobytes().decode())
            passage = rows.values[start_byte:end_byte].tobytes().decode()
            byte_offset, end = end_byte, start + len(passage)
            yield dict(
                label=span["label"],
                coverage=span["coverage"],
                start=start,
                end=end,
                passage=passage,
            )

    return pa.array(
        [list(iter_passages(*row)) for row in enumerate(spans.to_pylist())],
        pa.list_(_PASSAGE_TYPE),
    )


def _words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into a flat array of lowercased words, plus per-text offsets ending with the total word count."""
    data = lower_ascii(texts.values)
    word_mask = _is_word_byte(data)
    starts, lengths = word_spans(texts, word_mask)
    return (
        Ragged(data[word_mask], lengths_to_offsets(lengths)).to_binary(),
        starts.offsets,
    )


def _is_word_byte(lowered: np.ndarray) -> np.ndarray:
    return (
        (lowered - np.uint8(ord("a")) < 26)
        | (lowered - np.uint8(ord("0")) < 10)
        | (lowered >= 0x80)
    )
