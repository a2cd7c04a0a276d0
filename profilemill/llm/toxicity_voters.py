"""Lexicon and regex labeling functions for toxicity, and the cue extraction they share with the classifier."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilemill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    lookup_sorted,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from profilemill.llm.shingles import word_spans

# Common abusive English terms by category. The lists can be noisy: the label model estimates the accuracy of each.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "contemptible disgusting pathetic repulsive revolting useless vile worthless",
    "name_calling": "buffoon clown clowns coward creep freak jerk liar loser losers",
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking motherfucker shit",
}
PATTERNS = {
    "personal_attack": (
        r"\b(?:you|u)(?: are|'re| r) (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|stupid|joke|disgrace)"
    ),
    "threat": r"\b(?:i will|i'll|we will|gonna|going to) (?:kill|hurt|beat|destroy|find) you\b",
    "death_wish": r"\b(?:kill yourself|go die|drop dead|hope you die|kys)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|screw you|piss off|nobody likes you|i hate you)\b",
    "masked_word": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d1[o0]t|m0r[o0]n)",
    "shouting": r"\pL[!?]{3}",
}
STEM_BYTES = (4, 5, 6, 8)

# A term is the hash of a word or stem with the two low bits cleared. A cue is a term with a minimum occurrence count
# (1 to 3) stored in those bits: a single offensive word may be a quotation, whereas several indicate abuse.
_TIMES = 3
_FILTER_BITS = 20
_STEM_MASKS = [np.uint64((1 << 8 * size) - 1) for size in STEM_BYTES]


def cues_met(texts: pa.Array) -> pa.Array:
    """Return every matching ``cue`` for each text, with the frequency of the cue's term as ``hits``."""
    cues, hits = [], []
    for chunk in Ragged.of_bytes(pc.utf8_lower(texts)).slices():
        terms, offsets = _extract_terms(chunk)
        for text_terms in np.split(terms, offsets[1:-1]):
            unique_terms, counts = np.unique(
                text_terms[text_terms != 0], return_counts=True
            )
            term_indices, thresholds = np.nonzero(counts[:, None] > np.arange(_TIMES))
            cues.append(unique_terms[term_indices] + thresholds + 1)
            hits.append(counts[term_indices])
    cue_offsets = pa.array(
        lengths_to_offsets(np.array([len(text_cues) for text_cues in cues])), pa.int32()
    )
    return pa.ListArray.from_arrays(
        cue_offsets,
        make_struct_array(cue=np.concatenate(cues), hits=np.concatenate(hits)),
    )


class CueColumnMapping(NamedTuple):
    """Maps each of the ``cues`` to the feature column that accumulates its hits. Several cues may share a column."""

    cues: np.ndarray = np.zeros(0, np.int64)
    columns: np.ndarray = np.zeros(0, np.int64)

    @property
    def width(self) -> int:
        return int(self.columns.max(initial=-1)) + 1


@dataclass(frozen=True)
class LabelingFunctions:
    """Toxicity labeling functions, in order: built-in lexicons, ``learned`` cue lists, regex patterns."""

    learned: tuple[tuple[int, ...], ...] = ()

    @property
    def names(self) -> list[str]:
        return [
            *LEXICONS,
            *(f"learned_{index}" for index in range(len(self.learned))),
            *PATTERNS,
        ]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the label matrix: one row per text, one column per labeling function, and 1 where it fires."""
        return (self.counts(texts)[0] > 0).astype(np.int64)

    def counts(
        self, texts: pa.Array, extra_mapping: CueColumnMapping = CueColumnMapping()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's hit counts (labeling functions, then ``extra_mapping`` columns) and its word count."""
        builtin_cues = [
            _extract_terms(Ragged.of_bytes(pa.array([words])))[0][:, 0] + 1
            for words in LEXICONS.values()
        ]
        lexicons = [np.array(cues, np.int64) for cues in (*builtin_cues, *self.learned)]
        columns = np.append(
            np.repeat(np.arange(len(lexicons)), list(map(len, lexicons))),
            len(lexicons) + extra_mapping.columns,
        )
        lowercased = pc.utf8_lower(texts).fill_null("")
        hits, word_counts = _count_column_hits(
            Ragged.of_bytes(lowercased),
            CueColumnMapping(np.concatenate([*lexicons, extra_mapping.cues]), columns),
        )
        pattern_matches = [
            pc.match_substring_regex(lowercased, pattern).to_numpy(zero_copy_only=False)
            for pattern in PATTERNS.values()
        ]
        return (
            np.column_stack(
                [hits[:, : len(lexicons)], *pattern_matches, hits[:, len(lexicons) :]]
            ),
            word_counts,
        )


def _extract_terms(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word and stem hashes with one row per word, and the word offset of each text.

    A stem is a fixed-length byte prefix of the word, so it matches inflected forms. It is 0 if the word is too short.
    """
    data = texts.values
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # In UTF-8, typographic spaces, dashes and quotes start with these two bytes.
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_word[punctuation_starts] = in_word[punctuation_starts + 1] = in_word[
        punctuation_starts + 2
    ] = False
    starts, lengths = word_spans(texts, in_word)
    prefixes = sliding_uint64(data)[starts.values]
    stems = [
        (prefixes & mask) * GOLDEN_GAMMA * (lengths >= size)
        for size, mask in zip(STEM_BYTES, _STEM_MASKS)
    ]
    hashes = np.stack([hash_spans(data, starts.values, lengths), *stems], axis=1)
    return hashes.view(np.int64) & ~_TIMES, starts.offsets


def _count_column_hits(
    texts: Ragged, cue_mapping: CueColumnMapping
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per column and its word count.

    Only terms present in a text are counted, so memory usage does not grow with the number of cues.
    """
    order = np.argsort(cue_mapping.cues)
    cues = cue_mapping.cues[order]
    columns = cue_mapping.columns[order]
    vocabulary, cue_starts, cues_per_term = np.unique(
        cues & ~_TIMES, return_index=True, return_counts=True
    )
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _FILTER_BITS] = True
    hits = np.zeros((texts.size, cue_mapping.width), np.int64)
    word_counts = np.zeros(0, np.int64)
    for chunk in texts.slices():
        terms, offsets = _extract_terms(chunk)
        candidate_indices = np.flatnonzero(
            prefilter[terms.ravel() >> 64 - _FILTER_BITS]
        )
        term_indices, in_vocabulary = lookup_sorted(
            vocabulary, terms.ravel()[candidate_indices]
        )
        rows = (
            np.searchsorted(
                offsets, candidate_indices[in_vocabulary] // terms.shape[1], "right"
            )
            - 1
        )
        pair_keys, counts = np.unique(
            rows * len(vocabulary) + term_indices[in_vocabulary], return_counts=True
        )
        rows, term_indices = np.divmod(pair_keys, len(vocabulary))
        cue_indices = concat_ranges(
            cue_starts[term_indices], cues_per_term[term_indices]
        )
        cue_hits = np.maximum(
            np.repeat(counts, cues_per_term[term_indices])
            + 1
            - (cues[cue_indices] & _TIMES),
            0,
        )
        np.add.at(
            hits,
            (
                len(word_counts) + np.repeat(rows, cues_per_term[term_indices]),
                columns[cue_indices],
            ),
            cue_hits,
        )
        word_counts = np.append(word_counts, np.diff(offsets))
    return hits, word_counts
