"""A SentencePiece vocabulary and the lookup tables used for lattice encoding and for decoding."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from profilemill.llm.arrays import Ragged, split_at, lengths_to_offsets

SPACE_MARK = "▁"

# A merge is bit-packed into one integer: rank, start offset in the word, length. It is negated so higher is better.
START_STEP = 1 << 10
_RANK_STEP = START_STEP << 31
_NO_RANK = 2**31 - 1


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalisation that prepends a space to the text."""

    ids: dict[str, int]
    ranks: dict[str, int]
    first_byte_id: int
    unknown_id: int
    surfaces: list[bytes]
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        all_ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in all_ids if model.is_byte(piece_id)]
        normal_ids = [
            i
            for i in all_ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        probe = " \N{FULLWIDTH LATIN SMALL LETTER F}  "
        if (
            len(byte_ids) != 256
            or not all(score.is_integer() for score in scores.values())
            or model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
        ):
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback and without normalisation"
            )

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece in ids:
            piece_bytes = list(piece.encode())
            joinable[piece_bytes[:-1], piece_bytes[1:]] = True
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        return cls(
            ids=ids,
            ranks={piece: rank_by_score[score] for piece, score in scores.items()},
            first_byte_id=byte_ids[0],
            unknown_id=model.unk_id(),
            surfaces=[surfaces.get(piece_id, b"") for piece_id in all_ids],
            joinable=joinable.ravel(),
        )

    def table(self) -> pa.Table:
        """Return each ``piece`` reachable by merging, with its ``id`` and the ``merges`` that build it, best first.

        ``first_bound`` and ``last_bound`` are the ranks of the merges that consume its first and last characters.
        """
        merge_map = {
            piece: merges
            for piece in self.ids
            if (merges := self._merges(piece)) is not None
        }
        packed_merges = [
            sorted(
                (
                    -(rank * _RANK_STEP + start * START_STEP + end - start)
                    for rank, start, end in steps
                ),
                reverse=True,
            )
            for steps in merge_map.values()
        ]
        first_ranks = [
            next((rank for rank, start, _ in steps if start == 0), _NO_RANK)
            for steps in merge_map.values()
        ]
        last_ranks = [
            next(
                (rank for rank, _, end in merge_map[piece] if end == len(piece)),
                _NO_RANK,
            )
            for piece in merge_map
        ]
        return pa.table(
            {
                "piece": list(merge_map),
                "id": pa.array([self.ids[piece] for piece in merge_map], pa.int32()),
                "merges": pa.array(packed_merges, pa.list_(pa.int64())),
                "first_bound": pa.array(first_ranks, pa.int32()),
                "last_bound": pa.array(last_ranks, pa.int32()),
            }
        )

    def pairs(self) -> pa.Table:
        """Return each character ``pair`` that starts or ends a piece, with its ``rank`` if it is itself a piece.

        ``opening`` is the best rank of a merge that prepends the first character to a symbol starting with the second.
        ``closing`` is the best rank of a merge that appends the second character to a symbol ending with the first.
        ``longest`` is the length of the longest piece that ends with the pair.
        """
        prefix_ranks, suffix_ranks = {}, {}
        max_lengths = {piece[-2:]: len(piece) for piece in sorted(self.ranks, key=len)}
        for piece in sorted(
            (piece for piece in self.ranks if len(piece) > 1), key=self.ranks.get
        ):
            if len(piece) == 2 or piece[1:] in self.ranks:
                prefix_ranks.setdefault(piece[:2], self.ranks[piece])
            if len(piece) == 2 or piece[:-1] in self.ranks:
                suffix_ranks.setdefault(piece[-2:], self.ranks[piece])
        pairs = [pair for pair in prefix_ranks | max_lengths if len(pair) == 2]
        fields = {
            "rank": self.ranks,
            "opening": prefix_ranks,
            "closing": suffix_ranks,
            "longest": max_lengths,
        }
        columns = {
            name: pa.array(map(values.get, pairs), pa.int32())
            for name, values in fields.items()
        }
        return pa.table({"pair": pairs, **columns})

    def _merges(self, piece: str) -> list[tuple[int, int, int]] | None:
        """Return the (rank, start, end) merges that build ``piece`` in the order applied, or None if unreachable."""
        boundaries = list(range(len(piece) + 1))
        merges = []
        while len(boundaries) > 2:
            spans = zip(boundaries, boundaries[2:])
            candidates = [
                (self.ranks[piece[a:b]], a, b)
                for a, b in spans
                if piece[a:b] in self.ranks
            ]
            if not candidates:
                return None
            rank, start, end = min(candidates)
            merges.append((rank, start, end))
            del boundaries[boundaries.index(start) + 1]
        return merges


def split_words(texts: pa.Array, joinable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. Return a flat word array and each text's offset into it, followed by the total count.

    Texts are split between bytes that are never adjacent within a piece, so words can be encoded independently.
    """
    text_bytes = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    words, offsets = zip(
        *(_split_words(part, joinable) for part in text_bytes.slices())
    )
    return pa.concat_arrays(words).view(pa.string()), lengths_to_offsets(
        np.concatenate([np.diff(part) for part in offsets])
    )


def _split_words(
    text_bytes: Ragged, joinable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    non_empty = text_bytes.lengths > 0
    data = np.insert(text_bytes.values, text_bytes.offsets[:-1][non_empty], ord(" "))
    prefixed = Ragged(data, lengths_to_offsets(text_bytes.lengths + non_empty))

    is_word_start = np.ones(len(data), bool)
    is_word_start[1:] = ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_word_start[prefixed.offsets[:-1][non_empty]] = True
    return split_at(prefixed, is_word_start)
