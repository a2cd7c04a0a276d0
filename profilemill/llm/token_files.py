"""Write a corpus to disk as compressed token ids and read it back.

Parquet is used only as a container, so the files get Spark's atomic commit on any file system. Each row is one
block of whole documents: its position in the corpus, the document ids and lengths, and the token ids encoded by
:mod:`profilemill.llm.range_coder`. Files and the blocks within them are sorted by ascending ``doc_id``.
"""

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from profilemill.llm.arrays import Ragged, split_at, lengths_to_offsets
from profilemill.llm.corpus import limit_arrow_batch_size, count_text_bytes
from profilemill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from profilemill.llm.shingles import is_white_space, lower_ascii

_BLOCK_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, index_crc32 long, coded binary"
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 20_000
_WORDS_PER_PHRASE = 200
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class WordCachingTokenizer:
    """Tokenizer wrapper that caches token ids per distinct word. The output matches tokenizing whole texts.

    This relies on byte-level tokenizers never merging across word boundaries. Texts are tokenized whole if the
    tokenizer is of any other kind or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokenizer_config = (
            json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        )
        model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        self._wordwise = (
            self._tokenizer.normalizer is None
            and pre_tokenizer_config.get("type") == "ByteLevel"
            and pre_tokenizer_config["use_regex"]
            and not pre_tokenizer_config["add_prefix_space"]
            and isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and all(character in vocabulary for character in ByteLevel.alphabet())
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.ones(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) or 1 for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        words, text_offsets = split_at(*self._cuts(texts))
        encoded = pc.dictionary_encode(words.view(pa.string()))
        if len(self._words) > _MAX_CACHED_WORDS or not self._wordwise:
            self._forget()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._ask(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), Ragged.joined([self._ids, *new_ids])
        return self._ids.take(cache_indices).take(encoded.indices).grouped(text_offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), Ragged(
            np.zeros(0, np.uint32), np.zeros(1, np.int64)
        )

    def _ask(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word.

        Tokenizer overhead is mostly per text, so words that it is guaranteed to split again are joined into phrases.
        """
        data = Ragged.of_bytes(words)
        group_offsets = np.append(np.arange(0, data.size, _WORDS_PER_PHRASE), data.size)
        _, is_boundary = self._cuts(
            data.grouped(group_offsets).to_binary().view(pa.string())
        )
        is_phrase_start = ~is_boundary[data.offsets[:-1]]
        is_phrase_start[group_offsets[:-1]] = True
        phrases = data.grouped(np.append(np.flatnonzero(is_phrase_start), data.size))

        texts = phrases.to_binary().view(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = Ragged.of_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

        byte_offsets = lengths_to_offsets(self._token_bytes[ids.values])
        phrase_indices = np.cumsum(is_phrase_start) - 1
        word_starts = (
            byte_offsets[ids.offsets[phrase_indices]]
            + data.offsets[:-1]
            - phrases.offsets[phrase_indices]
        )
        return Ragged(
            ids.values,
            np.append(np.searchsorted(byte_offsets, word_starts), len(ids.values)),
        )

    def _cuts(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the text bytes and a mask of word boundaries.

        Boundaries fall before the first whitespace after a word, and between a letter and an ASCII non-letter.
        """
        data = Ragged.of_bytes(texts)
        values = data.values
        is_boundary = np.zeros(len(data.values), bool)
        if not self._wordwise:
            return data, is_boundary
        is_letter = lower_ascii(values) - np.uint8(ord("a")) < 26
        in_word = values > ord(" ")
        non_ascii_indices = np.flatnonzero(values >= 0x80)
        in_word[non_ascii_indices] = ~np.isin(
            values[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
        )
        is_boundary[1:] = in_word[:-1] & is_white_space(values[1:]) | is_letter[
            :-1
        ] & ~is_letter[1:] & (values[1:] < 0x80)
        for token in self._added:
            for text_index in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[data.offsets[text_index] : data.offsets[text_index + 1]] = (
                    False
                )
        return data, is_boundary


def write_token_files(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    output_path: str,
    end_id: int,
    block_tokens: int = 4 << 20,
    part_bytes: int = 64 << 20,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the ids to a new directory in ``doc_id`` order.

    A block ends with the document that brings it to ``block_tokens``, and one file is written for roughly every
    ``part_bytes`` of text. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null ids sort
    first, rows with the same id are ordered by text, and duplicate rows are kept. Documents are never split across
    blocks, an empty DataFrame produces files with no blocks, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachingTokenizer(tokenizer_json)
        tokenized = (
            (batch["doc_id"], tokenizer.encode(batch["text"]).padded(0, 1, end_id))
            for batch in batches
        )
        offset = 0
        for doc_ids, tokens in _iter_blocks(tokenized, block_tokens):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(tokens.values)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [tokens.lengths],
                    "index_crc32": [_index_checksum(doc_ids, tokens.lengths, offset)],
                    "coded": [encode_block(tokens.values)],
                }
            )
            offset += len(tokens.values)

    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count_text_bytes(docs_df) // part_bytes
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.parquet(
        output_path, compression="none"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    The ids include the end id and are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    limit_arrow_batch_size(spark)
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # Only one token count per file is collected to the driver.
    part_sizes = (
        blocks_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    part_ids = part_sizes["part"].to_numpy()
    part_offsets = lengths_to_offsets(part_sizes["n"].to_numpy())

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            doc_ids = block["doc_ids"].values
            lengths = block["lengths"].values.to_numpy()
            offset = block["offset"].as_py()
            if (
                _index_checksum(doc_ids, lengths, offset)
                != block["index_crc32"].as_py()
            ):
                raise CorruptBlockError(
                    "the list of a token block's documents is damaged"
                )
            tokens = Ragged(
                decode_block(block["coded"].as_py()), lengths_to_offsets(lengths)
            )
            block_start = (
                part_offsets[np.searchsorted(part_ids, block["part"].as_py())] + offset
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block_start + tokens.offsets[:-1],
                    "n_tokens": lengths,
                    "ids": tokens.to_binary(),
                }
            )

    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_blocks(
    tokenized: Iterator[tuple[pa.Array, Ragged]], block_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    doc_ids = pa.array([], pa.int64())
    tokens = Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int64))
    for batch_doc_ids, batch_tokens in tokenized:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        tokens = Ragged.joined([tokens, batch_tokens])
        while len(tokens.values) >= block_tokens:
            num_docs = np.searchsorted(tokens.offsets, block_tokens)
            end = tokens.offsets[num_docs]
            yield doc_ids[:num_docs], Ragged(
                tokens.values[:end], tokens.offsets[: num_docs + 1]
            )
            doc_ids = doc_ids[num_docs:]
            tokens = Ragged(tokens.values[end:], tokens.offsets[num_docs:] - end)
    if len(doc_ids):
        yield doc_ids, tokens


def _index_checksum(doc_ids: pa.Array, lengths: np.ndarray, offset: int) -> int:
    return zlib.crc32(
        np.concatenate([doc_ids.fill_null(0).to_numpy(), lengths, [offset]]).astype(
            "<i8"
        )
    )
