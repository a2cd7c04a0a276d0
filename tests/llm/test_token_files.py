import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from profilemill.llm import queries
from profilemill.llm.corpus import read_corpus, count_text_bytes, resolve_tokenizer_path
from profilemill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from profilemill.llm.token_files import (
    WordCachingTokenizer,
    read_token_files,
    write_token_files,
)
from profilemill.session import shuffle_partitions
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, read_stored_rows

FRAGMENTS = [*"ab1.' \n\t\r\x1cé中 \u0085 ’　  ", "'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(tokenizer_path):
    return WordCachingTokenizer(tokenizer_path.read_text(encoding="utf-8"))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 50_000, 2**32 - 1]), max_size=200))
def test_small_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == ids


@pytest.mark.parametrize("different", [1, 50, 200_000])
def test_multi_lane_blocks_round_trip(different):
    ids = np.random.default_rng(0).integers(0, different, 300_001).astype(np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_first_and_second_order_contexts_improve_compression():
    rng = np.random.default_rng(0)
    order1_table = rng.permutation(64)
    order2_table = rng.integers(0, 64, (64, 64))
    noise = rng.integers(0, 64, 200_000)
    chains = {"none": list(noise), "one": [0, 0], "two": [0, 0]}
    for random_id, use_random in zip(noise, rng.random(len(noise)) < 0.1):
        chains["one"].append(
            random_id if use_random else order1_table[chains["one"][-1]]
        )
        chains["two"].append(
            random_id
            if use_random
            else order2_table[chains["two"][-2], chains["two"][-1]]
        )
    bits_per_token = {
        name: 8 * len(encode_block(np.array(ids))) / len(ids)
        for name, ids in chains.items()
    }
    assert (
        bits_per_token["none"] < 6.25
        and bits_per_token["one"] < 1.6
        and bits_per_token["two"] < 2.2
    )


def test_decode_rejects_corrupt_blocks():
    block = encode_block(np.arange(50))
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(wordwise, library, texts):
    assert wordwise.encode(pa.array(texts)).to_lists().to_pylist() == [
        library(text) for text in texts
    ]


def test_uncached_words_are_encoded_independently(tokenizer_path, library):
    rng = np.random.default_rng(0)
    texts = [
        "<|endoftext",
        "|>",
        "to",
        "day",
        "it",
        "'s",
        " ",
        " x",
        "12",
        "34",
        None,
        "",
    ]
    texts += ["".join(rng.choice(FRAGMENTS[:-1], 6)) for _ in range(3000)] + [
        "a<|endoftext|>",
        " b",
    ]
    tokenizer = WordCachingTokenizer(tokenizer_path.read_text(encoding="utf-8"))
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == [
        library(text) for text in texts
    ]


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Hello,  World's end.", "", "naïve 12"]
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        WordCachingTokenizer(tokenizer_json)
        .encode(pa.array(texts))
        .to_lists()
        .to_pylist()
        == expected
    )


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_path, library
):
    rows = [
        (None, "no id"),
        *((3 * i - 9, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)),
        (999, "a"),
        (999, "a"),
        (999, "b"),
        (1000, LONG_TEXT),
    ]
    docs_df = documents(spark, rows).withColumn("offset", lit("mine"))
    write_token_files(
        docs_df, tokenizer_path, str(tmp_path / "ids"), end_id=2, block_tokens=500
    )
    actual = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ids = [[*library(text), 2] for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected


def test_file_count_scales_with_input_size(spark, corpus_dir, tmp_path, tokenizer_path):
    df = read_corpus(spark, corpus_dir)
    write_token_files(
        df,
        tokenizer_path,
        str(tmp_path / "ids"),
        end_id=2,
        part_bytes=count_text_bytes(df) // 20,
    )
    assert (
        len(list((tmp_path / "ids").glob("*.parquet")))
        >= 20
        > shuffle_partitions(spark)
    )


def test_read_fails_on_corrupt_doc_ids(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        tokenizer_path,
        str(tmp_path / "ids"),
        end_id=2,
    )
    blocks = pq.read_table(tmp_path / "ids")
    pq.write_table(
        blocks.drop_columns("doc_ids").append_column("doc_ids", [[[2]]]),
        tmp_path / "damaged.parquet",
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "damaged.parquet")).collect()


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir, library):
    expected, start = {}, 0
    for row in sorted(read_stored_rows(corpus_dir), key=lambda row: row["doc_id"]):
        ids = np.array([*library(row["text"]), 2], "<u4")
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert {
        row.doc_id: row[1:]
        for row in queries.token_id_files(spark, corpus_dir).collect()
    } == expected


def test_empty_input_round_trips(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, []), tokenizer_path, str(tmp_path / "ids"), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
