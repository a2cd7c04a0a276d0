import random
from itertools import accumulate, combinations, pairwise

import pytest
import sentencepiece
from pyspark.sql.functions import array, col, lit

from profilemill.llm import queries
from profilemill.llm.corpus import resolve_tokenizer_path
from profilemill.llm.piece_lattice import (
    decode_pieces,
    encode_pieces,
    lattice_edges,
    segment_long_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_stored_rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.mark.parametrize("broadcast_words", [0, 200, 500_000])
def test_piece_ids_match_sentencepiece(spark, piece_model, library, broadcast_words):
    rng = random.Random(broadcast_words)
    pieces = list(piece_model.ids)
    texts = [*EDGE_CASE_TEXTS, "<s> <0x41> a▁b", "퟿\U0010ffff"]
    texts += [
        "x" + " " * count + "y" + "=" * count + "o" * count for count in range(70)
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(200)]
    texts += ["".join(rng.choices("er \n.", [4, 4, 2, 1, 1], k=80)) for _ in range(100)]
    rows = [(i // 2 or None, text, i) for i, text in enumerate(texts)]
    docs = documents(
        spark, rows + rows[-2:], "doc_id long, text string, rare long"
    ).withColumn("piece_ids", lit("mine"))
    actual = encode_pieces(docs, piece_model, broadcast_words).collect()
    assert len(actual) == len(rows) + 2
    expected = [None if text is None else library.encode(text) for text in texts]
    assert [(texts[row.rare], row.piece_ids) for row in actual] == [
        (texts[row.rare], expected[row.rare]) for row in actual
    ]


def test_lattice_prunes_most_edges_but_preserves_best_path(spark, piece_model, library):
    rng = random.Random(7)
    words = list(
        {
            "".join(rng.choices("aeiountrslhéñ", k=rng.randint(1, 14)))
            for _ in range(3000)
        }
    )
    edges_df = lattice_edges(
        spark.createDataFrame([(f" {word}",) for word in words], "word string"),
        piece_model,
    )
    retained_edges = {(row.word, row.start, row.end) for row in edges_df.collect()}
    unpruned_count = 0
    for word in words:
        prefixed, end_offsets = f" {word}", list(
            accumulate(map(len, library.encode(word, out_type=str)))
        )
        assert {
            (prefixed, start, end) for start, end in pairwise([0, *end_offsets])
        } <= retained_edges
        unpruned_count += sum(
            prefixed[start:end] in piece_model.ids
            for start, end in combinations(range(len(prefixed) + 1), 2)
        )
    assert len(retained_edges) < unpruned_count / 2


def test_long_character_runs_match_sentencepiece(spark, piece_model, library):
    rng = random.Random(5)
    texts = [
        "-" * 300,
        "".join(rng.choices("ACGT", k=1000)),
        "=" * 20_000,
        " " * 1500,
        "é" * 777,
        "ab" * 900,
    ]
    texts += [
        char * length
        for char in "-= *"
        for length in (63, 64, 65, 66, 127, 128, 129, 145)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randint(60, 400)))
        for alphabet in ("er", "aeint", "-=", "он") * 10
    ]
    actual = (
        encode_pieces(documents(spark, enumerate(texts)), piece_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.piece_ids for row in actual] == library.encode(texts)


def test_segment_long_words_handles_arbitrary_text_as_one_word(
    spark, piece_model, library
):
    rng = random.Random(6)
    pieces = [*piece_model.ids, *["\U0001f9e9", "\n", "\x00"] * 2000]
    texts = [
        "x",
        *("".join(rng.choices(pieces, k=rng.randint(1, 90))) for _ in range(60)),
    ]
    words_df = spark.createDataFrame([(f" {text}",) for text in texts], "word string")
    actual = dict(segment_long_words(words_df, piece_model).collect())
    assert [actual[f" {text}"] for text in texts] == library.encode(texts)


def test_encode_decode_round_trip_including_long_words(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, " " * 5000, "é" * 777, "=" * 20_000]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)), piece_model), piece_model
    )
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == texts


def test_decoding_handles_special_and_invalid_ids(spark, piece_model, library):
    hello_ids = library.encode("hello")
    rows = [
        ([1, *hello_ids, 2],),
        ([*hello_ids, -5, None, 10**6],),
        ([piece_model.first_byte_id + 0xFF],),
        ([],),
        (None,),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>"), piece_model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
        "",
        None,
    ]


def test_sample_corpus_matches_sentencepiece(spark, corpus_dir, library):
    expected = {
        row["doc_id"]: (library.encode(row["text"]), True)
        for row in read_stored_rows(corpus_dir)
    }
    actual = queries.sentence_pieces(spark, corpus_dir).collect()
    assert {row.doc_id: (row.piece_ids, row.round_trip) for row in actual} == expected


def test_empty_input_returns_no_rows(spark, piece_model):
    assert encode_pieces(documents(spark, []), piece_model).collect() == []


def test_decode_plan_constant_folds_vocabulary_and_has_no_python_udf(
    spark, piece_model, capsys
):
    decode_pieces(
        spark.range(3).select(array(col("id").cast("int")).alias("piece_ids")),
        piece_model,
    ).explain()
    plan = capsys.readouterr().out
    assert "split(" not in plan and "EvalPython" not in plan
    assert plan.count("transform(") <= 1
