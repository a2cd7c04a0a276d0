import random

import pytest
from pyspark.sql.functions import col, desc, lit

from profilemill.llm import fingerprints
from profilemill.llm.neighbours import with_next_text
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, shingles


def compare_estimates_to_exact(spark, pairs, k):
    pairs_df = documents(spark, pairs, "a string, b string")
    sketches_df = pairs_df.withColumns(
        {f"of_{name}": fingerprints.sketch(spark, name, k) for name in "ab"}
    )
    a, b = col("of_a"), col("of_b")
    estimates = [
        fingerprints.resemblance(a, b, k),
        fingerprints.containment(a, b, k),
        fingerprints.estimate_cardinality(a, k),
    ]
    for row in sketches_df.select("a", "b", *estimates).collect():
        set_a = shingles(row.a, 5)
        set_b = shingles(row.b, 5)
        overlap = len(set_a & set_b)
        yield row[2:], (
            overlap / len(set_a | set_b) if set_a | set_b else 1,
            overlap / len(set_a) if set_a else 1,
            len(set_a),
        )


def test_estimates_are_exact_for_small_sets(spark):
    text = random_text(random.Random(0), 50)
    texts = [*EDGE_CASE_TEXTS, text, text[:150], text.upper()]
    for estimated, exact in compare_estimates_to_exact(
        spark, [(a, b) for a in texts for b in texts], k=128
    ):
        assert estimated == pytest.approx(exact)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    words = random_text(random.Random(0), 30_000).split()
    pairs = [
        (" ".join(words[:10_000]), " ".join(words[start:stop]))
        for start, stop in (
            (0, 30_000),
            (2000, 12_000),
            (9000, 15_000),
            (20_000, 30_000),
        )
    ]
    for estimated, exact in compare_estimates_to_exact(spark, pairs, k=1024):
        assert estimated[:2] == pytest.approx(exact[:2], abs=0.05)
        assert estimated[2] == pytest.approx(exact[2], rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = random_text(random.Random(0), 900).split()
    chunks = [
        ("book", " ".join(words[start : start + 304])) for start in (0, 300, 600, 600)
    ]
    rows = [*chunks, ("book", None), (None, " ".join(words)), ("blank", "")]
    docs = fingerprints.with_sketch(
        documents(spark, rows, "hash string, text string").withColumn(
            "sketch", lit("mine")
        )
    )
    merged = dict(fingerprints.merge_sketches_by_key(docs, ["hash"]).collect())
    assert (
        merged["book"] == merged[None]
        and len(merged[None]) == 128
        and merged["blank"] == []
    )

    halves_df = spark.createDataFrame(
        [(" ".join(words[:500]), " ".join(words[496:]))], "a string, b string"
    )
    merged_col = fingerprints.merge_sketches(
        fingerprints.sketch(spark, "a"), fingerprints.sketch(spark, "b")
    )
    assert halves_df.select(merged_col).first()[0] == merged[None]


def test_similarity_is_null_for_null_sketch(spark):
    rows = [([1, 2, 3], None), (None, [1]), ([], None), (None, None)]
    pairs_df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    metrics = (
        metric(col("a"), col("b"))
        for metric in (fingerprints.resemblance, fingerprints.containment)
    )
    assert {tuple(row) for row in pairs_df.select(*metrics).collect()} == {(None, None)}


@pytest.mark.parametrize("count", [0, 1, 400])
def test_compares_each_text_with_next_by_descending_id(spark, count):
    words = random_text(random.Random(0), 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 30]) for start in range(400)),
    ][:count]
    docs = documents(spark, [(2**62 - 7 * i**2, text) for i, text in enumerate(texts)])
    actual = (
        fingerprints.with_similarity(with_next_text(docs), ["next_text"])
        .orderBy(desc("doc_id"))
        .collect()
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    assert [row.next_text.resemblance for row in actual] == pytest.approx(
        [
            len(a & b) / len(a | b) if a | b else 1
            for a, b in zip(shingle_sets, shingle_sets[1:] + shingle_sets[:1])
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprints.merge_sketches_by_key(
            fingerprints.with_sketch(documents(spark, [])), ["doc_id"]
        ).collect()
        == []
    )
