import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from profilemill.llm import queries, repeated_text
from profilemill.llm.difference_cover import suffix_array
from profilemill.llm.repeated_text import remove_repeated_text
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows


def brute_force(texts, length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[hash(data[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"\1" * length
        yield [run.span() for run in re.finditer(b"\1+", mask)], bytes(
            b for b, removed in zip(data, mask) if not removed
        )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=90), st.sampled_from([1, 2**40]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    ("length", "crowded_bytes"),
    [(200, 1 << 20), (200, 1500), (200, 0), (12, 1 << 20), (12, 30)],
)
def test_removal_matches_brute_force(spark, length, crowded_bytes):
    rng = random.Random(length)
    passage = random_text(rng, 90, "abcdé")
    intra_doc_repeat = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{intra_doc_repeat} and again {intra_doc_repeat}",
        "z" * length,
        "y" * (length + 1),
        random_text(rng, 30_000),
        "é" * 9000,
    ]
    texts += [
        random_text(rng, rng.randint(0, 40))
        + passage[rng.randint(0, 99) : rng.randint(250, 600)]
        + random_text(rng, 9)
        for _ in range(60)
    ]
    text_to_split = random_text(rng, 100)[:300]
    texts += [text_to_split, text_to_split[:150], text_to_split[150:], *texts[-2:]]
    rows = [(i % (len(texts) - 1), text, i) for i, text in enumerate(texts)]
    docs = documents(spark, rows, "doc_id long, text string, key long").withColumn(
        "removed", lit("mine")
    )
    actual = remove_repeated_text(docs, length, crowded_bytes).orderBy("key").collect()
    assert [(list(map(tuple, row.removed)), bytes(row.kept)) for row in actual] == list(
        brute_force(texts, length)
    )


@pytest.mark.parametrize(
    "passage",
    [random_text(random.Random(0), 80), "la di da. " * 90],
    ids=["plain", "periodic"],
)
def test_join_input_stays_linear_when_all_documents_share_a_passage(
    spark, monkeypatch, passage
):
    rng = random.Random(1)
    join_row_counts = []
    original_lookup_join = repeated_text.lookup_join

    def spy_lookup_join(df, lookup_df, join_keys, *args):
        if join_keys == ["key"]:
            assert lookup_df.count() == lookup_df.select("key").distinct().count()
            join_row_counts.append(df.count())
        return original_lookup_join(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(repeated_text, "lookup_join", spy_lookup_join)
    texts = [random_text(rng, 40) + passage + random_text(rng, 40) for _ in range(2000)]
    actual = (
        remove_repeated_text(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(list(map(tuple, row.removed)), bytes(row.kept)) for row in actual] == list(
        brute_force(texts, 200)
    )
    *hot_anchor_row_counts, document_row_count = join_row_counts
    assert 0 < sum(hot_anchor_row_counts) < 5 * len(
        texts
    ) and document_row_count < 15 * len(texts)


def test_handles_anchors_that_remain_skewed_on_both_sides(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", [3, 1], k=3000)) for _ in range(100)]
    actual = (
        remove_repeated_text(documents(spark, enumerate(texts)), 30, crowded_bytes=4000)
        .orderBy("doc_id")
        .collect()
    )
    assert [(list(map(tuple, row.removed)), bytes(row.kept)) for row in actual] == list(
        brute_force(texts, 30)
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir)
    expected = {
        row["doc_id"]: (
            len(row["text"].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, brute_force([row["text"] for row in rows], 200)
        )
    }
    assert {
        row.doc_id: row[1:5]
        for row in queries.repeated_passages(spark, corpus_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_text(documents(spark, [])).collect() == []
