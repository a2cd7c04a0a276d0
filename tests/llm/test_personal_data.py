"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from profilemill.llm import personal_data, queries
from profilemill.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    read_stored_rows,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"a_@.+- (😀\n07",
        "b.c",
        "@d.e",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "+49 30 1234567",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "+4111111111116@x.yz",
        *("".join(rng.choices(parts, k=25)) for _ in range(600)),
    ]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    docs = documents(spark, rows + rows[-5:]).withColumns(
        {"pii_spans": lit("mine"), "key": lit(1)}
    )
    result_df = find_personal_data(docs, min_confidence=1.0)
    actual = result_df.collect()
    assert len(actual) == len(rows) + 5
    assert [[span[:3] for span in row.pii_spans] for row in actual] == [
        find_pii_spans(row.text) for row in actual
    ]
    assert not uses_python_udf(result_df)


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "+1" + " " * 300_000,
    ]
    actual = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.pii_spans) for row in actual] == [0, 0, 0, 1, 0]


def test_pattern_bootstrapping_discovers_identifiers_iteratively(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 9)}. Reach me at user{i}@example.org today"
        for i in range(30)
    ]
    texts += [f"so reach me at handle_{i}x, thanks" for i in range(5)]
    texts += [f"my alias: handle_{i % 5}x" for i in range(40)]
    texts += ["my alias: quiet_77y", "we met quiet_77y once"]
    negative_examples = ["look at model_2000x", *["we look at it at night"] * 30]
    negative_examples += [
        f"see the user{i}@example.org or the part_{i}000 or the end of the list"
        for i in range(9)
    ]
    actual = find_personal_data(
        documents(spark, enumerate(texts + negative_examples))
    ).collect()
    discovered = {
        (row.doc_id, row.text[span.start : span.end])
        for row in actual
        for span in row.pii_spans
        if span.kind == "identifier"
    }
    expected = {
        (i, match[0])
        for i, text in enumerate(texts)
        if (match := re.search(r"(handle|quiet)_\w+", text))
    }
    assert discovered == expected


@pytest.mark.parametrize("filter_bits", [1, 19])
def test_confidences_match_reference_graph_scoring(spark, monkeypatch, filter_bits):
    rng = random.Random(1)
    emails = [f"u{n}@example.org" for n in range(40)]
    handles = [f"handle_{n}x" for n in range(60)]
    values_by_cue = {
        "mail": emails * 9 + handles[:20],
        "ping": handles[:15] * 9 + handles[15:40],
    }
    values_by_cue |= {"tag": handles[20:], "see": emails}
    mentions = [
        (rng.choice("abc"), cue, rng.choice(values))
        for cue, values in values_by_cue.items()
        for _ in range(300)
    ]
    texts = [" ".join(mention) for mention in mentions] + ["a see b see c see"] * 200

    tokenized_texts = [re.findall("[a-z]+", text) for text in texts]
    occurrences = Counter(
        pattern
        for tokens in tokenized_texts
        for pattern in [*tokens, *pairwise(tokens)]
    )
    edges = Counter(
        (pattern, value)
        for prev_word, cue, value in mentions
        for pattern in (cue, (prev_word, cue))
    )
    scores, new_scores, iterations = (
        {},
        {value: 1 for _, value in edges if value in emails},
        0,
    )
    while new_scores:
        scores, new_scores, iterations = scores | new_scores, {}, iterations + 1
        for pattern in {pattern for pattern, _ in edges}:
            hits = [
                count * scores[value]
                for (src, value), count in edges.items()
                if src == pattern and value in scores
            ]
            if (
                len(hits) >= 3
                and (confidence := sum(hits) / (occurrences[pattern] + 1)) >= 0.5
            ):
                unscored = {
                    value for src, value in edges if src == pattern
                } - scores.keys()
                new_scores |= {
                    value: max(confidence, new_scores.get(value, 0))
                    for value in unscored
                }

    monkeypatch.setattr(personal_data, "_FILTER_BITS", filter_bits)
    actual = find_personal_data(documents(spark, enumerate(texts))).collect()
    confidences = {
        row.text[span.start : span.end]: span.confidence
        for row in actual
        for span in row.pii_spans
    }
    assert iterations > 2 and confidences == pytest.approx(scores)


def test_redacts_text_with_many_emails_in_linear_time(spark):
    docs = documents(
        spark, [(1, "".join(f"é user{i}@example.org, " for i in range(100_000)))]
    )
    redacted_df = redact_personal_data(docs)
    start_time = time.monotonic()
    assert redacted_df.first().text == "é <EMAIL>, " * 100_000
    assert time.monotonic() - start_time < 60


def test_redaction_preserves_rows_and_columns(spark):
    rows = [
        (1, "é a@b.cd, 10.0.0.1!", 0),
        (2, "call +4111111111116@x.yz now", 0),
        (3, None, 0),
        (4, "clean", 0),
    ]
    docs = documents(spark, rows, "doc_id long, text string, n_chars long").withColumn(
        "redacted", lit("mine")
    )
    assert sorted(map(tuple, redact_personal_data(docs).collect())) == [
        (1, "é <EMAIL>, <IP>!", 16, "mine"),
        (2, "call <EMAIL> now", 16, "mine"),
        (3, None, None, "mine"),
        (4, "clean", 5, "mine"),
    ]


def test_sample_corpus_matches_reference_regexes(spark, corpus_dir):
    expected = {}
    for row in read_stored_rows(corpus_dir):
        spans = find_pii_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected[row["doc_id"]] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert {
        row.doc_id: row[1:]
        for row in queries.personal_data_spans(spark, corpus_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
