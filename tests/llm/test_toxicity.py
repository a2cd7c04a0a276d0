"""Tests for toxicity scoring. All abusive text is synthetic test data."""

import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from profilemill.llm import queries
from profilemill.llm.label_model import fit_label_model
from profilemill.llm.toxicity import score_toxicity, train_toxicity_model
from profilemill.llm.toxicity_voters import LEXICONS, PATTERNS, LabelingFunctions
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(200_000) < 0.2
    rates = np.array([[0.01, 0.02, 0.2, 0.05, 0.01], [0.7, 0.5, 0.6, 0.4, 0.6]])
    votes = rng.random((len(toxic), 5)) < rates[toxic.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 2] ^ (rng.random(len(toxic)) < 0.02)]
    ).astype(int)
    vote_patterns, doc_counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, doc_counts, np.full(len(vote_patterns), np.nan)
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [toxic[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.04
    )
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.posterior(np.array([[0, 0, 1, 0, 0, 1]]))[0] < 0.1


def test_unlabeled_data_does_not_override_labels_for_non_overlapping_labeling_function():
    rng = np.random.default_rng(0)
    group = rng.choice(3, 100_000, p=[0.9, 0.08, 0.02])
    votes = np.column_stack(
        [(group == 1)[:, None] & (rng.random((len(group), 10)) < 0.5), group == 2]
    ).astype(int)
    labels = np.where(np.arange(len(group)) < 1000, group > 0, np.nan)
    model = fit_label_model(votes, np.ones(len(group)), labels)
    assert model.posterior(votes[group == 2]).min() > 0.9 and model.accuracies[-1] > 0.9


def test_labeling_functions_match_whole_words_and_patterns():
    lfs = LabelingFunctions()
    votes = lfs.votes(
        pa.array(
            ["You are such an “IDIOT”", "i will hurt you", "trashcan dumbbell", None]
        )
    )
    assert [[name for name, vote in zip(lfs.names, row) if vote] for row in votes] == [
        ["stupidity"],
        ["threat"],
        [],
        [],
    ]


def test_labeling_function_counts_match_naive_implementation():
    rng = random.Random(2)
    terms = [
        *" ".join([*LEXICONS.values(), random_text(rng, 200)]).split(),
        "shut up",
        "go die",
        "u r a joke",
        "wow!!!",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(rng.choices(terms, k=rng.choice([3, 30, 30_000]))).title()
            for _ in range(20)
        ),
    ]
    for text, counts in zip(
        texts, LabelingFunctions().counts(pa.array(texts))[0].tolist()
    ):
        lowercased = (text or "").lower()
        words = re.findall(r"\w+", lowercased)
        assert counts[: len(LEXICONS)] == [
            sum(map(words.count, lexicon.split())) for lexicon in LEXICONS.values()
        ]
        patterns = (pattern.replace(r"\pL", "[a-z]") for pattern in PATTERNS.values())
        assert counts[len(LEXICONS) :] == [
            bool(re.search(pattern, lowercased)) for pattern in patterns
        ]


def test_posterior_matches_bayes_rule_for_all_vote_patterns():
    rng = np.random.default_rng(3)
    votes = (
        rng.random((5000, 4)) < np.where(rng.random((5000, 1)) < 0.3, 0.6, 0.05)
    ).astype(int)
    model = fit_label_model(votes, np.ones(len(votes)), np.full(len(votes), np.nan))
    patterns = list(product((0, 1), repeat=4))

    def compute_likelihood(label, pattern):
        vote_rates = (
            model.branches[label, lf_index, pattern[parent]]
            for lf_index, parent in enumerate(model.parents)
        )
        return np.prod(
            [rate if vote else 1 - rate for rate, vote in zip(vote_rates, pattern)]
        )

    p_clean, p_toxic = (
        np.array([compute_likelihood(label, pattern) for pattern in patterns])
        for label in (0, 1)
    )
    assert (p_clean.sum(), p_toxic.sum()) == pytest.approx((1, 1))
    joint = model.prevalence * p_toxic
    assert model.posterior(np.array(patterns)) == pytest.approx(
        joint / (joint + (1 - model.prevalence) * p_clean)
    )


def test_retains_all_predictive_words_in_large_vocabulary(spark):
    rng = random.Random(4)
    insults = [random_text(rng, 1, "qrstuvwxyz") + f"{i}zz" for i in range(700)]
    text_pairs = [(random_text(rng, 20), insult) for insult in insults * 4]
    rows = list(
        enumerate(
            filler + f" {insult}" * toxic
            for filler, insult in text_pairs
            for toxic in (0, 1)
        )
    )
    train_df = documents(spark, rows)
    model = train_toxicity_model(
        train_df,
        documents(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows], LABEL_SCHEMA),
    )
    test_df = documents(
        spark,
        [
            (toxic, random_text(rng, 20) + f" {word}" * toxic)
            for word in insults
            for toxic in (0, 1)
        ],
    )
    assert len(model.cues.cues) > 2000
    assert all(
        row.predicted == row.doc_id for row in score_toxicity(test_df, model).collect()
    )


def test_learns_out_of_lexicon_terms_from_labels(spark):
    rng = random.Random(0)
    suffixes = ["a", "en", "ish", "or", "ung", "ski"]

    def make_text(group):
        terms = {
            0: ["idiot", "scum", "loser"],
            1: [f"zorq{suffix}" for suffix in suffixes],
            2: ["zorqa"],
        }.get(group, [])
        return " ".join(
            [
                random_text(rng, 40),
                *rng.sample(terms, min(len(terms), 3)),
                random_text(rng, 20),
            ]
        )

    rows = [(doc_id, make_text(doc_id % 10)) for doc_id in range(800)]
    labels = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(300)] + [
        (0, 0),
        (5, None),
        (9999, 1),
        (None, 1),
    ]
    df = documents(
        spark, [*rows, *((None, text) for text in EDGE_CASE_TEXTS), rows[0]]
    ).withColumn("score", lit("mine"))
    scored_rows = score_toxicity(
        df, train_toxicity_model(df, documents(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_TEXTS) + 1
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.predicted for row in scored_rows] == [
        int(row.doc_id is not None and row.doc_id % 10 < 2) for row in scored_rows
    ]


def test_trains_from_lexicons_without_labels(spark):
    rng = random.Random(0)
    insults = [
        "idiot",
        "moron",
        "scum",
        "trash",
        "loser",
        "clown",
        "pathetic",
        "worthless",
    ]
    rows = [
        (i, " ".join([random_text(rng, 30), *rng.sample(insults, 4 * (i % 8 == 0))]))
        for i in range(400)
    ]
    df = documents(spark, rows)
    scored_rows = score_toxicity(
        df, train_toxicity_model(df, documents(spark, [], LABEL_SCHEMA))
    ).collect()
    assert all(row.predicted == (row.doc_id % 8 == 0) for row in scored_rows)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(corpus_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.8
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.03


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), model).first().predicted == 0
    )
