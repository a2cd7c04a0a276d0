import logging
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from profilemill.llm import queries
from profilemill.llm.arrays import Ragged
from profilemill.llm.covering import hash_combinations
from profilemill.llm.jaccard_join import (
    choose_prefixes,
    drop_near_duplicates,
    cluster_similar_documents,
)
from profilemill.session import overridden
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    min_component_ids,
    random_text,
    shingles,
    read_stored_rows,
)


def brute_force(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a]
        and 100 * min(len(sets[a]), len(sets[b]))
        >= percent * max(len(sets[a]), len(sets[b]))
        if 100 * (overlap := len(sets[a] & sets[b]))
        >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return sorted(zip(ids, map(len, sets), min_component_ids(ids, edges)))


def make_edit_chains(rng):
    """Yield chains of texts, each a small edit of an earlier one, so that many pairs fall near any threshold."""
    shared_words = random_text(rng, 40).split()
    for _ in range(12):
        variants = [
            random_text(rng, rng.randint(1, 120)).split()
            + shared_words * rng.randint(0, 1)
        ]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = rng.sample(
                    shared_words, rng.randint(0, 2)
                )
            variants.append(words)
        yield from map(" ".join, variants)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 90), (5, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_edit_chains(rng)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[-3:]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = cluster_similar_documents(
            documents(spark, rows), width, percent / 100
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, width, percent)


def make_templated_texts(count, edits=0):
    """Yield (doc_id, text) from a 200-word template with 25 binary slots, removing or adding up to ``edits`` words."""
    rng = random.Random(count)
    for doc_id in range(count):
        words = [
            f"w{pos}{rng.choice('ab') if pos % 8 == 4 else ''}"
            for pos in range(200 - rng.randint(0, edits))
        ]
        yield doc_id, " ".join([*words, random_text(rng, rng.randint(0, edits) // 8)])


@pytest.fixture
def pair_counts(caplog):
    """Return a callable listing each join's pair counts from long posting lists, as (by shingle, by combination)."""
    caplog.set_level(logging.INFO, "profilemill.llm.jaccard_join")
    return lambda: [
        record.args
        for record in caplog.records
        if record.name == "profilemill.llm.jaccard_join"
    ]


def test_candidate_pairs_grow_subquadratically_for_templated_texts(spark, pair_counts):
    for count in (500, 2000):
        rows = list(make_templated_texts(count))
        slots = np.array(
            [[word.endswith("a") for word in text.split()[4::8]] for _, text in rows]
        )
        # Each slot appears in 4 of the 197 shingles, so texts match if they differ in at most three slots.
        edges = np.argwhere((slots[:, None] != slots).sum(axis=2) <= 3)
        actual = (
            cluster_similar_documents(documents(spark, rows), 4, 0.85)
            .orderBy("doc_id")
            .collect()
        )
        assert (
            [row.component_id for row in actual]
            == min_component_ids(range(count), edges)
            != list(range(count))
        )
    (_, small_run_pairs), (shingle_pairs, large_run_pairs) = pair_counts()
    assert (
        large_run_pairs < 10 * small_run_pairs and large_run_pairs < shingle_pairs / 10
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 75), (2, 85)])
def test_variable_length_templated_texts_match_brute_force(
    spark, pair_counts, width, percent
):
    rows = list(make_templated_texts(500, edits=80))
    actual = sorted(
        map(
            tuple,
            cluster_similar_documents(
                documents(spark, rows), width, percent / 100
            ).collect(),
        )
    )
    assert (
        actual == brute_force(rows, width, percent)
        and 50 < len({row[2] for row in actual}) < 450
    )
    [(shingle_pairs, combination_pairs)] = pair_counts()
    assert combination_pairs < shingle_pairs


@pytest.mark.parametrize("bits", [1, 2, 3, 7])
def test_sets_within_radius_always_share_a_combination_hash(bits):
    rng = np.random.default_rng(bits)
    for radius in [0, 1, 2, 3, 6, 7, 20] * 50:
        shingle_hashes = rng.integers(-(2**63), 2**63, radius + rng.integers(60))
        split = rng.integers(radius + 1)
        similar_sets = shingle_hashes[split:], np.concatenate(
            [shingle_hashes[:split], shingle_hashes[radius:]]
        )
        assert np.intersect1d(
            *(hash_combinations(hashes, radius, bits) for hashes in similar_sets)
        ).size
    unrelated_sets = rng.integers(-(2**63), 2**63, (2, 500))
    assert not np.intersect1d(
        *(hash_combinations(hashes, 20, bits) for hashes in unrelated_sets)
    ).size


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    other_words = [f"v{i}" for i in range(100)]
    rows = list(
        enumerate(map(" ".join, [words, words[:85], other_words, other_words[:84]]))
    )
    assert sorted(
        row.component_id
        for row in cluster_similar_documents(documents(spark, rows), 1, 0.85).collect()
    ) == [0, 0, 2, 3]


def test_long_texts_are_compared_without_truncation(spark):
    half = len(LONG_TEXT) // 2
    rows = list(
        enumerate(
            [LONG_TEXT, LONG_TEXT[half // 10 :], LONG_TEXT[:half] + LONG_TEXT[:half:-1]]
        )
    )
    actual = sorted(
        map(tuple, cluster_similar_documents(documents(spark, rows)).collect())
    )
    assert actual == brute_force(rows, 5, 80) and [row[2] for row in actual] == [
        0,
        0,
        2,
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_stored_rows(corpus_dir)]
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, corpus_dir).collect())
    ) == brute_force(rows, 4, 85)


def test_prefix_extends_only_over_short_posting_lists():
    short_lists = [2] * 100
    long_lists = [2] * 21 + [10**6] * 79
    counts = Ragged(
        np.array(short_lists + long_lists + [2] * 79), np.array([0, 100, 200, 279])
    )
    prefix_lengths, min_matches = choose_prefixes(
        np.array([100, 100, 100]), counts, Fraction(4, 5)
    )
    assert min_matches[0] > 1 and prefix_lengths[0] == 20 + min_matches[0]
    assert (prefix_lengths[1], min_matches[1]) == (21, 1)
    assert prefix_lengths[2] == 0


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(0), 200)
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (3, None),
        (4, ""),
        (None, "a text of its own"),
    ]
    docs = documents(spark, rows).withColumns(
        {"component_id": lit("mine"), "row": lit(1), "first": lit(2)}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0, row.component_id) for row in deduped_df.collect()
    ) == [(n, "mine") for n in (0, 3, 4, 7)]


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
