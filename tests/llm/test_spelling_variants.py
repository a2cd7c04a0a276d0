import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from profilemill.llm import spelling_variants
from profilemill.llm.arrays import Ragged
from profilemill.llm.corpus import read_corpus
from profilemill.llm.spelling_variants import (
    find_candidate_pairs,
    count_words,
    group_variants,
    extract_words,
)
from profilemill.session import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_stored_rows


def runs_of(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force(counts):
    """Return the expected row for each word by trying every single-character deletion and substitution."""
    neighbours = {word: set() for word in counts}
    alphabet = set("".join(counts))
    for word in counts:
        edits = {
            word[:pos] + char + word[pos + 1 :]
            for pos in range(len(word))
            for char in ("", *alphabet)
        }
        for neighbour in filter(neighbours.__contains__, edits - {word}):
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    top_neighbour = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def words(spark, rows):
    return documents(spark, rows, "word string, n long")


@pytest.mark.parametrize("block_words", [2048, 12])
def test_groups_match_brute_force(spark, block_words):
    rng = random.Random(block_words)
    counts = {
        "".join(rng.choices("aab\U0001f600ÿ", k=rng.randint(1, 8))): 10
        ** rng.randrange(7)
        for _ in range(4000)
    }
    actual = group_variants(
        words(spark, counts.items()), block_words=block_words
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(counts)


def test_handles_long_chains_long_words_ties_and_edge_case_rows(spark):
    counts = {"x" * (length + 1): 10**length for length in range(15)}
    counts |= {
        "b" * 3000 + "c": 1,
        "b" * 3000: 50,
        "b" * 1500 + "c" + "b" * 1500: 2,
        "b" * 2999 + "cb": 1,
    }
    counts |= {
        "tie": 1,
        "tié": 10,
        "tip": 10,
        "swap": 1,
        "sawp": 90,
        "just": 2,
        "jest": 19,
    }
    rows = [
        *counts.items(),
        ("swap", 1),
        (None, 5),
        ("", 5),
        ("null", None),
        ("none", 0),
    ]
    counts_df = words(spark, rows).withColumns({"form": lit(1), "block": lit("mine")})
    assert sorted(map(tuple, group_variants(counts_df).collect())) == brute_force(
        counts | {"swap": 2}
    )


def test_candidates_are_same_block_pairs_within_squared_distance_two():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcd", k=rng.randint(5, 6))) for _ in range(500)]
    blocks = np.sort(rng.choices(range(4), [9, 1, 1, 4], k=len(words)))
    actual = np.concatenate(
        list(find_candidate_pairs(Ragged.of_bytes(pa.array(words)), blocks))
    )
    assert sorted(map(tuple, actual.tolist())) == [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if blocks[a] == blocks[b]
        and sum((words[a].count(c) - words[b].count(c)) ** 2 for c in "abcd") <= 2
    ]


def test_words_with_long_common_prefix_are_split_into_bounded_blocks(spark):
    words_df = spark.range(10_000, 20_000).selectExpr(
        "concat('international', id) AS word", "1 AS n"
    )
    with Scratch(spark) as scratch:
        block_sizes_df = (
            spelling_variants._assign_blocks(words_df, 500, scratch)
            .groupBy("block")
            .count()
        )
        max_block_size, total_rows = block_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert max_block_size <= 500 and total_rows < 12 * 10_000


def test_extract_words_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE École×2 straße ÿĀx O'Neil", "z" * 200_000]
    docs = documents(spark, [(None, text) for text in texts * 2]).withColumn(
        "word", lit(1)
    )
    assert Counter(row.word for row in extract_words(docs).collect()) == Counter(
        sum(map(runs_of, texts * 2), [])
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    counts = Counter(
        word for row in read_stored_rows(corpus_dir) for word in runs_of(row["text"])
    )
    actual = group_variants(
        count_words(extract_words(read_corpus(spark, corpus_dir), 7))
    ).collect()
    filtered_counts = {
        word: n for word, n in counts.items() if len(word) >= 7 and n >= 2
    }
    assert sorted(map(tuple, actual)) == brute_force(filtered_counts)
    assert any(row.form for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )
