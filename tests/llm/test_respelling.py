"""Tests for normalizing spelling variants to their canonical forms. The misspellings are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from profilemill.llm.spelling_variants import group_variants, normalize_spelling
from profilemill.session import overridden
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents

EXPECTED_CORRECTIONS = {
    "Seperate, SEPERATE or seperat? separate!": "Separate, SEPARATE or separate? separate!",
    "inseperate \U0001f600seperate2 cafeteria\n": "inseperate \U0001f600separate2 cafétéria\n",
    LONG_TEXT + " seperat" * 20_000: LONG_TEXT + " separate" * 20_000,
}


@pytest.fixture(scope="module")
def groups(spark):
    counts = {
        "separate": 400,
        "seperate": 30,
        "seperat": 2,
        "cafétéria": 900,
        "cafetéria": 90,
        "cafeteria": 9,
    }
    return group_variants(documents(spark, counts.items(), "word string, n long"))


def test_replaces_only_variants_and_preserves_case(spark, groups):
    rows = [
        (i % 3 or None, text)
        for i, text in enumerate([*EXPECTED_CORRECTIONS, *EDGE_CASE_TEXTS])
    ] * 2
    docs = documents(spark, rows).withColumns(
        {"roots": lit("mine"), "key": lit(1), "word": lit(2)}
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        normalized_df = normalize_spelling(docs, groups)
        actual = Counter(map(tuple, normalized_df.collect()))
    assert normalized_df.columns == docs.columns
    assert actual == Counter(
        (doc_id, EXPECTED_CORRECTIONS.get(text, text), "mine", 1, 2)
        for doc_id, text in rows
    )


def test_is_noop_for_empty_input_or_no_variants(spark, groups):
    assert normalize_spelling(documents(spark, []), groups).collect() == []
    assert normalize_spelling(
        documents(spark, [(1, "seperate")]), groups.where("form is null")
    ).collect() == [(1, "seperate")]
