import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from profilemill.llm import queries
from profilemill.llm.mixing import (
    cyclic_weights,
    mix_sources,
    explode_copies,
    with_word_count,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    read_stored_rows,
)

SCHEMA = "doc_id long, source string, size long"


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_on_target(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size or 0 for row in group)
        for source, group in by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        group = by_source[source]
        assert {(row.source_size, round(row.target, 5)) for row in group} == {
            (sizes[source], round(float(target), 5))
        }
        assert (
            abs(sum(row.copies * (row.size or 0) for row in group) - target)
            <= max(row.size or 0 for row in group) / 2
        )
        assert {row.copies for row in group} <= {0, 1, 2, 3}
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1


def test_each_source_is_within_half_a_document_of_target_size(spark):
    rng = random.Random(0)
    counts = {
        "hot": 3000,
        "Z": 2,
        "a": 40,
        "é": 700,
        "\U0001f600": 300,
        "￿": 1,
        "": 90,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.lognormvariate(4, 1))) for i, source in enumerate(sources)
    ]
    rows += [(-1, "blank", 0), (-2, "hot", None), (None, "hot", 7), rows[0]]
    docs = documents(spark, rows, SCHEMA).withColumns(
        {"copies": lit("mine"), "key": lit(1)}
    )
    weights = cyclic_weights(docs, (5, 2, 1))
    mixed_df = mix_sources(docs, weights)
    actual = mixed_df.collect()
    assert len(actual) == len(rows) and not uses_python_udf(mixed_df)
    assert_on_target(actual)
    assert sorted(
        map(str, mix_sources(docs.repartition(7), weights).collect())
    ) == sorted(map(str, actual))
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)


def test_sampling_rates_match_inclusion_probabilities(spark):
    counts_by_size = {1: 6000, 16: 3000, 64: 1500, 10_000: 5}
    rows = [
        (size * 10_000 + i, "only", size)
        for size, count in counts_by_size.items()
        for i in range(count)
    ]
    docs = documents(spark, [*rows, (0, "unweighted", 0)], SCHEMA)
    actual = mix_sources(
        docs,
        spark.createDataFrame([("only", 1)], "source string, weight int"),
        budget=0.7,
    ).collect()
    sampling_rates = {
        size: np.mean([row.copies for row in actual if row.size == size])
        for size in counts_by_size
    }
    scale = (0.7 * 200_000 - 50_000) / sum(
        size**1.5 * count for size, count in counts_by_size.items() if size < 10_000
    )
    assert sampling_rates == pytest.approx(
        {size: min(1, scale * size**0.5) for size in counts_by_size}, abs=0.03
    )


def test_documents_are_sampled_in_pareto_rank_order(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(i, "only", rng.randint(20, 200)) for i in range(2000)], SCHEMA
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "source", "size"), 12) + 0.5
    ) / 2**52
    mixed_df = mix_sources(
        docs,
        spark.createDataFrame([("only", 1)], "source string, weight int"),
        budget=1.3,
    )
    rows = mixed_df.withColumn("uniform", uniform).collect()

    remaining_budget = 0.3 * sum(row.size for row in rows)
    scale = remaining_budget / sum(row.size**1.5 for row in rows)
    for row in sorted(
        rows,
        key=lambda row: row.uniform
        / (1 - row.uniform)
        * (1 / (scale * row.size**0.5) - 1),
    ):
        assert row.copies == 1 + (row.size / 2 <= remaining_budget)
        remaining_budget -= row.size


def test_size_is_word_count(spark):
    actual = with_word_count(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    ).collect()
    assert all(
        row.size == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        for row in actual
    )


def test_sample_corpus_meets_source_targets(spark, corpus_dir):
    actual = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in actual} == {
        row["doc_id"]: len(row["text"].split()) for row in read_stored_rows(corpus_dir)
    }
    assert all(row.taken == row.copies * row.size for row in actual)
    assert_on_target(actual)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    assert mix_sources(docs, cyclic_weights(docs, (1,))).collect() == []
