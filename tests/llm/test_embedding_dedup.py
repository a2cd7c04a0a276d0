import numpy as np
import pytest
from pyspark.sql.functions import lit

from profilemill.llm import embedding_dedup, queries
from profilemill.llm.embedding_dedup import group_embeddings
from profilemill.llm.small_world import SmallWorld
from tests.llm.support import documents, min_component_ids, read_stored_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(rng, sizes, spread, dimensions=32):
    centres = l2_normalize(rng.normal(size=(len(sizes), dimensions))).repeat(
        sizes, axis=0
    )
    return rng.permutation(
        l2_normalize(centres + spread * l2_normalize(rng.normal(size=centres.shape)))
    )


def brute_force(rows, threshold=0.93):
    valid_vectors = [
        (index, label, l2_normalize(vector))
        for index, (_, embedding, label) in enumerate(rows)
        if label is not None and embedding and None not in embedding
        if np.isfinite(vector := np.float32(embedding).astype(float)).all()
        and vector.any()
    ]
    edges = [
        (a, b)
        for a, label_a, u in valid_vectors
        for b, label_b, v in valid_vectors
        if a != b and label_a == label_b and len(u) == len(v) and u @ v >= threshold
    ]
    ids = [vec_id for vec_id, _, _ in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    return sorted(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, min_component_ids(ids, edges))
    )


def test_graph_search_has_high_recall_even_when_clusters_exceed_beam_width():
    vectors = make_clustered_vectors(
        np.random.default_rng(0),
        [1] * 1500 + [2] * 500 + [5] * 100 + [400],
        spread=0.25,
    )
    graph = SmallWorld.build(vectors, degree=12, beam=32)
    expected = vectors @ vectors.T >= 0.93
    hit_counts = np.zeros((len(vectors), len(vectors)), np.int8)
    for pairs in graph.within(vectors, 0.93, beam=32):
        np.add.at(hit_counts, pairs, 1)
    actual = hit_counts > 0
    assert len(graph.layers) > 2 and hit_counts.max() == 1
    assert np.mean((actual & expected).sum(axis=1) / expected.sum(axis=1)) > 0.98
    assert not (actual & (vectors @ vectors.T < 0.9299)).any()


@pytest.mark.parametrize(
    "settings", [{}, {"shard_size": 100, "beam": 1, "degree": 3, "min_recall": 1.0}]
)
def test_groups_match_brute_force(spark, settings):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(
        rng, [1] * 200 + [3] * 60 + [80], spread=0.27
    ).tolist()
    rows = [(3 * i - 100, vector, int(i % 5 == 0)) for i, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf")] * 32,
        [1.0, 2.0],
        [1e38, 2e38],
    ]
    rows += [(5000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (6000, vectors[1], None),
        (6001, vectors[1], None),
        (6002, vectors[1], 0),
        (6003, vectors[1], 7),
        rows[2],
    ]
    embeddings = documents(spark, rows, SCHEMA).withColumns(
        {"n_links": lit("mine"), "key": lit(1)}
    )
    actual = (
        group_embeddings(embeddings, **settings)
        .select("vec_id", "n_links", "component_id", "kept")
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force(rows)


@pytest.mark.parametrize(
    ("sizes", "shard_size"), [([1] * 100 + [2] * 30 + [200], 150), ([3, 2], 1)]
)
def test_multi_block_and_empty_shards_do_not_drop_or_duplicate_edges(
    spark, monkeypatch, sizes, shard_size
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_NUMBERS", 1000)
    vectors = make_clustered_vectors(
        np.random.default_rng(3), sizes, spread=0.2
    ).tolist()
    rows = [
        (3 * i + label, vector, label)
        for i, vector in enumerate(vectors)
        for label in range(3)
    ]
    result_df = group_embeddings(
        documents(spark, rows, SCHEMA), shard_size=shard_size, min_recall=1.0
    )
    assert sorted(
        map(
            tuple,
            result_df.select("vec_id", "n_links", "component_id", "kept").collect(),
        )
    ) == brute_force(rows)


def test_shard_size_grows_up_to_memory_limit_at_full_parallelism(spark):
    label_stats = [
        (100, 64),
        (20_000, 64),
        (1 << 19, 64),
        (1 << 27, 64),
        (1 << 27, 1024),
    ]
    layout_df = embedding_dedup._with_shard_layout(
        spark.createDataFrame(label_stats, "vectors long, dimensions int"), 8192
    )
    assert [row[2:] for row in layout_df.collect()] == [
        (1, 1),
        (3, 1),
        (8, 4),
        (1024, 8),
        (8192, 16),
    ]


def test_meets_recall_target_when_edges_are_too_sparse_for_audit_sample(spark):
    vectors = make_clustered_vectors(
        np.random.default_rng(2), [1] * 3000 + [2] * 100, spread=0.25, dimensions=128
    )
    embeddings = documents(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    actual = group_embeddings(
        embeddings, shard_size=800, degree=4, beam=2, audit_queries=200
    ).collect()
    true_edge_count = (vectors @ vectors.T >= 0.93).sum() - len(vectors)
    assert (
        true_edge_count > 190
        and sum(row.n_links for row in actual) >= 0.97 * true_edge_count
        and actual[0].recall >= 0.99
    )


def test_similarity_threshold_is_inclusive(spark):
    axis = [1.0, 0.0, 0.0, 0.0]
    rows = [
        (1, axis, 0),
        (2, [1.0] * 4, 0),
        (3, axis, 1),
        (4, [1.0, 1.0, 1.0, 1.000001], 1),
    ]
    actual = (
        group_embeddings(documents(spark, rows, SCHEMA), threshold=0.5)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3, 4]


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_stored_rows(corpus_dir, "embeddings")
    ]
    actual = queries.embedding_groups(spark, corpus_dir).collect()
    assert (
        sorted(row[:4] for row in actual) == brute_force(rows)
        and actual[0].recall >= 0.99
    )


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(documents(spark, [], SCHEMA)).collect() == []
