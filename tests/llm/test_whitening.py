import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from profilemill.llm import whitening
from profilemill.llm.corpus import read_corpus
from profilemill.llm.eigen import eigenpairs, pivoted_cholesky
from profilemill.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    update_whitening,
    whiten,
)
from tests.llm.support import read_stored_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [None] * 6,
    [1.0] * 5 + [math.nan],
    [math.inf] * 6,
    [1.0] * 7,
]


def make_embeddings_df(spark, vectors, partitions=3):
    rows = [(i // 2 or None, vector, i) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, count long")
    return df.withColumn("whitened", lit("mine")).repartition(partitions)


def assert_matches_numpy(model, whitened, vectors):
    centered = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(centered.T @ centered / len(vectors))
    )
    num_components = len(model.variances)
    expected = (
        centered
        @ eigenvectors[:, :num_components]
        / np.sqrt(eigenvalues[:num_components])
    )
    assert model.explained == pytest.approx(
        eigenvalues[:num_components] / eigenvalues.sum(), rel=1e-7
    )
    assert (
        np.abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max()
        < 1e-6
    )


@pytest.mark.parametrize(
    ("size", "rank"),
    [(1, 1), (2, 2), (7, 7), (64, 64), (255, 255), (33, 5), (4, 0), (0, 0)],
)
def test_eigenpairs_match_numpy(size, rank):
    samples = np.random.default_rng(size).normal(size=(rank, size))
    scatter = samples.T @ samples
    factor, (eigenvalues, eigenvectors) = pivoted_cholesky(scatter), eigenpairs(scatter)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter)
    assert sorted((factor != 0).sum(axis=1))[:rank] == list(range(1, rank + 1))
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-8
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    assert np.allclose(scatter @ eigenvectors, eigenvectors * eigenvalues, atol=1e-11)


def test_preserves_relative_accuracy_of_small_eigenvalues():
    samples = np.random.default_rng(1).normal(size=(200, 8)) * 10.0 ** np.array(
        [0, -20, 5, -12, 9, -3, -16, 2]
    )
    eigenvalues, eigenvectors = eigenpairs(samples.T @ samples)
    whitened = samples @ eigenvectors / np.sqrt(eigenvalues)
    assert np.abs(whitened.T @ whitened - np.eye(8)).max() < 1e-10


@pytest.mark.parametrize("partitions", [1, 40])
def test_handles_large_mean_and_invalid_vectors(spark, partitions):
    rng = np.random.default_rng(partitions)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e7
    vectors[-20:] = vectors[0]
    df = make_embeddings_df(spark, vectors.tolist() + INVALID_VECTORS, partitions)
    model = fit_whitening(df, components=4)
    actual = [row.whitened for row in whiten(df, model).orderBy("count").collect()]
    assert model.moments.count == 300 and actual[300:] == [None] * len(INVALID_VECTORS)
    assert_matches_numpy(model, np.array(actual[:300]), vectors)
    assert identity_error(df, model) < 1e-7
    assert identity_error(
        make_embeddings_df(spark, (2 * vectors).tolist()), model
    ) == pytest.approx(3)


def test_drops_zero_variance_components_and_keeps_repeated_eigenvalues(spark):
    corners = [[x, y, x + y, 0.1] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 25
    for dimensions, expected_variances in ((2, [1, 1]), (4, [3, 1])):
        df = make_embeddings_df(spark, [corner[:dimensions] for corner in corners])
        model = fit_whitening(df, dimensions=dimensions)
        assert (
            model.variances == pytest.approx(expected_variances)
            and identity_error(df, model) < 1e-12
        )


@pytest.mark.parametrize(
    ("vectors", "whitened"), [([], []), ([None], [None]), ([[0.3, 0.7]] * 3, [[]] * 3)]
)
def test_too_few_distinct_vectors_yield_no_components(spark, vectors, whitened):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert [row.whitened for row in whiten(df, model).collect()] == whitened
    assert len(model.explained) == identity_error(df, model) == 0


def test_whitened_sample_embeddings_match_numpy(spark, corpus_dir):
    df = read_corpus(spark, corpus_dir, "embeddings")
    model = fit_whitening(df, 32)
    whitened_by_id = {row.vec_id: row.whitened for row in whiten(df, model).collect()}
    stored_rows = read_stored_rows(corpus_dir, "embeddings")
    whitened = np.array([whitened_by_id[row["vec_id"]] for row in stored_rows])
    assert_matches_numpy(
        model, whitened, np.array([row["embedding"] for row in stored_rows])
    )


def test_incremental_updates_of_saved_model_match_full_fit(spark, tmp_path):
    vectors = 1e6 + np.random.default_rng(7).normal(size=(90, 6)) * np.arange(1, 7)
    vectors[60:] += 5
    model = fit_whitening(make_embeddings_df(spark, []))
    for batch_id, batch in enumerate(
        [vectors[:60].tolist(), [], vectors[60:].tolist() + INVALID_VECTORS]
    ):
        save_whitening(spark, model, path := str(tmp_path / str(batch_id)))
        loaded = load_whitening(spark, path)
        assert np.array_equal(loaded.components, model.components) and np.array_equal(
            loaded.variances, model.variances
        )
        model = update_whitening(loaded, make_embeddings_df(spark, batch), components=4)
    rows = (
        whiten(make_embeddings_df(spark, vectors.tolist()), model)
        .orderBy("count")
        .collect()
    )
    assert model.moments.count == 90 and len(model.variances) == 4
    assert_matches_numpy(model, np.array([row.whitened for row in rows]), vectors)


def test_merges_partial_matrices_before_collect_when_over_size_limit(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).normal(size=(200, 6))
    collected_tables = []
    embeddings_df = make_embeddings_df(spark, vectors.tolist(), partitions=5)
    to_arrow = type(embeddings_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(whitening, "_MERGED_BYTES", 100)
    monkeypatch.setattr(type(embeddings_df), "toArrow", spy_to_arrow)
    assert fit_whitening(embeddings_df).moments.covariance == pytest.approx(
        np.cov(vectors.T, bias=True)
    )
    assert [len(table) for table in collected_tables] == [1]
