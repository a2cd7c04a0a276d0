"""PCA whitening of embeddings: centre them, project onto the principal components and scale each to unit variance.

The centred scatter matrix is computed in a single pass. Each task emits one matrix, and these are merged by tree
aggregation, so neither a task nor the driver reads more than a few. The driver then eigendecomposes the merged matrix,
whose size depends only on the number of dimensions (:mod:`profilemill.llm.eigen`).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size, struct

from profilemill.llm.arrays import Ragged, lengths_to_offsets
from profilemill.llm.corpus import make_arrow_udf, limit_arrow_batch_size
from profilemill.llm.eigen import eigenpairs
from profilemill.session import Scratch

_FAN_IN = 16
# High-dimensional vectors have large matrices, so the fan-in is reduced to fit this many bytes, with a minimum of two.
_MERGED_BYTES = 64 << 20
_MOMENTS_SCHEMA = "count long, sums binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and centred ``scatter`` matrix of a set of vectors."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        sums = vectors.sum(axis=0)
        centred = vectors - sums / max(len(vectors), 1)
        return cls(len(vectors), sums, centred.T @ centred)

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge with the stable update of Chan, Golub and LeVeque (1979), which only multiplies centred values."""
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(
            mean_delta * (self.count * other.count / max(count, 1)), mean_delta
        )
        return Moments(
            count,
            self.sums + other.sums,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the training ``moments``, unit principal ``components`` as columns, and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> "Whitening":
        if components is not None and components < 1:
            raise ValueError("components must be positive")
        if not np.isfinite(moments.scatter).all():
            raise OverflowError(
                "the scatter of the embeddings is beyond double precision"
            )
        # Rounding error in the mean gives even a constant dimension a tiny variance, which must not be scaled up to 1.
        has_variance = np.sqrt(moments.covariance.diagonal()) > 1e-12 * np.abs(
            moments.mean
        )
        eigenvalues, eigenvectors = eigenpairs(
            moments.scatter * np.outer(has_variance, has_variance)
        )
        return cls(
            moments,
            eigenvalues[:components] / max(moments.count, 1),
            eigenvectors[:, :components],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains no null, infinite or NaN values."""
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return coalesce(all_finite, lit(False))


def fit_whitening(
    embeddings_df: DataFrame,
    components: int | None = None,
    dimensions: int | None = None,
) -> Whitening:
    """Fit the top ``components`` (default: all) on rows whose ``embedding`` is finite and of length ``dimensions``.

    If ``dimensions`` is omitted, an extra pass infers the most common length, preferring the largest on ties. Rows are
    not deduplicated. Zero-variance directions are dropped, so an empty DataFrame or a single vector yields no
    components. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if dimensions is None:
        lengths_df = embeddings_df.where(is_finite(col("embedding"))).select(
            size("embedding").alias("length")
        )
        length_counts_df = lengths_df.where(col("length") > 0).groupBy("length").count()
        dimensions = (
            length_counts_df.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 0
        )
    return Whitening.of(
        compute_vector_moments(embeddings_df, "embedding", dimensions), components
    )


def update_whitening(
    model: Whitening, embeddings_df: DataFrame, components: int | None = None
) -> Whitening:
    """Incrementally refit ``model`` on its original vectors plus ``embeddings_df``, reading only the new rows."""
    if not model.moments.count:
        return fit_whitening(embeddings_df, components, len(model.moments.sums) or None)
    return Whitening.of(
        model.moments
        + compute_vector_moments(embeddings_df, "embedding", len(model.moments.sums)),
        components,
    )


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Write ``model`` to the new directory ``path``, so later vectors can be projected onto identical components."""
    arrays = {"variances": model.variances, "components": model.components}
    row = _serialize_moments(model.moments).to_pydict() | {
        name: [values.tobytes()] for name, values in arrays.items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    table = spark.read.parquet(path).toArrow()
    [moments] = _deserialize_moments(table.to_batches())
    variances, components = (
        np.frombuffer(table[name][0].as_py()) for name in ("variances", "components")
    )
    return Whitening(
        moments, variances, components.reshape(len(moments.sums), len(variances))
    )


def whiten(embeddings_df: DataFrame, model: Whitening) -> DataFrame:
    """Add or replace the ``whitened`` vector column without a shuffle.

    The result is null if ``embedding`` is null, is not finite or does not match the fitted dimensionality.
    """
    mean = model.moments.mean
    projection = model.components / np.sqrt(model.variances)

    def project(list_array: pa.Array) -> pa.Array:
        vectors, is_valid = _extract_valid_vectors(list_array, len(mean))
        whitened = (vectors - mean) @ projection
        return Ragged(
            whitened.ravel(), lengths_to_offsets(is_valid * projection.shape[1])
        ).to_lists(null=~is_valid)

    whiten_udf = make_arrow_udf(embeddings_df.sparkSession, project, "array<double>")
    return embeddings_df.withColumn(
        "whitened", whiten_udf(col("embedding").cast("array<double>"))
    )


def identity_error(embeddings_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 with no components.

    This measures numerical error on the training data and distribution drift on other data.
    """
    num_components = len(model.variances)
    covariance = compute_vector_moments(
        whiten(embeddings_df, model), "whitened", num_components
    ).covariance
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def compute_vector_moments(df: DataFrame, column: str, dimensions: int) -> Moments:
    """Compute the moments of all finite vectors of length ``dimensions`` in ``column``."""
    spark = df.sparkSession
    zero_moments = Moments.of(np.zeros((0, dimensions)))
    limit_arrow_batch_size(spark)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            reduce(
                add,
                (
                    Moments.of(_extract_valid_vectors(batch[0], dimensions)[0])
                    for batch in batches
                ),
                zero_moments,
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            reduce(add, _deserialize_moments(batches), zero_moments)
        )

    with Scratch(spark) as scratch:
        partials_df = scratch.keep(
            df.select(col(column).cast("array<double>")).mapInArrow(
                aggregate_partition, _MOMENTS_SCHEMA
            )
        )
        num_partials, fan_in = partials_df.count(), min(
            _FAN_IN, _MERGED_BYTES // max(zero_moments.scatter.nbytes, 1)
        )
        while num_partials > max(fan_in, 1):
            num_partials = math.ceil(num_partials / max(fan_in, 2))
            partials_df = partials_df.repartition(num_partials).mapInArrow(
                merge_partials, _MOMENTS_SCHEMA
            )
        return reduce(
            add, _deserialize_moments(partials_df.toArrow().to_batches()), zero_moments
        )


def _extract_valid_vectors(
    list_array: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length ``dimensions`` as a matrix, and a boolean mask of the valid rows."""
    rows = Ragged.of_lists(list_array)
    is_valid = (rows.lengths == dimensions) & list_array.is_valid().to_numpy(
        zero_copy_only=False
    )
    is_valid &= ~rows.sums(~np.isfinite(rows.values))
    return (
        rows.values[np.repeat(is_valid, rows.lengths)].reshape(
            is_valid.sum(), dimensions
        ),
        is_valid,
    )


def _serialize_moments(moments: Moments) -> pa.RecordBatch:
    fields = {
        "count": moments.count,
        "sums": moments.sums.tobytes(),
        "scatter": moments.scatter.tobytes(),
    }
    return pa.RecordBatch.from_pylist([fields])


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        sums = np.frombuffer(row["sums"])
        yield Moments(
            row["count"],
            sums,
            np.frombuffer(row["scatter"]).reshape(len(sums), len(sums)),
        )
