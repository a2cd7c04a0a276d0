"""K-means user segmentation by birth year and registration year.

Users with the same two years share a feature vector. Spark aggregates them into a histogram of year
pairs and runs each iteration on it, so only the centroids are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, inline, lit, struct
from pyspark.sql.types import ArrayType

from profilemill.functions.dates import utc_year
from profilemill.operators.history import current_profiles
from profilemill.schemas import DOUBLE, INT, build_struct
from profilemill.session import cached

SEGMENTS = 4
_FEATURE_COLUMNS = ("birth_year", "registration_year")

Point = tuple[float, ...]

# One row per segment. Each scale is the reciprocal of the feature's standard deviation, or zero if it is constant.
SEGMENT_MODEL_SCHEMA = build_struct(
    segment=INT,
    centre_birth_year=DOUBLE,
    centre_registration_year=DOUBLE,
    scale_birth_year=DOUBLE,
    scale_registration_year=DOUBLE,
)


def extract_year_features(history: DataFrame) -> DataFrame:
    """Return the birth and registration years for each email whose latest version has both dates."""
    years = (
        utc_year(col(date_col)).alias(feature)
        for date_col, feature in zip(
            ("dob_date", "registration_date"), _FEATURE_COLUMNS
        )
    )
    return (
        current_profiles(history)
        .select("email", *years)
        .dropna(subset=list(_FEATURE_COLUMNS))
    )


def fit_segments(features: DataFrame) -> DataFrame:
    """Fit a deterministic model (:data:`SEGMENT_MODEL_SCHEMA`) to the output of :func:`extract_year_features`."""
    with cached(
        features.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("people"))
    ) as histogram:
        centroids, scales = ([], ()) if histogram.isEmpty() else _k_means(histogram)
    rows = [
        struct(*map(lit, (segment_id, *centroid, *scales)))
        for segment_id, centroid in enumerate(centroids)
    ]
    return features.sparkSession.range(1).select(
        inline(array(*rows).cast(ArrayType(SEGMENT_MODEL_SCHEMA)))
    )


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each user's nearest ``segment`` and its centroid, or nulls if the model has no segments."""
    output_cols = ["segment", *(f"centre_{feature}" for feature in _FEATURE_COLUMNS)]
    candidates = []
    for segment in model.collect():
        dx, dy = (
            (col(feature) - segment[f"centre_{feature}"]) * segment[f"scale_{feature}"]
            for feature in _FEATURE_COLUMNS
        )
        segment_fields = (lit(segment[name]).alias(name) for name in output_cols)
        candidates.append(
            struct((dx * dx + dy * dy).alias("distance"), *segment_fields)
        )
    nearest = (
        array_min(array(*candidates))
        if candidates
        else lit(None).cast(SEGMENT_MODEL_SCHEMA)
    )
    return features.withColumn("nearest", nearest).select(
        *features.columns, *(f"nearest.{name}" for name in output_cols)
    )


def _k_means(histogram: DataFrame) -> tuple[list[Point], Point]:
    """Run Lloyd's algorithm until the centroids repeat, and return the centroids and feature scales.

    The initial clusters are the four quadrants around the mean. No iteration increases the within-cluster
    sum of squares, so the result fits at least as well as those quadrants.
    """
    years = [col(feature) for feature in _FEATURE_COLUMNS]
    weight = col("people")

    def compute_weighted_means(label: Column, values: Sequence[Column]) -> list[Point]:
        """Return the weighted means per label. The sums are over integers, so they do not depend on row order."""
        means = histogram.groupBy(label.alias("label")).agg(
            *(F.sum(value * weight) / F.sum(weight) for value in values)
        )
        return [tuple(row[1:]) for row in sorted(means.collect())]

    def find_nearest(centroids: list[Point]) -> Column:
        def squared_distance(centroid: Point) -> Column:
            dx, dy = (
                (year - coordinate) * scale
                for year, coordinate, scale in zip(years, centroid, scales)
            )
            return dx * dx + dy * dy

        return array_min(
            array(
                *(
                    struct(
                        squared_distance(centroid).alias("distance"),
                        lit(i).alias("segment"),
                    )
                    for i, centroid in enumerate(centroids)
                )
            )
        )

    (moments,) = compute_weighted_means(
        lit(0), [*years, *(year.cast("long") * year for year in years)]
    )
    mean = moments[: len(_FEATURE_COLUMNS)]
    variances = (
        mean_square - mu * mu
        for mu, mean_square in zip(mean, moments[len(_FEATURE_COLUMNS) :])
    )
    scales = tuple(variance**-0.5 if variance > 0 else 0.0 for variance in variances)
    num_clusters = min(SEGMENTS, histogram.count())

    label = 2 * (years[0] > mean[0]).cast("int") + (years[1] > mean[1]).cast("int")
    seen = []
    while True:
        centroids = compute_weighted_means(label, years)
        # Reseed each empty cluster at the point with the largest weighted squared distance to its nearest centroid.
        while len(centroids) < num_clusters:
            highest_cost_point = histogram.agg(
                F.max(struct(find_nearest(centroids)["distance"] * weight, *years))
            ).first()[0]
            centroids.append(tuple(map(float, highest_cost_point[1:])))
        if centroids in seen:
            return centroids, scales
        seen.append(centroids)
        label = find_nearest(centroids)["segment"]
