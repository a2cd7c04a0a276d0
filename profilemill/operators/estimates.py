"""Estimates from sketches, sampling and linear regression, whose cost does not depend on the number of people."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from profilemill.functions.dates import utc_date
from profilemill.operators.reports import filter_plottable
from profilemill.operators.skew import first_per_key

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8 percent.
_HLL_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch tracking n items has a count error below this factor times row_count / n.
_FREQUENT_ITEMS_ERROR = 2.7
# Partial sketches are merged in this many groups first, so that no task has to read all of them.
_MERGE_GROUPS = 256

_TREND_ORIGIN = date(2000, 1, 1)
_DAYS_PER_YEAR = 365.25


def estimate_rolling_distinct_people(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with writes, return the row count and approximate distinct people per trailing window.

    The history is scanned once to build daily sketches, which are then unioned for each window.
    """
    daily = history.groupBy(utc_date(col("insertion_timestamp")).alias("written")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("email"), _HLL_BUCKET_BITS).alias("sketch"),
    )
    lag = col("days_back")
    exploded = daily.withColumn(
        "days_back", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(lag < days, col("sketch")), True)).alias(
            f"people_{days}d"
        )
        for days in window_days
    ]
    by_day = exploded.groupBy(date_add("written", lag).alias("day"))
    return by_day.agg(
        F.max(when(lag == 0, col("rows"))).alias("row_count"), *estimates
    ).dropna(subset=["row_count"])


def registration_age_quantiles(
    analytics: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of age at registration, in days, per nationality."""
    age_days = datediff(utc_date(col("registration_date")), utc_date(col("dob_date")))
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        analytics.dropna(subset=["nat", "dob_date", "registration_date"])
        .groupBy("nat")
        .agg(
            count("*").alias("user_count"),
            percentile_approx(age_days, fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    exploded = quantiles.select(
        "nat", "user_count", posexplode("quantiles").alias("index", "age_days")
    )
    return exploded.select(
        "nat",
        get(lit(list(percentiles)), col("index")).alias("percentile"),
        "user_count",
        "age_days",
    )


def estimate_frequent_emails(
    history: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every email with at least a ``min_support`` fraction of the rows, and none with less than half that.

    Uses a fixed-size Misra-Gries sketch, accurate to within ``min_support / 4`` regardless of row order.
    """
    max_items_tracked = ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    emails = history.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.hex("email").alias("email"),
    )
    partial_sketches = emails.groupBy("merge_group").agg(
        call_function(
            "approx_top_k_accumulate", col("email"), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    global_sketch = partial_sketches.groupBy(lit("all")).agg(
        merged.alias("sketch"), F.sum("rows").alias("total_rows")
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_support))
    )
    counts = global_sketch.select("total_rows", inline(top_k))
    return counts.where(col("count") >= 0.75 * min_support * col("total_rows")).select(
        unhex("item").alias("email"), col("count").alias("estimated_rows"), "total_rows"
    )


def scatter_sample(analytics: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``size`` points per nationality for the registration chart.

    Each point is weighted by the inverse of its sampling fraction. The documents with the lowest doc_id
    hashes are selected, so the sample is deterministic for a given input and ``seed``.
    """
    # Wrap the nationality in a struct to make the join key null-safe.
    eligible = filter_plottable(analytics).withColumn("stratum", struct("nat"))
    sampled = first_per_key(
        eligible, ["stratum"], [xxhash64(lit(seed), "doc_id"), "doc_id"], size
    )
    weight = col("count") / least("count", lit(size))
    weighted = sampled.join(eligible.groupBy("stratum").count(), "stratum")
    return weighted.select(
        "doc_id", "nat", "registration_date", "age", weight.alias("weight")
    )


def registration_age_trend(analytics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of age on registration date (in years since 2000) for each gender."""
    x = (
        datediff(utc_date(col("registration_date")), lit(_TREND_ORIGIN))
        / _DAYS_PER_YEAR
    )
    points = (
        filter_plottable(analytics)
        .dropna(subset=["gender"])
        .select("gender", x.alias("x"), col("age").alias("y"))
    )
    # Detect constant columns with min and max, since floating-point error can leave a tiny nonzero variance.
    moments = points.groupBy("gender").agg(
        count("*").alias("user_count"),
        covar_pop("x", "y").alias("covariance"),
        *(avg(axis).alias(f"mean_{axis}") for axis in "xy"),
        *(
            when(F.min(axis) < F.max(axis), var_pop(axis)).alias(f"variance_{axis}")
            for axis in "xy"
        ),
    )
    slope = col("covariance") / col("variance_x")
    return moments.select(
        "gender",
        "user_count",
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        (col("covariance") / sqrt(col("variance_x") * col("variance_y"))).alias(
            "correlation"
        ),
    )
