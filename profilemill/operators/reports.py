"""Reports on the analytics store. Counts are per document, so a profile stored twice is counted twice.

Each report aggregates first, so the window functions for ranks and shares only run over the small aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    grouping,
    lit,
    percentile,
    row_number,
    try_divide,
    when,
)

from profilemill.functions.dates import decade, utc_date, utc_month

_COUNT_COLUMN = "user_count"


def users_by_nationality(analytics: DataFrame) -> DataFrame:
    """Return the document count and total age per nationality, excluding null nationalities."""
    return (
        analytics.where(col("nat").isNotNull())
        .groupBy("nat")
        .agg(_documents(), F.sum("age").alias("total_age"))
    )


def rank_nationalities(counts: DataFrame) -> DataFrame:
    """Add each nationality's ``share`` of the documents and its ``position`` by descending count."""
    position = (
        row_number().over(Window.orderBy(desc(_COUNT_COLUMN), "nat")).cast("long")
    )
    return counts.withColumns({"share": _share_within(), "position": position})


def age_by_gender(analytics: DataFrame) -> DataFrame:
    """Return the age distribution for each gender. Null genders and ages form their own groups."""
    counts = analytics.groupBy("gender", "age").agg(
        _documents(), F.sum("age").alias("total_age")
    )
    return counts.withColumn("share", _share_within("gender"))


def total_age_by_gender(analytics: DataFrame) -> DataFrame:
    """Sum ages per gender. These are the bar heights of the age chart, which stacks one bar per document."""
    return (
        analytics.dropna(subset=["gender", "age"])
        .groupBy("gender")
        .agg(F.sum("age").alias("total_age"))
    )


def filter_plottable(analytics: DataFrame) -> DataFrame:
    """Keep documents with both a registration date and an age, as required by the registration chart."""
    return analytics.where(
        col("registration_date").isNotNull() & col("age").isNotNull()
    )


def registration_age_points(analytics: DataFrame) -> DataFrame:
    """Return the registration chart data, with one point per document."""
    return filter_plottable(analytics).select("registration_date", "age")


def registration_age_density(analytics: DataFrame) -> DataFrame:
    """Bin the registration chart data by month, so that its size does not grow with the store."""
    month = utc_month(col("registration_date")).alias("registration_month")
    return filter_plottable(analytics).groupBy(month, "age").agg(_documents())


def average_age(analytics: DataFrame) -> DataFrame:
    return analytics.agg(avg("age").alias("avg_age"))


def age_statistics(analytics: DataFrame) -> DataFrame:
    """Return the count, mean, exact median and range of ages, overall and per nationality.

    The median is computed from an age histogram to avoid collecting each group's documents.
    """
    histogram = (
        analytics.where(col("age").isNotNull())
        .groupBy("nat", "age")
        .agg(count("*").alias("n"))
    )
    measures = [
        coalesce(F.sum("n"), lit(0)).alias(_COUNT_COLUMN),
        try_divide(F.sum(col("age") * col("n")), F.sum("n")).alias("avg_age"),
        percentile("age", 0.5, col("n")).alias("median_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    ]
    overall = histogram.agg(
        lit("all").alias("scope"), lit(None).cast("string").alias("nat"), *measures
    )
    per_nat = (
        histogram.where(col("nat").isNotNull())
        .groupBy(lit("nat").alias("scope"), "nat")
        .agg(*measures)
    )
    return overall.unionByName(per_nat)


def birth_date_hierarchy(analytics: DataFrame) -> DataFrame:
    """Count documents per birth year, month and day, with each count's share of its parent level."""
    birth_date = col("born")
    daily_counts = (
        analytics.where(col("dob_date").isNotNull())
        .groupBy(utc_date(col("dob_date")).alias("born"))
        .count()
    )
    year, month, day = levels = ["birth_year", "birth_month", "birth_day"]
    date_parts = daily_counts.select(
        F.year(birth_date).alias(year),
        F.month(birth_date).alias(month),
        dayofmonth(birth_date).alias(day),
        "count",
    )
    rollup = date_parts.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        F.sum("count").alias(_COUNT_COLUMN)
    )
    has_month = col(month).isNotNull()
    has_day = col(day).isNotNull()
    return rollup.select(
        when(has_day, "day").when(has_month, "month").otherwise("year").alias("level"),
        *levels,
        _COUNT_COLUMN,
        _share_within(when(has_month, col(year)), when(has_day, col(month))).alias(
            "share_of_parent"
        ),
    )


def demographic_cube(analytics: DataFrame) -> DataFrame:
    """Return the document count and mean age for every subset of nationality, gender and ten-year age band.

    The ``by_`` columns distinguish a rolled-up dimension from one whose value is null.
    """
    dimensions = {"by_nat": "nat", "by_gender": "gender", "by_age": "age_band"}
    totals = _age_sums(
        analytics.withColumn("age_band", decade(col("age"))), list(dimensions.values())
    )
    cube = totals.cube(*dimensions.values()).agg(
        *((grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN),
        try_divide(F.sum("total_age"), F.sum("age_count")).alias("avg_age"),
    )
    return cube.select(*dimensions, *dimensions.values(), _COUNT_COLUMN, "avg_age")


def daily_summary(analytics: DataFrame) -> DataFrame:
    """Aggregate counts and ages by insertion date and nationality, in a form that :func:`merge_summaries` accepts."""
    with_day = analytics.withColumn("day", utc_date(col("insertion_timestamp")))
    return _with_mean_age(_age_sums(with_day, ["day", "nat"]))


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`daily_summary` results into the summary of their combined documents."""
    sums = [
        F.sum(name).alias(name) for name in (_COUNT_COLUMN, "age_count", "total_age")
    ]
    return _with_mean_age(left.unionByName(right).groupBy("day", "nat").agg(*sums))


def _documents() -> Column:
    return count("*").alias(_COUNT_COLUMN)


def _share_within(*partition_cols: Column | str) -> Column:
    return col(_COUNT_COLUMN) / F.sum(_COUNT_COLUMN).over(
        Window.partitionBy(*partition_cols)
    )


def _age_sums(analytics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    total_age = coalesce(F.sum("age"), lit(0))
    return analytics.groupBy(*group_cols).agg(
        _documents(), count("age").alias("age_count"), total_age.alias("total_age")
    )


def _with_mean_age(sums: DataFrame) -> DataFrame:
    return sums.withColumn("avg_age", try_divide("total_age", "age_count"))
