"""Re-identification risk of the plaintext fields, and k-anonymous counts for publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from profilemill.functions.dates import decade, utc_date, utc_year
from profilemill.operators.history import current_profiles

# Sets of attributes an attacker might know about a person, from coarse to fine.
_QUASI_IDENTIFIERS = {
    "nat_gender": (),
    "nat_gender_year": ("birth_year",),
    "nat_gender_day": ("birth_day",),
    "nat_gender_day_zone": ("birth_day", "timezone_offset"),
}

# Grouping columns at each generalization level. Level 0 uses the birth year, higher levels the decade.
_GENERALIZATION_LEVELS = (
    ("nat", "gender", "birth_from"),
    ("nat", "gender", "birth_from"),
    ("nat", "birth_from"),
    ("birth_from",),
    (),
)


def compute_reidentification_risk(history: DataFrame) -> DataFrame:
    """For each quasi-identifier set, count the people who are unique or in a group of fewer than five."""
    dob, size = col("dob_date"), col("size")
    optional = {
        "birth_year": utc_year(dob),
        "birth_day": utc_date(dob),
        "timezone_offset": col("timezone_offset"),
    }
    base_counts = (
        current_profiles(history)
        .withColumns(optional)
        .groupBy("nat", "gender", *optional)
        .count()
    )
    grouping_sets = [
        struct(
            lit(name).alias("attributes"),
            *(
                when(lit(column in known_columns), col(column)).alias(column)
                for column in optional
            ),
        )
        for name, known_columns in _QUASI_IDENTIFIERS.items()
    ]
    masked = base_counts.select("nat", "gender", "count", inline(array(*grouping_sets)))
    groups = masked.groupBy("attributes", "nat", "gender", *optional).agg(
        F.sum("count").alias("size")
    )
    return groups.groupBy("attributes").agg(
        F.sum(size).alias("people"),
        count("*").alias("group_count"),
        F.min(size).alias("smallest_group"),
        count_if(size == 1).alias("unique_people"),
        F.sum(when(size < 5, size).otherwise(0)).alias("people_below_5"),
    )


def build_anonymized_release(history: DataFrame, min_group_size: int = 10) -> DataFrame:
    """Return k-anonymous counts in which every group has at least ``min_group_size`` people.

    Undersized groups are generalized to the next level and merged. Groups still too small at the
    last level are suppressed.
    """
    columns = _GENERALIZATION_LEVELS[0]
    people = current_profiles(history).withColumn(
        "birth_from", utc_year(col("dob_date"))
    )
    groups = people.groupBy(lit(0).alias("level"), *columns).agg(
        count("*").alias("people")
    )
    meets_min_size = col("people") >= min_group_size
    for level, group_columns in enumerate(_GENERALIZATION_LEVELS[1:], start=1):
        replacements = {
            "level": lit(level),
            "nat": col("nat"),
            "gender": col("gender"),
            "birth_from": decade(col("birth_from")),
        }
        replacements |= {
            name: lit(None) for name in columns if name not in group_columns
        }
        generalized = groups.withColumns(
            {
                name: when(meets_min_size, col(name)).otherwise(value)
                for name, value in replacements.items()
            }
        )
        groups = generalized.groupBy("level", *columns).agg(
            F.sum("people").alias("people")
        )
    return groups.where(meets_min_size)
