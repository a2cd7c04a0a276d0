"""Person-level reports. Each person is identified by email and represented by their latest profile version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    when,
)

from profilemill.functions.crypto import decrypt
from profilemill.functions.dates import utc_month, utc_year
from profilemill.functions.text import email_domain, normalize_text
from profilemill.operators.frames import with_column_evaluated_once
from profilemill.operators.history import current_profiles
from profilemill.operators.messages import filter_history_eligible
from profilemill.operators.skew import first_per_key


def people_by_nationality(history: DataFrame, as_of_year: int) -> DataFrame:
    """Count people per nationality, with their average age and the versions they contribute to document counts."""
    people = history.groupBy("email").agg(
        max_by(struct("nat", "dob_date"), "insertion_timestamp").alias("newest"),
        count("*").alias("versions"),
    )
    return people.groupBy(col("newest.nat").alias("nat")).agg(
        count("*").alias("people"),
        F.sum("versions").alias("versions"),
        F.max("versions").alias("max_versions"),
        avg(as_of_year - utc_year(col("newest.dob_date"))).alias("avg_age"),
    )


def registration_growth(history: DataFrame) -> DataFrame:
    """Count new, cumulative and rolling 12-month registrations per nationality and month, including empty months."""
    people = current_profiles(history).dropna(subset=["nat", "registration_date"])
    monthly_counts = people.groupBy(
        "nat", utc_month(col("registration_date")).alias("busy_month")
    ).count()

    # Fill gaps by exploding each month with registrations into itself and the empty months before the next one.
    next_active_month = lead("busy_month").over(
        Window.partitionBy("nat").orderBy("busy_month")
    )
    empty_months = coalesce(
        months_between(next_active_month, "busy_month").cast("int") - 1, lit(0)
    )
    spans = monthly_counts.withColumn("empty_months", empty_months)
    months = spans.withColumn(
        "ahead", explode(sequence(lit(0), "empty_months"))
    ).select(
        "nat",
        add_months("busy_month", "ahead").alias("month"),
        when(col("ahead") == 0, col("count")).otherwise(0).alias("new_people"),
    )
    month_window = Window.partitionBy("nat").orderBy("month")
    return months.withColumns(
        {
            "total_people": F.sum("new_people").over(
                month_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "last_12_months": F.sum("new_people").over(
                month_window.rowsBetween(-11, 0)
            ),
        }
    )


def users_by_email_domain(archive: DataFrame) -> DataFrame:
    """Count records and distinct addresses per email domain among history-eligible plaintext records."""
    records = (
        filter_history_eligible(archive)
        .select("ingest_id", normalize_text(col("email")).alias("email"))
        .distinct()
    )
    addresses = (
        records.groupBy("email")
        .count()
        .withColumn("email_domain", email_domain(col("email")))
    )
    per_domain = addresses.where(col("email_domain").isNotNull()).groupBy(
        "email_domain"
    )
    return per_domain.agg(
        F.sum("count").alias("user_count"), count("*").alias("email_count")
    )


def top_email_domains(history: DataFrame, key: bytes, k: int = 3) -> DataFrame:
    """Return the ``k`` most common email domains per nationality. Each person's email is decrypted once."""
    people = current_profiles(history).where(col("nat").isNotNull())
    decrypted = with_column_evaluated_once(
        people, "clear_email", decrypt(col("email"), key)
    )
    domain_counts = decrypted.groupBy(
        "nat", email_domain(col("clear_email")).alias("email_domain")
    ).agg(count("*").alias("people"))
    valid_domains = domain_counts.where(col("email_domain").isNotNull())
    ranked = first_per_key(
        valid_domains, ["nat"], [desc("people"), "email_domain"], k, "position"
    )
    return ranked.select("nat", "position", "email_domain", "people")
