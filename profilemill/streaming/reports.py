"""Reports that are updated incrementally as the topic is consumed.

These are streaming aggregations without a watermark, so late messages are never dropped.
"""

import logging
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from profilemill.functions.dates import calendar_age, parse_iso_timestamp, utc_date
from profilemill.functions.text import email_domain
from profilemill.operators.frames import union_with_label
from profilemill.operators.messages import (
    parse_valid_profiles,
    validate_messages,
    outcome_counts,
)
from profilemill.operators.skew import first_per_key
from profilemill.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_struct
from profilemill.sources.tables import Table
from profilemill.streaming.job import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamJob,
)

log = logging.getLogger(__name__)


class ConsoleReport(StreamJob):
    """Computes user count and average age by nationality and gender, and prints the full report after every batch."""

    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_struct(
            nat=STRING,
            gender=STRING,
            user_count=LONG,
            avg_age=DOUBLE,
            last_arrival=TIMESTAMP,
        )
        self.report = Table(spark, f"{root}/users", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        users = _with_age(stream, "nat", "gender").dropna(subset=["age"])
        return users.groupBy("nat", "gender").agg(
            *_user_measures(), F.max("arrival_ts").alias("last_arrival")
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.report.replace(batch, label)
        # The grouping keys are sender-supplied and may have high cardinality, so fetch one partition at a time.
        formatted = batch.orderBy("nat", "gender").select(
            [col(name).cast("string") for name in batch.columns]
        )
        for row in chain([batch.columns], formatted.toLocalIterator()):
            print("|", " | ".join(map(_escape_unprintable, row)), "|")


class IngestCounts(StreamJob):
    """Counts received, stored and rejected messages by arrival date, with a running total of stored messages."""

    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_struct(
            day=DATE,
            received=LONG,
            inserted=LONG,
            history_only=LONG,
            rejected=LONG,
            inserted_total=LONG,
        )
        self.days = Table(spark, f"{root}/ingest_counts", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            validate_messages(stream)
            .groupBy(utc_date(col("arrival_ts")).alias("day"))
            .agg(*outcome_counts())
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.days.replace(
            batch.withColumn(
                "inserted_total", F.sum("inserted").over(Window.orderBy("day"))
            ),
            label,
        )
        totals = batch.agg(
            *(F.sum(name).alias(name) for name in batch.columns[1:])
        ).first()
        log.info("totals so far: %s", totals.asDict())


class HourlyTraffic(StreamJob):
    """Counts messages per event-time hour. A message is late if it arrives more than ``grace`` after the hour ends.

    Event times come from the senders' clocks, so the window count is unbounded and a batch writes only updated windows.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, root)
        self.grace = grace
        schema = build_struct(
            window_start=TIMESTAMP,
            on_time_count=LONG,
            late_count=LONG,
            max_delay_us=LONG,
        )
        self.windows = Table(spark, f"{root}/hourly_traffic", schema, ["window_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.withColumn("event_ts", coalesce("sent_ts", "arrival_ts"))
        windowed = events.withColumn("hour", window("event_ts", "1 hour"))
        is_late = col("arrival_ts") > col("hour.end") + self.grace
        return windowed.groupBy(col("hour.start").alias("window_start")).agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            F.max(unix_micros("arrival_ts") - unix_micros("event_ts")).alias(
                "max_delay_us"
            ),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.windows.upsert(batch, retire=batch, label=label)


class SummaryReports(StreamJob):
    """Maintains three tables: users per nationality, average age, and the ``top_n`` most common email domains.

    Domain cardinality is unbounded, so a batch contains only updated counts. Counts never decrease,
    so the new top N can be computed from the previous top N and the updated counts.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, top_n: int = 10):
        super().__init__(spark, root)
        self.top = top_n
        schema = build_struct(item=STRING, user_count=LONG, avg_age=DOUBLE)
        self.tables = {
            name: Table(spark, f"{root}/{name}", schema)
            for name in ("nationality", "average_age", "email_domain")
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        age = col("age")

        def build_entry(report: str, item: Column, entry_age: Column) -> Column:
            return struct(
                lit(report).alias("report"), item.alias("item"), entry_age.alias("age")
            )

        entries = array(
            build_entry("nationality", when(age.isNotNull(), col("nat")), age),
            build_entry("average_age", when(age.isNotNull(), "all"), age),
            build_entry(
                "email_domain", email_domain(col("email")), lit(None).cast("int")
            ),
        )
        exploded = (
            _with_age(stream, "nat").select(inline(entries)).dropna(subset=["item"])
        )
        return exploded.groupBy("report", "item").agg(*_user_measures())

    def write_batch(self, batch: DataFrame, label: str) -> None:
        for name, table in self.tables.items():
            candidates = (
                batch.where(col("report") == name)
                .drop("report")
                .unionByName(self._stored(name))
            )
            current = first_per_key(candidates, ["item"], [desc("user_count")])
            if name == "email_domain":
                current = current.orderBy(desc("user_count"), "item").limit(self.top)
            table.replace(current, label)

    def read(self) -> DataFrame:
        """Return the union of all three reports, labeled by the ``report`` column."""
        return union_with_label(
            {name: self._stored(name) for name in self.tables}, "report"
        )

    def _stored(self, name: str) -> DataFrame:
        if name == "average_age" and self.tables[name].is_new():
            return self.spark.sql(
                "SELECT 'all' AS item, 0L AS user_count, double(NULL) AS avg_age"
            )
        return self.tables[name].read()


class TrendingDomains(StreamJob):
    """Ranks the ``top_n`` most common email domains in 24-hour windows that slide every six hours.

    As in :class:`SummaryReports`, only the stored top N and the updated counts are ranked. State for each
    window and domain is retained indefinitely, so late messages are always counted.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, top_n: int = 5):
        super().__init__(spark, root)
        self.top = top_n
        schema = build_struct(
            window_start=TIMESTAMP,
            position=INT,
            email_domain=STRING,
            message_count=LONG,
        )
        self.rankings = Table(spark, f"{root}/trending_domains", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        domains = (
            parse_valid_profiles(stream)
            .select("arrival_ts", email_domain(col("email")).alias("email_domain"))
            .dropna()
        )
        counts = domains.groupBy(
            window("arrival_ts", "24 hours", "6 hours"), "email_domain"
        ).count()
        return counts.select(
            col("window.start").alias("window_start"), "email_domain", "count"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        stored = self.rankings.read().select(
            "window_start", "email_domain", col("message_count").alias("count")
        )
        counts = (
            batch.union(stored)
            .groupBy("window_start", "email_domain")
            .agg(F.max("count").alias("message_count"))
        )
        order_by = [desc("message_count"), "email_domain"]
        self.rankings.replace(
            first_per_key(counts, ["window_start"], order_by, self.top, "position"),
            label,
        )


def _with_age(messages: DataFrame, *field_paths: str) -> DataFrame:
    """Parse the valid messages and add ``age``, which is null for those that produce no analytics document."""
    age = calendar_age(parse_iso_timestamp(col("dob.date")), col("arrival_ts"))
    return parse_valid_profiles(messages, "dob.date", *field_paths).withColumn(
        "age", age
    )


def _user_measures() -> list[Column]:
    return [count("*").alias("user_count"), avg("age").alias("avg_age")]


def _escape_unprintable(text: str | None) -> str:
    if text is None:
        return "NULL"
    return text if text.isprintable() else repr(text)
