"""Identity resolution across emails. Cell numbers are compared as ciphertext, so nothing is decrypted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    nullif,
    size,
    struct,
    unix_micros,
    when,
)

from profilemill.functions.crypto import encrypt
from profilemill.operators import subjects
from profilemill.operators.graph import connected_components, shortest_hop_distances
from profilemill.operators.skew import first_per_key

# A cell number or national id shared by more emails than this is a placeholder (e.g. all zeros) and is ignored.
MAX_SHARING_EMAILS = 20

_GOLDEN_FIELDS = (
    "gender",
    "complete_name",
    "complete_address",
    "phone",
    "cell",
    "dob_date",
    "nat",
)


def find_linked_emails(
    history: DataFrame, key: bytes, max_emails: int = MAX_SHARING_EMAILS
) -> DataFrame:
    """Return one row per shared cell number or national id, with the linked emails in the ``members`` array."""
    cell = struct(
        lit("").alias("scheme"), nullif("cell", _encrypted_blank(key)).alias("number")
    )
    has_id = (col("id_name") != "") & (col("id_value") != "")
    national_id = struct(
        col("id_name").alias("scheme"),
        when(has_id, col("id_value").cast("binary")).alias("number"),
    )
    identifiers = _drop_blank_emails(history, key).select(
        "email", inline(array(cell, national_id))
    )
    distinct_pairs = identifiers.where(col("number").isNotNull()).distinct()

    # One email over the limit is enough to detect a placeholder, so avoid collecting the rest.
    capped = first_per_key(
        distinct_pairs, ["number", "scheme"], ["email"], max_emails + 1
    )
    groups = capped.groupBy("number", "scheme").agg(
        collect_list("email").alias("members")
    )
    return groups.where(size("members").between(2, max_emails)).select("members")


def build_identity_clusters(history: DataFrame, key: bytes) -> DataFrame:
    """Cluster transitively linked emails and return each email with its cluster's minimum email and size."""
    components = connected_components(
        find_linked_emails(history, key)
    ).withColumnRenamed("node", "email")
    emails = _drop_blank_emails(history, key).select("email").distinct()
    return emails.join(components, "email", "left").select(
        "email",
        coalesce("root", "email").alias("cluster_email"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def golden_profiles(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one golden record per cluster from the latest non-null value of each field.

    Each email is aggregated to one row first to avoid skew in the join with :func:`build_identity_clusters`.
    """
    insert_ts = col("insertion_timestamp")
    latest_values = [
        F.max(
            when(
                col(name).isNotNull(),
                struct(insert_ts.alias("at"), col(name).alias("value")),
            )
        ).alias(name)
        for name in _GOLDEN_FIELDS
    ]
    per_email = history.groupBy("email").agg(
        *latest_values,
        count("*").alias("versions"),
        F.min(insert_ts).alias("first_seen"),
        F.max(insert_ts).alias("last_seen"),
    )

    def get_latest(value: Column | str, timestamp: Column) -> Column:
        return min_by(
            value, when(timestamp.isNotNull(), struct(-unix_micros(timestamp), "email"))
        )

    return (
        per_email.join(clusters, "email")
        .groupBy("cluster_email")
        .agg(
            get_latest("email", col("last_seen")).alias("current_email"),
            *(
                get_latest(f"{name}.value", col(f"{name}.at")).alias(name)
                for name in _GOLDEN_FIELDS
            ),
            count("*").alias("email_count"),
            F.sum("versions").alias("version_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_erasure_linked_accounts(
    history: DataFrame, tickets: DataFrame, key: bytes
) -> DataFrame:
    """Return the emails with erasure requests and all emails linked to them, with the hop count and ticket id."""
    requested = subjects.find_subject_emails(
        history, subjects.get_data_subjects(tickets, subjects.ERASE), key
    )
    sources = requested.select(
        col("email").alias("node"), col("ticket_id").alias("origin")
    )
    distances = shortest_hop_distances(find_linked_emails(history, key), sources)
    return distances.select(
        col("node").alias("email"), "hops", col("origin").alias("ticket_id")
    )


def _encrypted_blank(key: bytes) -> Column:
    return encrypt(lit(""), key)


def _drop_blank_emails(history: DataFrame, key: bytes) -> DataFrame:
    """Drop rows whose email is an empty string, since many unrelated people share that key."""
    return history.where(col("email") != _encrypted_blank(key))
