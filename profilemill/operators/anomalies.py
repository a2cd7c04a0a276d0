"""Rank archived profiles by anomaly score.

Each record is described by categorical features (traits), such as its email format or the difference between
its stated and actual age. The model counts the accounts with each value of a trait. A value's surprisal is
the log ratio of the count of the trait's most common value to its own count, and a record's score is the sum
of its surprisals. This is a histogram-based outlier score (HBOS), which is unsupervised and explainable.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from profilemill.functions.dates import (
    calendar_age,
    decade,
    exact_age,
    parse_iso_timestamp,
)
from profilemill.functions.text import full_name, normalize_text
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.schemas import PROFILE, leaf_paths
from profilemill.session import materialize

# A value is flagged for review if the trait's most common value is at least this many times as frequent.
RARITY_THRESHOLD = 50

_TRAIT_KEY = ["trait", "given", "value"]


def extract_traits(archive_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``account`` and its ``traits`` as an array of (trait, given, value).

    ``given`` holds the nationality for traits that are scored conditionally on it.
    """
    records_df = _with_shared_account_count(
        _with_shared_account_count(archive_df, "cell", "cell_accounts"),
        "id.value",
        "id_accounts",
    )
    birth_ts, registered_ts = (
        parse_iso_timestamp(col(f"{name}.date")) for name in ("dob", "registered")
    )
    email = col("email")
    name = full_name(col("name"))
    arrival_ts = col("arrival_ts")
    lengths = array(*(length(col(path).cast("string")) for path in leaf_paths(PROFILE)))
    unconditional_traits = {
        "gender": col("gender"),
        "nationality": col("nat"),
        "email_form": struct(
            regexp_count(email, lit("@")), email == normalize_text(email)
        ),
        "name_form": struct(name == "", name.rlike(r"[^\p{L}\p{M} .'-]")),
        "phone_form": _phone_number_pattern(col("phone")),
        "cell_form": _phone_number_pattern(col("cell")),
        "timezone_form": col("location.timezone.offset").rlike(
            r"\A[+-]?(1[0-4]|\d):\d\d\z"
        ),
        "age": decade(calendar_age(birth_ts, arrival_ts)),
        "stated_age_error": _log2_bucket(
            F.abs(col("dob.age").cast("long") - exact_age(birth_ts, arrival_ts))
        ),
        "registered_after_birth": registered_ts >= birth_ts,
        "missing_fields": _log2_bucket(
            floor((len(leaf_paths(PROFILE)) - size(array_compact(lengths))) / 2)
        ),
        "longest_value": _log2_bucket(floor(array_max(lengths) / 128)),
        "shared_cell": _log2_bucket(floor(coalesce("cell_accounts", lit(1)) / 4)),
        "shared_id": _log2_bucket(floor(coalesce("id_accounts", lit(1)) / 4)),
    }
    conditional_traits = {
        "country": col("location.country"),
        "id_scheme": col("id.name"),
    }
    traits = [
        _trait_struct(trait, lit(""), value)
        for trait, value in unconditional_traits.items()
    ]
    traits += [
        _trait_struct(trait, col("nat"), value)
        for trait, value in conditional_traits.items()
    ]
    return records_df.select(
        "ingest_id", _account_key().alias("account"), array(*traits).alias("traits")
    ).distinct()


def fit_surprisal_scores(traits_df: DataFrame) -> DataFrame:
    """Compute the surprisal of each trait value as the ``surprise`` column.

    Counts distinct accounts rather than records, so a single high-volume account cannot make its values look common.
    """
    grouped = traits_df.select("account", inline("traits")).groupBy(*_TRAIT_KEY)
    counts_df = grouped.agg(
        greatest(approx_count_distinct("account"), lit(1)).alias("accounts")
    )
    max_counts_df = counts_df.groupBy("trait", "given").agg(
        F.max("accounts").alias("commonest")
    )
    surprisal = F.log(col("commonest") / col("accounts"))
    return lookup_join(counts_df, max_counts_df, ["trait", "given"]).select(
        *_TRAIT_KEY, "accounts", surprisal.alias("surprise")
    )


def rank_anomalies(
    traits_df: DataFrame,
    surprisal_df: DataFrame,
    rarity_threshold: float = RARITY_THRESHOLD,
) -> DataFrame:
    """Return every record with its ``score``, whether it is ``flagged``, and its rare traits as ``reasons``.

    Ranking is per account, so a high-volume account takes only one position in the review queue. Each account's
    highest-scoring record gets a ``position``, with ties sharing a rank; it is null for the account's other records.
    """
    exploded_df = traits_df.select("ingest_id", "account", inline("traits"))
    trait_scores_df = lookup_join(
        exploded_df, surprisal_df.select(*_TRAIT_KEY, "surprise"), _TRAIT_KEY, "left"
    )
    # Integer tenths make the sum order-independent and leave few enough distinct scores to rank in a single window.
    score_tenths = coalesce(F.round(col("surprise") * 10).cast("long"), lit(0))
    rare_traits = collect_list(
        when(col("surprise") >= log(rarity_threshold), struct(-score_tenths, "trait"))
    )
    scored_df = materialize(
        trait_scores_df.groupBy("ingest_id", "account").agg(
            F.sum(score_tenths).alias("tenths"),
            array_join(sort_array(rare_traits)["trait"], ", ").alias("reasons"),
        )
    )
    top_per_account_df = first_per_key(
        scored_df.drop("reasons"), ["account"], [desc("tenths"), "ingest_id"]
    )
    higher_score_count = F.sum("count").over(Window.orderBy(desc("tenths"))) - col(
        "count"
    )
    positions_df = (
        top_per_account_df.groupBy("tenths")
        .count()
        .select("tenths", (higher_score_count + 1).alias("position"))
    )
    ranked_df = lookup_join(
        top_per_account_df, materialize(positions_df), ["tenths"]
    ).select("ingest_id", "position")
    return scored_df.join(ranked_df, "ingest_id", "left").select(
        "ingest_id",
        "position",
        (col("tenths") / 10).alias("score"),
        (col("reasons") != "").alias("flagged"),
        "reasons",
    )


def _account_key() -> Column:
    """Hash the normalized email. A record with no email is treated as a separate account."""
    return xxhash64(
        coalesce(normalize_text(col("email")), col("ingest_id").cast("string"))
    )


def _with_shared_account_count(
    archive_df: DataFrame, field_path: str, output_col: str
) -> DataFrame:
    """Add the number of distinct accounts that share the record's value at ``field_path``; null if it is not shared."""
    keyed_df = archive_df.withColumn("identifier", nullif(col(field_path), lit("")))
    counts_df = (
        keyed_df.dropna(subset=["identifier"])
        .groupBy("identifier")
        .agg(count_distinct(_account_key()).alias(output_col))
    )
    return lookup_join(
        keyed_df,
        materialize(counts_df.where(col(output_col) > 1)),
        ["identifier"],
        "left",
    ).drop("identifier")


def _trait_struct(name: str, given: Column, value: Column) -> Column:
    given, value = (
        coalesce(column.cast("string"), lit("<null>")) for column in (given, value)
    )
    return struct(lit(name).alias("trait"), given.alias("given"), value.alias("value"))


def _phone_number_pattern(phone_number: Column) -> Column:
    """Return whether a phone number has a plausible digit count, and whether it has a long run of the same digit."""
    digits = regexp_replace(phone_number, r"\D", "")
    return struct(length(digits).between(6, 15), digits.rlike(r"(\d)\1{6}"))


def _log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0 maps to 0, 1 to 1, 2-3 to 2, 4-7 to 3, and so on."""
    return ceil(log2(count + 1))
