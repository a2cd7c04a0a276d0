"""Derive profiles and outcomes from recorded API responses, per polling session and per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from profilemill.functions.json_text import (
    first_result,
    first_result_text,
    get_string_field,
)
from profilemill.operators.frames import with_column_evaluated_once
from profilemill.operators.skew import first_per_key, lookup_join
from profilemill.session import configure, materialize

# The poller waits ten seconds after each failure and stops at the seventh failure.
MAX_FAILURES = 7
WAIT_SECONDS = 10

_ATTEMPT_ORDER = ("requested_at", "response_id")


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    return responses.where(col("status") == 200)


def profile_messages(responses: DataFrame) -> DataFrame:
    """Return one message for each response that contains a profile.

    The payload is only the response's first result, with unknown keys and numeric precision preserved. The response
    ID becomes ``ingest_id`` and the request time becomes ``arrival_ts``.
    """
    configure(responses.sparkSession)
    results = with_column_evaluated_once(
        filter_ok_responses(responses), "result", first_result_text(col("body"))
    )
    return results.where(col("result").isNotNull()).select(
        col("response_id").alias("ingest_id"),
        col("requested_at").alias("arrival_ts"),
        col("result").cast("binary").alias("value"),
        "session_id",
    )


def accepted_profiles(
    responses: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Apply :func:`profile_messages` up to each session's failure limit, deduplicating by ``ingest_id``."""
    with_stop = _with_session_stop(
        responses, _classify_attempts(responses), max_failures
    )
    return first_per_key(
        profile_messages(with_stop.where(~_is_after_stop())),
        ["ingest_id"],
        ["arrival_ts"],
    )


def session_totals(
    responses: DataFrame,
    max_failures: int = MAX_FAILURES,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Count each session's sent profiles, skipped responses, failures and attempts ignored after it stopped."""
    outcomes = materialize(_classify_attempts(responses).distinct())
    outcome = when(_is_after_stop(), "ignored").otherwise(col("outcome"))
    counts = [
        count_if(outcome == name).alias(name)
        for name in ("sent", "skipped", "failures", "ignored")
    ]
    sessions = _with_session_stop(outcomes, outcomes, max_failures).groupBy(
        "session_id"
    )
    totals = sessions.agg(*counts, F.max("stop.requested_at").alias("stopped_at"))
    return totals.withColumn("wait_seconds", col("failures") * wait_seconds)


def retry_outcomes(
    responses: DataFrame,
    max_attempts: int = MAX_FAILURES,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Return the final outcome of each request when retried until it succeeds or reaches ``max_attempts``.

    The outcome is ``ok``, ``gave_up``, or ``no_answer`` if the recorded responses ran out first.
    """
    configure(responses.sparkSession)
    results = with_column_evaluated_once(
        responses, "result", when(col("status") == 200, first_result(col("body")))
    )
    parsed_responses = results.select(
        "request_id",
        *_ATTEMPT_ORDER,
        "status",
        col("result").isNotNull().alias("ok"),
        get_string_field(col("result"), "$.email").alias("email"),
    )
    attempts = first_per_key(
        parsed_responses.distinct(),
        ["request_id"],
        _ATTEMPT_ORDER,
        max_attempts,
        "attempts",
    )
    first_success = when(col("ok"), col("attempts")).asc_nulls_last()
    final_attempts = first_per_key(
        attempts, ["request_id"], [first_success, desc("attempts")]
    )
    outcome = (
        when(col("ok"), "ok")
        .when(col("attempts") == max_attempts, "gave_up")
        .otherwise("no_answer")
    )
    return final_attempts.select(
        "request_id",
        "attempts",
        outcome.alias("outcome"),
        "response_id",
        "status",
        ((col("attempts") - 1) * wait_seconds).alias("wait_seconds"),
        "email",
    )


def get_successful_responses(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the successful response for each request that :func:`retry_outcomes` marked ``ok``."""
    successful_ids = outcomes.where(col("outcome") == "ok").select("response_id")
    ok_responses = first_per_key(
        filter_ok_responses(responses), ["response_id"], ["requested_at"]
    )
    return ok_responses.join(successful_ids, "response_id", "left_semi")


def get_pending_requests(
    requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_FAILURES
) -> DataFrame:
    """Return the ``requests`` with retries left and no success in ``responses``, with ``attempts`` updated."""
    configure(responses.sparkSession)
    is_success = (col("status") == 200) & first_result(col("body")).isNotNull()
    attempt_counts = responses.groupBy("request_id").agg(
        count("*").alias("_tries"), count_if(is_success).alias("_successes")
    )
    joined = requests.join(attempt_counts, "request_id", "left").fillna(
        0, ["_tries", "_successes"]
    )
    attempts = (
        col("_tries") + (col("attempts") if "attempts" in requests.columns else 0)
    ).cast("int")
    pending = joined.where((col("_successes") == 0) & (attempts < max_attempts))
    return pending.withColumn("attempts", attempts).drop("_tries", "_successes")


def _classify_attempts(responses: DataFrame) -> DataFrame:
    """Classify attempts as ``sent``, ``skipped`` (non-200) or ``failures`` (no response, or 200 with no profile)."""
    configure(responses.sparkSession)
    status = col("status")
    has_profile = (status == 200) & first_result(col("body")).isNotNull()
    outcome = (
        when(status != 200, "skipped").when(has_profile, "sent").otherwise("failures")
    )
    return responses.select("session_id", *_ATTEMPT_ORDER, outcome.alias("outcome"))


def _with_session_stop(
    df: DataFrame, outcomes: DataFrame, max_failures: int
) -> DataFrame:
    """Add ``stop``, the request time and response ID of the failure that ended the row's session, if any.

    Only the first ``max_failures`` failures per session are needed, which avoids sorting entire sessions.
    """
    failures = outcomes.where(col("outcome") == "failures").drop("outcome").distinct()
    ranked_failures = first_per_key(
        failures, ["session_id"], _ATTEMPT_ORDER, max_failures, "failure_no"
    )
    stops = ranked_failures.where(col("failure_no") == max_failures).select(
        "session_id", struct(*_ATTEMPT_ORDER).alias("stop")
    )
    return lookup_join(df, materialize(stops), ["session_id"], "left")


def _is_after_stop() -> Column:
    return coalesce(struct(*_ATTEMPT_ORDER) > col("stop"), lit(False))
