"""Tests that sketches, stratified sampling and trained models stay within their error bounds."""

import random
from collections import Counter
from datetime import timedelta
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, sqrt, timestamp_seconds, when

from profilemill.operators import estimates, nationality, segments
from profilemill.plans import insights
from profilemill.queries import estimates as queries
from profilemill.queries.sample import SEPTEMBER_2024
from profilemill.schemas import ARCHIVE, INT, build_struct
from profilemill.sources.dataset import read_table
from profilemill.sources.tables import Table
from tests.support import model
from tests.support.awkward import START, profile
from tests.support.data import (
    assert_same_rows,
    make_df,
    grouped,
    select_fields,
    collect_rows,
)


def test_rolling_distinct_counts_are_within_five_percent(spark, data):
    rows_by_day = grouped(
        data["profile_history"],
        lambda row: model.to_utc_date(row["insertion_timestamp"]),
    )
    result = collect_rows(queries.approx_rolling_people(spark, data.path))
    assert sorted((row["day"], row["row_count"]) for row in result) == sorted(
        (day, len(rows)) for day, rows in rows_by_day.items()
    )
    for row in result:
        for window_days in (1, 7, 30):
            emails = {
                record["email"]
                for lag in range(window_days)
                for record in rows_by_day.get(row["day"] - timedelta(lag), [])
            }
            assert row[f"people_{window_days}d"] == pytest.approx(
                len(emails), rel=0.05, abs=2
            )


def test_rolling_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    history_df = spark.range(400_000).select(
        (row_id % 150_000).cast("string").cast("binary").alias("email"),
        timestamp_seconds(floor(row_id / 100_000) * 86_400).alias(
            "insertion_timestamp"
        ),
    )
    last_day = (
        estimates.estimate_rolling_distinct_people(history_df)
        .orderBy(desc("day"))
        .first()
    )
    assert (last_day.people_1d, last_day.people_7d) == pytest.approx(
        (100_000, 150_000), rel=0.05
    )


def test_age_quantile_rank_error_is_within_one_percent(spark, data):
    valid_rows = [
        row
        for row in data["profile_analytics"]
        if None
        not in select_fields(row, "nat", "dob_date", "registration_date").values()
    ]
    ages_by_nat = {
        nat: [
            (row["registration_date"].date() - row["dob_date"].date()).days
            for row in rows
        ]
        for nat, rows in grouped(valid_rows, "nat").items()
    }
    result = collect_rows(queries.approx_age_quantiles(spark, data.path))
    assert sorted((row["nat"], row["percentile"]) for row in result) == sorted(
        (nat, p) for nat in ages_by_nat for p in (10, 25, 50, 75, 90, 99)
    )
    for row in result:
        ages = ages_by_nat[row["nat"]]
        assert row["user_count"] == len(ages) and row["age_days"] in ages
        assert 100 * sum(age < row["age_days"] for age in ages) <= (
            row["percentile"] + 1
        ) * len(ages)
        assert 100 * sum(age <= row["age_days"] for age in ages) >= (
            row["percentile"] - 1
        ) * len(ages)


def assert_frequent(result, exact_counts):
    total = exact_counts.total()
    result_by_email = {row["email"]: row for row in result}
    assert len(result_by_email) == len(result)
    assert {
        email for email, count in exact_counts.items() if count >= 0.001 * total
    } <= result_by_email.keys()
    for email, row in result_by_email.items():
        assert exact_counts[email] >= 0.0005 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - exact_counts[email]) <= 0.0005 * total


def test_frequent_emails(spark, data):
    assert_frequent(
        collect_rows(queries.approx_frequent_emails(spark, data.path)),
        Counter(row["email"] for row in data["profile_history"]),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_emails_when_cardinality_exceeds_sketch_size(spark, partitions):
    row_id = col("id")
    email = (
        when(row_id < 60_000, floor(sqrt(row_id)))
        .when(row_id % 3 == 0, -1)
        .otherwise(row_id)
    )
    history_df = spark.range(300_000, numPartitions=partitions).select(
        email.cast("string").cast("binary").alias("email")
    )
    assert_frequent(
        collect_rows(estimates.estimate_frequent_emails(history_df)),
        Counter(row["email"] for row in collect_rows(history_df)),
    )


def test_scatter_sample_is_representative_and_deterministic(spark, data):
    eligible_rows = [
        row
        for row in data["profile_analytics"]
        if row["registration_date"] and row["age"] is not None
    ]
    strata = grouped(eligible_rows, "nat")
    sample = collect_rows(queries.scatter_sample(spark, data.path))
    assert grouped(sample, "nat").keys() == strata.keys()
    for nat, sampled_rows in grouped(sample, "nat").items():
        population = {
            row["doc_id"]: select_fields(
                row, "doc_id", "nat", "registration_date", "age"
            )
            for row in strata[nat]
        }
        assert (
            len({row["doc_id"] for row in sampled_rows})
            == len(sampled_rows)
            == min(200, len(population))
        )
        assert all(
            row
            == population[row["doc_id"]]
            | {"weight": len(population) / len(sampled_rows)}
            for row in sampled_rows
        )
        for get_value in (
            lambda row: row["age"],
            lambda row: row["registration_date"].timestamp(),
        ):
            values = [get_value(row) for row in population.values()]
            assert (
                abs(fmean(map(get_value, sampled_rows)) - fmean(values))
                <= pstdev(values) / 2 + 1e-6
            )
    reordered_df = (
        read_table(spark, data.path, "profile_analytics")
        .repartition(5)
        .sortWithinPartitions(desc("doc_id"))
    )
    assert_same_rows(estimates.scatter_sample(reordered_df), sample)


def assert_good_segments(rows):
    points = np.array(
        [[row["birth_year"], row["registration_year"]] for row in rows], dtype=float
    )
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    assert np.allclose(
        centroids[labels],
        [[row["centre_birth_year"], row["centre_registration_year"]] for row in rows],
    )

    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    sq_distances = (((points[:, None] - centroids) / scale) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).all()
    quadrants = (points > points.mean(axis=0)) @ [2, 1]
    baseline_inertia = sum(
        (
            ((points[quadrants == q] - points[quadrants == q].mean(axis=0)) / scale)
            ** 2
        ).sum()
        for q in set(quadrants)
    )
    assert assigned_sq_distances.sum() <= baseline_inertia + 1e-9


def test_segments_cover_all_eligible_users_and_saved_model_is_reusable(
    spark, data, tmp_path
):
    history_df = read_table(spark, data.path, "profile_history")
    rows = collect_rows(insights.segment_users(history_df, str(tmp_path)))
    users = [
        row
        for row in model.latest_per_email(data["profile_history"])
        if row["dob_date"] and row["registration_date"]
    ]
    expected_rows = [
        {
            "email": row["email"],
            "birth_year": row["dob_date"].year,
            "registration_year": row["registration_date"].year,
        }
        for row in users
    ]
    assert_same_rows(
        [
            select_fields(row, "email", "birth_year", "registration_year")
            for row in rows
        ],
        expected_rows,
    )
    if rows:
        assert_good_segments(rows)
    assert_same_rows(
        segments.assign_segments(
            segments.extract_year_features(history_df),
            Table(spark, tmp_path / "segment_model").read(),
        ),
        rows,
    )
    assert_same_rows(queries.segment_users(spark, data.path), rows)


@pytest.mark.parametrize(
    "years",
    [
        [(1990, 2010)] * 3,
        [(1990, 2010), (1991, 2010), (1992, 2010)],
        [(year, 2010) for year in range(1950, 2000)],
        [(1950 + step, 2000 + step) for step in range(9)],
        [(1990, 2010)] * 500 + [(1991, 2010), (1901, 2010), (1990, 1970)],
    ],
    ids=["one point", "three points", "constant year", "diagonal", "outliers"],
)
def test_segmentation_handles_degenerate_inputs(spark, years):
    schema = build_struct(birth_year=INT, registration_year=INT)
    features_df = make_df(
        spark, [dict(zip(schema.names, pair)) for pair in years], schema
    )
    assert_good_segments(
        collect_rows(
            segments.assign_segments(features_df, segments.fit_segments(features_df))
        )
    )


def test_nationality_holdout_accuracy_meets_baseline_within_tolerance(
    spark, data, tmp_path
):
    def get_most_common_nat(rows):
        counts = Counter(row["nat"] for row in rows)
        return min(counts, key=lambda nat: (-counts[nat], nat), default=None)

    def get_features(row):
        return row["id_name"], row["timezone_offset"]

    documents = {row["doc_id"]: row for row in data["profile_analytics"]}
    train_rows = [
        row
        for row in documents.values()
        if row["nat"] is not None and row["insertion_timestamp"] < SEPTEMBER_2024
    ]
    result = collect_rows(
        insights.predict_nationality(
            read_table(spark, data.path, "profile_analytics"),
            SEPTEMBER_2024,
            str(tmp_path),
        )
    )
    assert sorted(row["doc_id"] for row in result + train_rows) == sorted(documents)
    for row in result:
        assert row["actual_nat"] == documents[row["doc_id"]]["nat"]
        assert row["role"] == ("missing" if row["actual_nat"] is None else "test")
        assert 0 < row["confidence"] < 1
    assert {row["predicted_nat"] for row in result} <= {
        row["nat"] for row in train_rows
    }

    test_rows = [row for row in result if row["role"] == "test"]
    if test_rows:
        train_by_features = grouped(train_rows, get_features)
        baseline_accuracy = fmean(
            get_most_common_nat(
                train_by_features.get(
                    get_features(documents[row["doc_id"]]), train_rows
                )
            )
            == row["actual_nat"]
            for row in test_rows
        )
        model_accuracy = fmean(
            row["predicted_nat"] == row["actual_nat"] for row in test_rows
        )
        reported_accuracy = {
            row["method"]: row["accuracy"]
            for row in collect_rows(Table(spark, tmp_path / "accuracy").read())
        }
        assert reported_accuracy == pytest.approx(
            {"model": model_accuracy, "baseline": baseline_accuracy}
        )
        assert model_accuracy >= baseline_accuracy - 0.05


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_data, tmp_path):
    analytics_df = read_table(spark, awkward_data.path, "profile_analytics")
    relabelled_df = analytics_df.withColumn(
        "nat",
        when(col("insertion_timestamp") < SEPTEMBER_2024, col("nat")).otherwise("ZZ"),
    )
    prediction_cols = ["doc_id", "predicted_nat", "confidence"]
    expected_rows = collect_rows(
        queries.predict_missing_nationality(spark, awkward_data.path).select(
            prediction_cols
        )
    )
    assert_same_rows(
        insights.predict_nationality(
            relabelled_df, SEPTEMBER_2024, str(tmp_path)
        ).select(prediction_cols),
        expected_rows,
    )
    rescored_df = nationality.predict(
        analytics_df, Table(spark, tmp_path / "nationality_rules").read()
    )
    assert_same_rows(
        rescored_df.where(
            col("doc_id").isin([row["doc_id"] for row in expected_rows])
        ).select(prediction_cols),
        expected_rows,
    )


def test_predictions_are_null_without_training_data(spark, awkward_data, tmp_path):
    analytics_df = read_table(spark, awkward_data.path, "profile_analytics")
    predictions_df = insights.predict_nationality(
        analytics_df, START - timedelta(days=9999), str(tmp_path)
    )
    assert [
        tuple(row)
        for row in predictions_df.groupBy("predicted_nat", "confidence")
        .count()
        .collect()
    ] == [(None, None, analytics_df.count())]


def test_flags_only_injected_anomalies_and_reports_reasons(spark, tmp_path):
    rng = random.Random(1)

    # Both the profiles and the anomalies injected into them are synthetic.
    def make_archive_row(ingest_id, **overrides):
        birth_year = rng.randrange(1960, 1994)
        fields = {
            "email": f"p{ingest_id}@example.com",
            "cell": f"555-12{ingest_id:04}",
            "id": {"name": "NID", "value": str(ingest_id)},
        }
        fields |= {
            "gender": rng.choice(["female", "male"]),
            "dob": {
                "date": f"{birth_year}-03-07T04:05:06.789Z",
                "age": 2024 - birth_year,
            },
        }
        return {
            "ingest_id": ingest_id,
            "arrival_ts": START,
            **profile(**fields | overrides),
        }

    anomalies = {
        "email_form": {"email": "a@b@c"},
        "gender": {"gender": "xx"},
        "name_form": {"name": {"title": None, "first": "test123", "last": "test"}},
        "age": {"dob": {"date": "1901-01-01T00:00:00.000Z", "age": 123}},
        "stated_age_error": {"dob": {"date": "1980-01-01T00:00:00.000Z", "age": 18}},
        "registered_after_birth": {
            "registered": {"date": "1950-01-01T00:00:00.000Z", "age": 74}
        },
        "longest_value": {
            "picture": {"large": "x" * 5000, "medium": "", "thumbnail": ""}
        },
        "cell_form": {"cell": "000-000-0000"},
        "id_scheme": {"id": {"name": "OTHER", "value": "x"}},
        "missing_fields": {"login": None},
    }
    normal_rows = [make_archive_row(ingest_id) for ingest_id in range(1000)]
    anomalous_rows = [
        make_archive_row(1000 + index, **overrides)
        for index, overrides in enumerate(anomalies.values())
    ]
    same_email_rows = [
        make_archive_row(2000 + index, email="flood@example.com", nat="QQ")
        for index in range(500)
    ]
    multi_anomaly_row = make_archive_row(
        3000, **anomalies["gender"], **anomalies["age"], **anomalies["missing_fields"]
    )
    review_queue = collect_rows(
        insights.review_archive(
            make_df(
                spark,
                normal_rows
                + anomalous_rows
                + same_email_rows
                + [multi_anomaly_row] * 2,
                ARCHIVE,
            ),
            str(tmp_path),
        )
    )

    rows_by_id = {row["ingest_id"]: row for row in review_queue}
    flagged_ids = sorted(row["ingest_id"] for row in review_queue if row["flagged"])
    assert flagged_ids == [
        row["ingest_id"]
        for row in [*anomalous_rows, *same_email_rows, multi_anomaly_row]
    ]
    assert all(
        reason in rows_by_id[row["ingest_id"]]["reasons"].split(", ")
        for reason, row in zip(anomalies, anomalous_rows)
    )
    assert rows_by_id[3000]["position"] == 1
    ranked_rows = [row for row in review_queue if row["position"]]
    assert len(ranked_rows) == len(normal_rows) + len(anomalous_rows) + 2
    assert all(
        row["position"]
        == 1 + sum(other["score"] > row["score"] for other in ranked_rows)
        for row in ranked_rows
    )


def test_every_record_is_scored_once_and_every_account_ranked_once(spark, data):
    review_queue = collect_rows(queries.flag_anomalous_profiles(spark, data.path))
    account_by_ingest_id = {
        row["ingest_id"]: model.normalize_text(row["email"]) or row["ingest_id"]
        for row in data["raw_profiles"]
    }
    assert sorted(row["ingest_id"] for row in review_queue) == sorted(
        account_by_ingest_id
    )
    ranked_accounts = [
        account_by_ingest_id[row["ingest_id"]]
        for row in review_queue
        if row["position"]
    ]
    assert (
        len(ranked_accounts)
        == len(set(ranked_accounts))
        == len(set(account_by_ingest_id.values()))
    )
    assert not review_queue or max(row["score"] for row in review_queue) > 0
