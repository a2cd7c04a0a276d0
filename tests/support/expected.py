"""Brute-force reference implementations that compute each query's expected output from a data folder."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from statistics import fmean

from pyspark.sql.types import IntegerType, StructType

from profilemill.queries.sample import KEY, NEXT_KEY, PURPOSES, START_OF_2024
from profilemill.schemas import (
    ANALYTICS,
    ANALYTICS_ENCRYPTED_COLUMNS,
    HISTORY,
    HISTORY_ENCRYPTED_COLUMNS,
    PROFILE,
    leaf_paths,
)
from tests.support import aes, model
from tests.support.data import (
    DataFolder,
    Rows,
    grouped,
    deduplicate_by_key,
    select_fields,
    drop_fields,
)


def _group_sorted_responses(data: DataFolder, key: str) -> dict[int, Rows]:
    responses = deduplicate_by_key(data["api_responses"], "response_id")
    return grouped(
        sorted(responses, key=lambda row: (row["requested_at"], row["response_id"])),
        key,
    )


def _session_outcomes(responses: Rows) -> list[str]:
    outcomes = []
    for response in responses:
        if outcomes.count("failures") == 7:
            outcomes.append("ignored")
        elif model.first_result(response) is not None:
            outcomes.append("sent")
        else:
            outcomes.append(
                "failures" if response["status"] in (None, 200) else "skipped"
            )
    return outcomes


def _email_text(result: object) -> str | None:
    email = result.get("email") if isinstance(result, dict) else None
    return email if type(email) is str else None


def _rank_by_count(counts: Counter) -> list[tuple[int, object, int]]:
    sorted_counts = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    return [
        (position, item, count)
        for position, (item, count) in enumerate(sorted_counts, start=1)
    ]


def sent_responses(data: DataFolder) -> Rows:
    sessions = _group_sorted_responses(data, "session_id").values()
    return [
        row
        for rows in sessions
        for row, outcome in zip(rows, _session_outcomes(rows))
        if outcome == "sent"
    ]


def publish_profiles(data: DataFolder) -> Rows:
    """Return the published messages with parsed values, since their JSON formatting is unspecified."""
    return [
        select_fields(row, "response_id", "session_id")
        | {
            "email": _email_text(model.first_result(row)),
            "value": model.first_result(row),
        }
        for row in sent_responses(data)
    ]


def api_session_totals(data: DataFolder) -> Rows:
    totals = []
    for session_id, responses in _group_sorted_responses(data, "session_id").items():
        outcomes = _session_outcomes(responses)
        failure_times = [
            row["requested_at"]
            for row, outcome in zip(responses, outcomes)
            if outcome == "failures"
        ]
        counts = {
            name: outcomes.count(name)
            for name in ("sent", "skipped", "failures", "ignored")
        }
        stopped_at = failure_times[6] if len(failure_times) == 7 else None
        totals.append(
            {
                "session_id": session_id,
                **counts,
                "stopped_at": stopped_at,
                "wait_seconds": 10 * len(failure_times),
            }
        )
    return totals


def fetch_with_retry(data: DataFolder) -> Rows:
    outcomes = []
    for responses in _group_sorted_responses(data, "request_id").values():
        for attempts, last_response in enumerate(responses[:7], start=1):
            if (result := model.first_result(last_response)) is not None:
                break
        outcome = (
            "ok" if result is not None else "gave_up" if attempts == 7 else "no_answer"
        )
        outcomes.append(
            select_fields(last_response, "request_id", "response_id", "status")
            | {
                "attempts": attempts,
                "outcome": outcome,
                "wait_seconds": 10 * (attempts - 1),
                "email": _email_text(result),
            }
        )
    return outcomes


def api_to_dashboard(data: DataFolder) -> Rows:
    profiles = (
        (row, model.coerce_to_type(model.first_result(row)))
        for row in sent_responses(data)
    )
    ages_by_nat = grouped(
        (
            {
                "nat": profile["nat"],
                "age": model.to_utc_date(row["requested_at"]).year - dob.year,
            }
            for row, profile in profiles
            if profile
            and None
            not in select_fields(profile, "email", "phone", "cell", "nat").values()
            if (
                dob := model.parse_timestamp(
                    model.get_nested_value(profile, "dob.date")
                )
            )
        ),
        "nat",
    )
    return [
        {
            "nat": nat,
            "user_count": count,
            "total_age": sum(row["age"] for row in ages_by_nat[nat]),
            "position": position,
        }
        for position, nat, count in _rank_by_count(
            Counter({nat: len(rows) for nat, rows in ages_by_nat.items()})
        )
    ]


def parse_profile_messages(data: DataFolder) -> Rows:
    return [
        {"ingest_id": row["ingest_id"]}
        | {
            path.replace(".", "_"): model.get_nested_value(profile, path)
            for path in leaf_paths(PROFILE)
        }
        for row in data["profile_messages"]
        if (profile := model.coerce_to_type(model.parse_strict_json(row["value"])))
    ]


def route_rejects(data: DataFolder) -> Rows:
    return [
        select_fields(row, "ingest_id", "topic_partition", "topic_offset")
        | {
            "stage": "analytics" if reason == "missing_dob" else "history",
            "reason": reason,
        }
        for row in data["profile_messages"]
        if (reason := model.get_reject_reason(row["value"]))
    ]


def ingest_history_stream(data: DataFolder) -> Rows:
    return model.build_history(data["profile_messages"])


def ingest_analytics_stream(data: DataFolder) -> Rows:
    return model.build_documents(data["profile_messages"])


def message_accounts(data: DataFolder) -> Rows:
    history_ids = {row["ingest_id"] for row in ingest_history_stream(data)}
    rejected_ids = {row["ingest_id"] for row in route_rejects(data)}
    return [
        {
            "ingest_id": ingest_id,
            "history_rows": int(ingest_id in history_ids),
            "analytics_rows": int(ingest_id not in rejected_ids),
            "reject_rows": int(ingest_id in rejected_ids),
        }
        for ingest_id in (row["ingest_id"] for row in data["profile_messages"])
    ]


def backfilled_history(data: DataFolder) -> Rows:
    records = [
        row
        for row in deduplicate_by_key(data["raw_profiles"], "ingest_id")
        if None not in (row["email"], row["phone"], row["cell"])
    ]
    return model.deduplicate_versions(model.all_versions(records))


def history_upsert(data: DataFolder) -> Rows:
    merged = {
        model.history_key(row): row | {"change": "kept"}
        for row in data["profile_history"]
    }
    for row in ingest_history_stream(data):
        merged[model.history_key(row)] = row | {
            "change": "replaced" if model.history_key(row) in merged else "inserted"
        }
    return list(merged.values())


def current_profiles_merge(data: DataFolder) -> Rows:
    merged = {
        row["email"]: row | {"action": "untouched"}
        for row in model.latest_per_email(data["profile_history"])
    }
    for row in model.latest_per_email(ingest_history_stream(data)):
        existing = merged.get(row["email"])
        if existing and row["insertion_timestamp"] < existing["insertion_timestamp"]:
            existing["action"] = "stale"
        else:
            merged[row["email"]] = row | {
                "action": "updated" if existing else "inserted"
            }
    return list(merged.values())


def stream_current_profiles(data: DataFolder) -> Rows:
    return [
        model.latest_per_email(
            model.deduplicate_versions(model.all_versions(profiles))
        )[0]
        | {
            "first_seen": min(row["arrival_ts"] for row in profiles),
            "message_count": len(profiles),
        }
        for profiles in grouped(
            model.accepted_profiles(data["profile_messages"]), "email"
        ).values()
    ]


def stream_erasure_suppression(data: DataFolder) -> Rows:
    decisions = []
    for row in model.accepted_profiles(data["profile_messages"]):
        tickets = sorted(
            (ticket["received_at"], ticket["ticket_id"])
            for ticket in data["subject_requests"]
            if ticket["kind"] == "erase" and ticket["received_at"] <= row["arrival_ts"]
            if model.normalize_text(ticket["email"])
            and model.normalize_text(ticket["email"])
            == model.normalize_text(row["email"])
        )
        decisions.append(
            {
                "ingest_id": row["ingest_id"],
                "blocked": bool(tickets),
                "ticket_id": tickets[0][1] if tickets else None,
            }
        )
    return decisions


def schema_drift_report(data: DataFolder) -> Rows:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        model.RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }

    def find_issues(
        json_obj: object, schema: StructType, prefix: str
    ) -> set[tuple[str, str, str]]:
        issues = set()
        for key, value in json_obj.items() if isinstance(json_obj, dict) else ():
            if key not in schema.names:
                issues.add((prefix + key, "unknown_key", json_types[type(value)]))
                continue
            data_type = schema[key].dataType
            if json_types[type(value)] not in (
                "null",
                {StructType: "object", IntegerType: "number"}.get(
                    type(data_type), "string"
                ),
            ):
                issues.add((prefix + key, "wrong_type", json_types[type(value)]))
            if isinstance(data_type, StructType):
                issues |= find_issues(value, data_type, f"{prefix}{key}.")
        return issues

    occurrences = [
        {"issue": issue, "at": row["arrival_ts"]}
        for row in data["profile_messages"]
        for issue in find_issues(model.parse_strict_json(row["value"]), PROFILE, "")
    ]
    return [
        dict(zip(("path", "issue", "json_type"), issue))
        | {
            "message_count": len(rows),
            "first_seen": min(row["at"] for row in rows),
            "last_seen": max(row["at"] for row in rows),
        }
        for issue, rows in grouped(occurrences, "issue").items()
    ]


def top_email_domains(data: DataFolder) -> Rows:
    latest_profiles = [
        row
        for row in model.latest_per_email(data["profile_history"])
        if row["nat"] is not None
    ]
    return [
        {"nat": nat, "position": position, "email_domain": domain, "people": count}
        for nat, profiles in grouped(latest_profiles, "nat").items()
        for position, domain, count in _rank_by_count(
            Counter(
                filter(None, (model.domain(model.subject_of(row)) for row in profiles))
            )
        )[:3]
    ]


def _first_per_message(history: Rows) -> dict[int, dict]:
    latest_first = sorted(
        history,
        key=lambda row: (row["insertion_timestamp"], row["email"]),
        reverse=True,
    )
    return {
        row["ingest_id"]: row for row in latest_first if row["ingest_id"] is not None
    }


def store_content_audit(data: DataFolder) -> Rows:
    fields = [
        "gender",
        "timezone_offset",
        "timezone_description",
        "dob_date",
        "registration_date",
        "id_name",
        "id_value",
    ]
    fields += ["picture_thumbnail", "nat", *ANALYTICS_ENCRYPTED_COLUMNS]
    expected_docs = {
        ingest_id: model.build_document(row)
        for ingest_id, row in _first_per_message(data["profile_history"]).items()
    }
    findings = []
    for document in data["profile_analytics"]:
        for field in fields if document["ingest_id"] in expected_docs else ():
            actual = document[field]
            expected = expected_docs[document["ingest_id"]][field]
            if actual != expected:
                problem = (
                    "missing_in_analytics"
                    if actual is None
                    else "missing_in_history" if expected is None else "different"
                )
                findings.append(
                    select_fields(document, "doc_id", "ingest_id")
                    | {"field": field, "problem": problem}
                )
    return findings


def repair_analytics(data: DataFolder) -> Rows:
    existing_ids = {document["ingest_id"] for document in data["profile_analytics"]}
    source_rows = _first_per_message(
        [row for row in data["profile_history"] if row["dob_date"]]
    )
    return [
        model.build_document(row)
        for ingest_id, row in source_rows.items()
        if ingest_id not in existing_ids
    ]


def decrypt_history(data: DataFolder) -> Rows:
    rows = []
    for row in data["profile_history"]:
        decrypted = {
            name: aes.decrypt(row[name], KEY) for name in HISTORY_ENCRYPTED_COLUMNS
        }
        rows.append(
            select_fields(row, "email", "insertion_timestamp")
            | dict(
                zip(
                    (
                        "clear_email",
                        "clear_name",
                        "clear_address",
                        "clear_phone",
                        "clear_cell",
                    ),
                    decrypted.values(),
                )
            )
            | {
                "unreadable_count": sum(
                    row[name] is not None and text is None
                    for name, text in decrypted.items()
                )
            }
        )
    return rows


_STORES = (
    ("history", "profile_history", HISTORY_ENCRYPTED_COLUMNS, 1),
    ("analytics", "profile_analytics", ANALYTICS_ENCRYPTED_COLUMNS, 2),
)


def rotate_encryption_key(data: DataFolder) -> Rows:
    rows = []
    for store, table, columns, layers in _STORES:
        for row in data[table]:
            decrypted = {
                name: aes.decrypt(row[name], KEY, layers)
                for name in columns
                if row[name] is not None
            }
            is_decryptable = None not in decrypted.values()
            reencrypted = (
                {
                    name: aes.encrypt(text, NEXT_KEY, layers)
                    for name, text in decrypted.items()
                }
                if is_decryptable
                else {}
            )
            rows.append(
                select_fields(
                    row | reencrypted,
                    "doc_id",
                    "insertion_timestamp",
                    *HISTORY_ENCRYPTED_COLUMNS,
                )
                | {
                    "store": store,
                    "old_email": row.get("email"),
                    "status": "rotated" if is_decryptable else "quarantined",
                }
            )
    return rows


def encryption_audit(data: DataFolder) -> Rows:
    def classify_ciphertext(value: bytes | None, layers: int) -> str:
        if value is None:
            return "null"
        if not value or len(value) % 16:
            return "malformed"
        if aes.decrypt(value, KEY, layers) is not None:
            return "ok"
        return (
            "one_layer"
            if layers == 2 and aes.decrypt(value, KEY) is not None
            else "unreadable"
        )

    rows = []
    for store, table, columns, layers in _STORES:
        for field in columns:
            counts = Counter(row[field] for row in data[table])
            for state, values in grouped(
                counts.elements(), lambda value: classify_ciphertext(value, layers)
            ).items():
                shared_count = sum(
                    value is not None and counts[value] > 1 for value in values
                )
                rows.append(
                    {
                        "store": store,
                        "field": field,
                        "state": state,
                        "value_count": len(values),
                        "shared_count": shared_count,
                    }
                )
    return rows


def subject_access_export(data: DataFolder) -> Rows:
    versions = grouped(data["profile_history"], model.subject_of)
    return [
        {
            "subject_email": email,
            "ticket_id": ticket_id,
            "stored_email": aes.decrypt(row.get("email"), KEY),
        }
        | {
            name: aes.decrypt(row.get(name), KEY)
            for name in HISTORY_ENCRYPTED_COLUMNS[1:]
        }
        | select_fields(row, "insertion_timestamp", "dob_date", "id_value", "nat")
        for email, ticket_id in model.first_ticket_by_subject(
            data["subject_requests"], "access"
        ).items()
        for row in versions.get(email, [{}])
    ]


def subject_erasure(data: DataFolder) -> Rows:
    versions = grouped(data["profile_history"], model.subject_of)
    receipts = []
    for email, ticket_id in model.first_ticket_by_subject(
        data["subject_requests"], "erase"
    ).items():
        ingest_ids = {row["ingest_id"] for row in versions.get(email, [])} - {None}
        receipts.append(
            {
                "ticket_id": ticket_id,
                "history_rows": len(versions.get(email, [])),
                "analytics_docs": sum(
                    document["ingest_id"] in ingest_ids
                    for document in data["profile_analytics"]
                ),
                "raw_records": len(
                    {
                        row["ingest_id"]
                        for row in data["raw_profiles"]
                        if model.normalize_text(row["email"]) == email
                    }
                ),
            }
        )
    return receipts


def _users(data: DataFolder) -> Rows:
    return [
        row
        for row in model.accepted_profiles(data["profile_messages"])
        if row["age"] is not None
    ]


def _user_measures(users: Rows) -> dict:
    return {
        "user_count": len(users),
        "avg_age": fmean(user["age"] for user in users) if users else None,
    }


def _domain_counts(rows: Rows) -> Counter:
    return Counter(filter(None, (model.domain(row["email"]) for row in rows)))


def store_aggregate_reports(data: DataFolder) -> Rows:
    users = _users(data)
    top_domains = _rank_by_count(
        _domain_counts(model.accepted_profiles(data["profile_messages"]))
    )[:10]
    return [
        *(
            {"report": "nationality", "item": nat, **_user_measures(nat_users)}
            for nat, nat_users in grouped(users, "nat").items()
            if nat is not None
        ),
        {"report": "average_age", "item": "all", **_user_measures(users)},
        *(
            {
                "report": "email_domain",
                "item": domain,
                "user_count": count,
                "avg_age": None,
            }
            for _, domain, count in top_domains
        ),
    ]


def stream_console_report(data: DataFolder) -> Rows:
    return [
        {
            "nat": nat,
            "gender": gender,
            **_user_measures(users),
            "last_arrival": max(row["arrival_ts"] for row in users),
        }
        for (nat, gender), users in grouped(
            _users(data), lambda row: (row["nat"], row["gender"])
        ).items()
    ]


def stream_ingest_counts(data: DataFolder) -> Rows:
    rows, running_total = [], 0
    for day, messages in sorted(
        grouped(
            data["profile_messages"], lambda row: model.to_utc_date(row["arrival_ts"])
        ).items()
    ):
        reason_counts = Counter(
            model.get_reject_reason(row["value"]) for row in messages
        )
        inserted = reason_counts.pop(None, 0)
        history_only = reason_counts.pop("missing_dob", 0)
        running_total += inserted
        counts = {
            "inserted": inserted,
            "history_only": history_only,
            "rejected": reason_counts.total(),
            "inserted_total": running_total,
        }
        rows.append({"day": day, "received": len(messages), **counts})
    return rows


def stream_trending_domains(data: DataFolder) -> Rows:
    windowed_rows = []
    for row in model.accepted_profiles(data["profile_messages"]):
        arrival_ts = row["arrival_ts"]
        latest_start = arrival_ts.replace(
            hour=arrival_ts.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        windowed_rows += [
            row | {"window_start": latest_start - timedelta(hours=hours)}
            for hours in (0, 6, 12, 18)
        ]
    return [
        {
            "window_start": start,
            "position": position,
            "email_domain": domain,
            "message_count": count,
        }
        for start, rows in grouped(windowed_rows, "window_start").items()
        for position, domain, count in _rank_by_count(_domain_counts(rows))[:5]
    ]


def stream_email_bursts(data: DataFolder) -> Rows:
    bursts = []
    for email, profiles in grouped(
        model.accepted_profiles(data["profile_messages"]), "email"
    ).items():
        timestamps = sorted(row["arrival_ts"] for row in profiles)
        sessions = [timestamps[:1]]
        for previous_ts, current_ts in pairwise(timestamps):
            if current_ts - previous_ts > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(current_ts)
        bursts += [
            {
                "email": aes.encrypt(email, KEY),
                "burst_start": session[0],
                "burst_end": session[-1],
                "message_count": len(session),
            }
            for session in sessions
            if len(session) >= 3
        ]
    return bursts


def stream_new_vs_returning(data: DataFolder) -> Rows:
    rows = []
    seen_emails = {row["email"] for row in data["profile_history"]}
    for day, profiles in sorted(
        grouped(
            model.accepted_profiles(data["profile_messages"]),
            lambda row: model.to_utc_date(row["arrival_ts"]),
        ).items()
    ):
        active_emails = {aes.encrypt(row["email"], KEY) for row in profiles}
        counts = {
            "active_emails": len(active_emails),
            "new_emails": len(active_emails - seen_emails),
            "returning_emails": len(active_emails & seen_emails),
        }
        rows.append({"day": day, "message_count": len(profiles), **counts})
        seen_emails |= active_emails
    return rows


def _build_adjacency(history: Rows) -> dict[bytes, set[bytes]]:
    encrypted_empty = aes.encrypt("", KEY)
    rows = [row for row in history if row["email"] != encrypted_empty]
    by_cell = grouped(
        (row for row in rows if row["cell"] not in (None, encrypted_empty)), "cell"
    )
    by_id = grouped(
        (row for row in rows if row["id_name"] and row["id_value"]),
        lambda row: (row["id_name"], row["id_value"]),
    )
    adjacency = {row["email"]: set() for row in rows}
    for linked_rows in [*by_cell.values(), *by_id.values()]:
        emails = {row["email"] for row in linked_rows}
        for email in emails if len(emails) <= 20 else ():
            adjacency[email] |= emails
    return adjacency


def distances(adjacency: dict, start: object) -> dict:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def identity_clusters(data: DataFolder) -> Rows:
    adjacency = _build_adjacency(data["profile_history"])
    clusters = {email: distances(adjacency, email) for email in adjacency}
    return [
        {"email": email, "cluster_email": min(cluster), "cluster_size": len(cluster)}
        for email, cluster in clusters.items()
    ]


def golden_profiles(data: DataFolder) -> Rows:
    cluster_by_email = {
        row["email"]: row["cluster_email"] for row in identity_clusters(data)
    }
    sorted_by_email = sorted(
        (row for row in data["profile_history"] if row["email"] in cluster_by_email),
        key=lambda row: row["email"],
    )
    latest_first = sorted(
        sorted_by_email, key=lambda row: row["insertion_timestamp"], reverse=True
    )
    fields = (
        "gender",
        "complete_name",
        "complete_address",
        "phone",
        "cell",
        "dob_date",
        "nat",
    )
    return [
        {"cluster_email": cluster, "current_email": rows[0]["email"]}
        | {
            name: next((row[name] for row in rows if row[name] is not None), None)
            for name in fields
        }
        | {
            "email_count": len({row["email"] for row in rows}),
            "version_count": len(rows),
        }
        | {
            "first_seen": rows[-1]["insertion_timestamp"],
            "last_seen": rows[0]["insertion_timestamp"],
        }
        for cluster, rows in grouped(
            latest_first, lambda row: cluster_by_email[row["email"]]
        ).items()
    ]


def erasure_linked_accounts(data: DataFolder) -> Rows:
    adjacency = _build_adjacency(data["profile_history"])
    tickets = model.first_ticket_by_subject(data["subject_requests"], "erase")
    nearest = {}
    for start in deduplicate_by_key(data["profile_history"], "email"):
        if (ticket_id := tickets.get(model.subject_of(start))) is not None:
            for email, hops in distances(adjacency, start["email"]).items():
                nearest[email] = min(
                    nearest.get(email, (hops, ticket_id)), (hops, ticket_id)
                )
    return [
        {"email": email, "hops": hops, "ticket_id": ticket_id}
        for email, (hops, ticket_id) in nearest.items()
    ]


def find_near_duplicates(archive: Rows) -> Rows:
    accounts = []
    for email, records in grouped(
        archive, lambda row: model.normalize_text(row["email"])
    ).items():
        row = max(records, key=lambda row: (row["arrival_ts"], row["ingest_id"]))
        name = model.normalize_text(model.joined(row, " ", "name.first", "name.last"))
        dob = model.parse_timestamp(model.get_nested_value(row, "dob.date"))
        if email and name and dob and row["nat"] is not None:
            accounts.append(
                {
                    "id": row["ingest_id"],
                    "name": name,
                    "block": (row["nat"], dob.date()),
                }
            )
    return [
        {"left_id": left["id"], "right_id": right["id"], "distance": distance}
        for block in grouped(
            sorted(accounts, key=lambda account: account["id"]), "block"
        ).values()
        for left, right in combinations(block, 2)
        if (distance := model.edit_distance(left["name"], right["name"])) <= 2
    ]


def near_duplicate_profiles(data: DataFolder) -> Rows:
    return find_near_duplicates(data["raw_profiles"])


def archived_profiles(data: DataFolder) -> dict[int, dict]:
    return {
        row["ingest_id"]: drop_fields(row, "ingest_id", "arrival_ts")
        for row in data["raw_profiles"]
    }


def database_upkeep(data: DataFolder) -> Rows:
    subjects = model.first_ticket_by_subject(data["subject_requests"], "erase")
    by_erasure = grouped(
        data["profile_history"], lambda row: model.subject_of(row) in subjects
    )
    erased_rows = by_erasure.get(True, [])
    remaining_rows = by_erasure.get(False, [])
    latest_keys = {
        model.history_key(row) for row in model.latest_per_email(remaining_rows)
    }
    history = [
        row
        for row in remaining_rows
        if row["insertion_timestamp"] >= START_OF_2024
        or model.history_key(row) in latest_keys
    ]

    def get_ingest_ids(rows: Rows) -> set[int]:
        return {row["ingest_id"] for row in rows} - {None}

    deleted_ids = get_ingest_ids(erased_rows) | (
        get_ingest_ids(remaining_rows) - get_ingest_ids(history)
    )
    remaining_docs = sorted(
        (
            row
            for row in data["profile_analytics"]
            if row["ingest_id"] not in deleted_ids
        ),
        key=lambda row: (row["insertion_timestamp"], row["doc_id"]),
    )
    docs_by_ingest_id = grouped(remaining_docs, "ingest_id")
    deduped_docs = [
        row
        for row in remaining_docs
        if row["ingest_id"] is None or docs_by_ingest_id[row["ingest_id"]][0] is row
    ]
    source_rows = _first_per_message([row for row in history if row["dob_date"]])
    repaired_docs = [
        model.build_document(row) | {"doc_id": None}
        for ingest_id, row in source_rows.items()
        if ingest_id not in docs_by_ingest_id
    ]

    def refresh_age(row: dict) -> dict:
        age = (
            2024 - model.to_utc_date(row["dob_date"]).year
            if row["dob_date"]
            else row["age"]
        )
        return row | {
            "age": age,
            "change": (
                "repaired"
                if row["doc_id"] is None
                else "kept" if age == row["age"] else "aged"
            ),
        }

    null_row = dict.fromkeys([*HISTORY.names, "doc_id", "age"])
    versions = [
        null_row | row | {"store": "history", "change": "kept"} for row in history
    ]
    return versions + [
        null_row | refresh_age(row) | {"store": "analytics"}
        for row in deduped_docs + repaired_docs
    ]


def outcomes_after_key_rotation(
    messages: Rows, tickets: Rows, paused_at: datetime
) -> Rows:
    """Return each message's outcome when the consumer pauses at ``paused_at`` for erasure and key rotation."""
    first_request_times: dict[str, datetime] = {}
    for ticket in tickets:
        if ticket["kind"] == "erase" and (
            email := model.normalize_text(ticket["email"])
        ):
            first_request_times[email] = min(
                ticket["received_at"],
                first_request_times.get(email, ticket["received_at"]),
            )

    def get_outcome(message: dict) -> str:
        if model.get_reject_reason(message["value"]) not in (None, "missing_dob"):
            return "rejected"
        requested_at = first_request_times.get(
            model.normalize_text(
                model.coerce_to_type(model.parse_strict_json(message["value"]))["email"]
            )
        )
        if message["arrival_ts"] < paused_at:
            return "erased" if requested_at and requested_at < paused_at else "stored"
        return (
            "blocked"
            if requested_at and requested_at <= message["arrival_ts"]
            else "stored"
        )

    stored_messages = [
        message for message in messages if get_outcome(message) == "stored"
    ]
    emails = {
        row["ingest_id"]: aes.encrypt(aes.decrypt(row["email"], KEY), NEXT_KEY)
        for row in model.build_history(stored_messages)
    }
    documents = (
        message | {"document": model.build_documents([message])}
        for message in stored_messages
    )
    names = {
        row["ingest_id"]: aes.encrypt(
            aes.decrypt(row["document"][0]["complete_name"], KEY, 2), NEXT_KEY, 2
        )
        for row in documents
        if row["document"]
    }
    return [
        {
            "ingest_id": (ingest_id := message["ingest_id"]),
            "outcome": get_outcome(message),
            "history_rows": int(ingest_id in emails),
            "analytics_rows": int(ingest_id in names),
            "email": emails.get(ingest_id),
            "complete_name": names.get(ingest_id),
        }
        for message in messages
    ]


def versions_after_redrive(messages: Rows) -> Rows:
    """Build a history row for each accepted message, parsing birth dates in all supported formats."""
    profiles = model.accepted_profiles(messages)
    for profile in profiles:
        if dob := model.lenient_instant(model.get_nested_value(profile, "dob.date")):
            profile["dob"] = {
                "date": dob.isoformat(timespec="milliseconds").replace("+00:00", "Z")
            }
    return model.all_versions(profiles)


def redrive_rejects(data: DataFolder) -> Rows:
    versions = versions_after_redrive(data["profile_messages"])
    history = {row["ingest_id"]: row for row in model.deduplicate_versions(versions)}
    documents = {
        row["ingest_id"]: model.build_document(row)
        for row in versions
        if row["dob_date"]
    }
    reasons = {
        row["ingest_id"]: model.get_reject_reason(row["value"])
        for row in data["profile_messages"]
    }
    return [
        {
            "ingest_id": ingest_id,
            "outcome": (
                "stored"
                if not reason
                else "recovered" if ingest_id in documents else reason
            ),
        }
        | {
            "history_rows": int(ingest_id in history),
            "analytics_rows": int(ingest_id in documents),
        }
        | select_fields(
            history.get(ingest_id, {}),
            *(name for name in HISTORY.names if name.startswith("dob_")),
        )
        | select_fields(
            documents.get(ingest_id, {}), "age", "complete_name", "insertion_timestamp"
        )
        for ingest_id, reason in reasons.items()
    ]


def personal_data_register(data: DataFolder) -> Rows:
    parsed = (
        (row, model.coerce_to_type(model.parse_strict_json(row["value"])))
        for row in data["profile_messages"]
    )
    versions = grouped(
        (row for row in data["profile_history"] if row["ingest_id"] is not None),
        "ingest_id",
    )

    def get_subjects_by_email(row: dict) -> set:
        return {model.normalize_text(row["email"])}

    def get_subjects_by_ingest_id(row: dict) -> set:
        return set(map(model.subject_of, versions.get(row["ingest_id"], [])))

    stores = {
        "topic": (
            PROFILE,
            [row | profile for row, profile in parsed if profile],
            get_subjects_by_email,
        ),
        "archive": (
            PROFILE,
            deduplicate_by_key(data["raw_profiles"], "ingest_id"),
            get_subjects_by_email,
        ),
        "history": (
            HISTORY,
            data["profile_history"],
            lambda row: {model.subject_of(row)},
        ),
        "analytics": (ANALYTICS, data["profile_analytics"], get_subjects_by_ingest_id),
    }
    protections = {("history", name): "encrypted" for name in HISTORY_ENCRYPTED_COLUMNS}
    protections |= {
        ("analytics", name): "encrypted_twice" for name in ANALYTICS_ENCRYPTED_COLUMNS
    }
    entries = []
    for store, (schema, rows, get_subjects) in stores.items():
        rows_with_subjects = [(row, get_subjects(row) - {None}) for row in rows]
        for field in set(leaf_paths(schema)) - {
            "doc_id",
            "ingest_id",
            "insertion_timestamp",
        }:
            non_null_rows = [
                (row, subjects)
                for row, subjects in rows_with_subjects
                if model.get_nested_value(row, field) is not None
            ]
            timestamps = (
                row.get("arrival_ts") or row["insertion_timestamp"]
                for row, _ in non_null_rows
            )
            entries.append(
                {
                    "place": store,
                    "field": field,
                    "protection": protections.get((store, field), "clear"),
                }
                | {
                    "processing_purpose": PURPOSES[store],
                    "record_count": len(non_null_rows),
                }
                | {
                    "held_since": min(timestamps, default=None),
                    "people": len(
                        set().union(*(subjects for _, subjects in non_null_rows))
                    ),
                }
                | {"untraceable": sum(not subjects for _, subjects in non_null_rows)}
            )
    return entries


def nearest_versions(history: Rows, documents: Rows) -> dict[int, tuple | None]:
    """Map each doc_id to the key of the closest history row within a day, matching on birth date, name and address."""

    def get_join_key(document: dict) -> tuple:
        return tuple(
            select_fields(document, "dob_date", *ANALYTICS_ENCRYPTED_COLUMNS).values()
        )

    versions = grouped(history, lambda row: get_join_key(model.build_document(row)))
    links = {}
    for document in documents:
        candidates = sorted(
            (abs(ts - document["insertion_timestamp"]), ts, email)
            for email, ts in map(
                model.history_key, versions.get(get_join_key(document), [])
            )
        )
        links[document["doc_id"]] = next(
            ((email, ts) for gap, ts, email in candidates if gap <= timedelta(days=1)),
            None,
        )
    return links
