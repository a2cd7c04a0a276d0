"""Pure-Python reference implementation of the per-message and per-row rules."""

import json
import re
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql.types import DataType, IntegerType, StructType

from profilemill.queries.sample import KEY
from profilemill.schemas import ANALYTICS, PROFILE
from tests.support import aes
from tests.support.data import Rows, grouped, select_fields

NOT_JSON = object()


class RawJsonNumber(str):
    """The original text of a JSON number with a fraction or exponent."""


def json_text(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(name)}:{json_text(item)}" for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_strict_json(text: str | bytes | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
            parse_float=RawJsonNumber,
        )
    except (TypeError, ValueError):
        return NOT_JSON


def coerce_to_type(value: object, data_type: DataType = PROFILE) -> object:
    if isinstance(data_type, StructType):
        return (
            {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, IntegerType):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return value if value is None or type(value) is str else json_text(value)


def get_nested_value(profile: dict | None, path: str) -> object:
    for name in path.split("."):
        profile = None if profile is None else profile[name]
    return profile


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def lenient_instant(text: str | None) -> datetime | None:
    """Like ``parse_timestamp``, but also accept date-only values and zero to nine fractional-second digits."""
    date_pattern = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"
    time_pattern = r"(?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)"
    patterns = (
        date_pattern,
        rf"{date_pattern}T{time_pattern}(\.(?P<fraction>\d{{1,9}}))?Z",
        r"(?P<day>\d\d)/(?P<month>\d\d)/(?P<year>\d{4})",
    )
    for match in filter(
        None, (re.fullmatch(pattern, text or "", re.ASCII) for pattern in patterns)
    ):
        parts = match.groupdict()
        parts["microsecond"] = (parts.pop("fraction", None) or "")[:3].ljust(6, "0")
        with suppress(ValueError):
            return datetime(
                **{name: int(digits) for name, digits in parts.items()}, tzinfo=UTC
            )
    return None


def to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()


def normalize_text(text: str | None) -> str | None:
    return (text or "").strip(" ").lower() or None


def domain(email: str | None) -> str | None:
    _, at_sign, email_domain = (normalize_text(email) or "").rpartition("@")
    return email_domain if at_sign and email_domain else None


def joined(profile: dict, separator: str, *paths: str) -> str:
    return separator.join(
        str(value)
        for path in paths
        if (value := get_nested_value(profile, path)) is not None
    )


def get_reject_reason(value: bytes | None) -> str | None:
    if value is None or value.decode(errors="replace").encode() != value:
        return "bad_payload"
    profile = coerce_to_type(parse_strict_json(value))
    if profile is None:
        return "bad_json"
    if None in (profile["email"], profile["phone"], profile["cell"]):
        return "missing_contact"
    return (
        None
        if parse_timestamp(get_nested_value(profile, "dob.date"))
        else "missing_dob"
    )


def accepted_profiles(messages: Rows) -> Rows:
    """Return the messages accepted into history, with their parsed profile fields and age (None if unknown)."""
    rows = []
    for message in messages:
        if get_reject_reason(message["value"]) in (None, "missing_dob"):
            profile = coerce_to_type(parse_strict_json(message["value"]))
            dob = parse_timestamp(get_nested_value(profile, "dob.date"))
            rows.append(
                message
                | profile
                | {"age": dob and to_utc_date(message["arrival_ts"]).year - dob.year}
            )
    return rows


def history_row(ingest_id: int | None, arrival_ts: datetime, profile: dict) -> dict:
    dob = parse_timestamp(get_nested_value(profile, "dob.date"))
    dob_parts = {
        "year": "year",
        "month": "month",
        "day": "day",
        "hours": "hour",
        "minutes": "minute",
    }
    address_paths = (
        f"location.{part}"
        for part in (
            "street.number",
            "street.name",
            "city",
            "state",
            "country",
            "postcode",
        )
    )
    return {
        "insertion_timestamp": arrival_ts.replace(
            microsecond=arrival_ts.microsecond // 1000 * 1000
        ),
        "ingest_id": ingest_id,
        "complete_name": aes.encrypt(
            joined(profile, " ", "name.first", "name.last"), KEY
        ),
        "complete_address": aes.encrypt(joined(profile, ", ", *address_paths), KEY),
        **{
            name: aes.encrypt(profile[name], KEY) for name in ("email", "phone", "cell")
        },
        **{
            f"timezone_{part}": get_nested_value(profile, f"location.timezone.{part}")
            for part in ("offset", "description")
        },
        "dob_date": dob,
        **{
            f"dob_{name}": dob and str(getattr(dob, part))
            for name, part in dob_parts.items()
        },
        "registration_date": parse_timestamp(
            get_nested_value(profile, "registered.date")
        ),
        **{
            path.replace(".", "_"): get_nested_value(profile, path)
            for path in ("gender", "id.name", "id.value", "picture.thumbnail", "nat")
        },
    }


def history_key(row: dict) -> tuple:
    return row["email"], row["insertion_timestamp"]


def all_versions(profiles: Rows) -> Rows:
    return [
        history_row(profile["ingest_id"], profile["arrival_ts"], profile)
        for profile in profiles
    ]


def deduplicate_versions(versions: Rows) -> Rows:
    return [
        max(rows, key=lambda row: row["ingest_id"])
        for rows in grouped(versions, history_key).values()
    ]


def build_history(messages: Rows) -> Rows:
    return deduplicate_versions(all_versions(accepted_profiles(messages)))


def build_document(row: dict) -> dict:
    """Build the analytics document for a history row, excluding doc_id."""
    age = (
        row["dob_date"]
        and to_utc_date(row["insertion_timestamp"]).year
        - to_utc_date(row["dob_date"]).year
    )
    double_encrypted = {
        name: aes.encrypt(row[name], KEY)
        for name in ("complete_name", "complete_address")
    }
    return select_fields(row, *ANALYTICS.names[1:]) | double_encrypted | {"age": age}


def build_documents(messages: Rows) -> Rows:
    return [
        build_document(row)
        for row in all_versions(accepted_profiles(messages))
        if row["dob_date"]
    ]


def latest_per_email(history: Rows) -> Rows:
    return [
        max(rows, key=lambda row: row["insertion_timestamp"])
        for rows in grouped(history, "email").values()
    ]


def first_result(response: dict) -> object:
    """Return the first profile in a successful API response, or None."""
    body = parse_strict_json(response["body"]) if response["status"] == 200 else None
    results = body.get("results") if isinstance(body, dict) else None
    return results[0] if isinstance(results, list) and results else None


def first_ticket_by_subject(tickets: Rows, kind: str) -> dict[str, int]:
    """Return the lowest ticket_id per data subject among requests of the given ``kind``."""
    tickets_by_email = grouped(
        (ticket for ticket in tickets if ticket["kind"] == kind),
        lambda ticket: normalize_text(ticket["email"]),
    )
    return {
        email: min(ticket["ticket_id"] for ticket in group)
        for email, group in tickets_by_email.items()
        if email
    }


def subject_of(row: dict) -> str | None:
    return normalize_text(aes.decrypt(row["email"], KEY))


def edit_distance(left: str, right: str, limit: int = 2) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1``."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not left or not right or limit == 0:
        return min(max(len(left), len(right)), limit + 1)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)
