"""Small edge-case tables with nulls, duplicates, ties, boundary timestamps and corrupt values.

All people, credentials and corrupt values are synthetic. Values are sampled from small pools with a
fixed seed, so collisions are frequent.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from profilemill.queries.sample import MOST_FREQUENT_EMAIL, KEY, NEXT_KEY
from tests.support import aes, model
from tests.support.data import Rows

START = datetime(2024, 12, 30, 22, tzinfo=UTC)

EMAILS = [
    *[MOST_FREQUENT_EMAIL] * 6,
    MOST_FREQUENT_EMAIL.upper(),
    f"  {MOST_FREQUENT_EMAIL} ",
    "zoë@bÜro.example",
    "ZOË@BÜRO.EXAMPLE",
    "no-at-sign",
    "two@at@signs.example",
    "nothing.after@ ",
    "@nothing.before.example",
    "\ttab@kept.example",
    "",
    "  ",
    *(f"user{i}@domain{i % 13}.example" for i in range(40)),
]
DATES = [
    *(
        f"{year}-0{1 + year % 3}-1{year % 2}T04:05:06.789Z"
        for year in range(1984, 1996)
    ),
    "2000-02-29T23:59:59.9Z",
    "1969-12-31T23:59:59.99Z",
    "1901-01-01T00:00:00.000Z",
    "2048-06-15T00:00:00.000Z",
    "1500-03-01T12:00:00.000Z",
]
INVALID_DATES = [
    None,
    "",
    "1990-02-30T04:05:06.789Z",
    "1990-03-07T24:00:00.000Z",
    "1990-03-07T04:05:06Z",
    "1990-03-07T04:05:06.789123Z",
    "1990-03-07T04:05:06.789+00:00",
    "1990-03-07T04:05:06.789Z\n",
    " 1990-03-07T04:05:06.789Z",
]
FIRST_NAMES = [
    "Ada",
    "Ada",
    "Adda",
    "ADA",
    "Zoë",
    "Zoe\u0308",
    "Милан",
    "😀😀",
    ' "Q"\\ ',
    "two\nlines",
    "",
    None,
]
LAST_NAMES = [
    "Stone",
    "Stone",
    "Stane",
    "Stones",
    "Ston",
    "tone",
    "Müller",
    "x" * 3000,
    "x" * 2998,
    "",
    None,
]
NATIONALITIES = ["XA", "XA", "XA", "XB", "XB", "XC", "xa", "XA ", "", "Ж", "😀", None]
GENDERS = ["female", "female", "male", "male", "Male", "", None]

_CONTACT_JSON = '"email":"odd@json.example","phone":"1","cell":"2"'
_DOB_JSON = '"dob":{"date":"1990-03-07T04:05:06.789Z"}'

# Unambiguous payloads: either ordinary, strictly valid JSON or input that no parser would read as a JSON object.
PLAIN_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"email":"\xc0\x80"}',
    b'{"email":"\xed\xa0\x80"}',
    *(
        text.encode()
        for text in (
            "null",
            "{}",
            "5",
            '"text"',
            "ping 7",
            f"[{{{_CONTACT_JSON}}}]",
            f"{{{_CONTACT_JSON}",
            f" \r\n\t{{{_CONTACT_JSON},\n{_DOB_JSON}}}\n",
            f'{{"email":"","phone":5,"cell":true,{_DOB_JSON},"gender":{{"b":1,"a":[null]}},"name":"Ada","nat":1.5}}',
            f'{{{_CONTACT_JSON},"dob":"1990","location":{{"street":{{"number":"41","name":"Elm"}},"postcode":90210}}}}',
            f'{{{_CONTACT_JSON},{_DOB_JSON},"location":{{"street":{{"number":2147483648}},"timezone":[]}},"id":""}}',
            f'{{{_CONTACT_JSON},{_DOB_JSON},"Email":null,"name.middle":"a","name":{{"middle":"b"}},"extra":{{"deep":1}}}}',
            f'{{{_CONTACT_JSON},"dob":{{"date":19900307,"age":3.5}},"registered":{{"age":true}},"login":[1]}}',
            '{"EMAIL":"case@matters.example","phone":"1","cell":"2"}',
        )
    ),
]

# Payloads that lenient parsers get wrong.
TRICKY_PAYLOADS = [
    text.encode()
    for text in (
        f"{{{_CONTACT_JSON}}} trailing",
        f"{{{_CONTACT_JSON}}}{{}}",
        f"{{{_CONTACT_JSON}}},{{}}",
        f'{{{_CONTACT_JSON}}}],"more":[1',
        f'{{{_CONTACT_JSON}}},{{"end_of_framed_text":true}}]}} garbage',
        f'{{{_CONTACT_JSON}}},{{"end_of_framed_text":true}}],"x":[1',
        f'1],"framed":[{{{_CONTACT_JSON}}}',
        f"{{{_CONTACT_JSON},}}",
        f'{{{_CONTACT_JSON},"nat":NaN}}',
        f"{{{_CONTACT_JSON},'nat':'XA'}}",
        f'{{{_CONTACT_JSON},"nat":"raw\ttab"}}',
        f'{{{_CONTACT_JSON},"login":{{"salt":"bad \\x escape"}}}}',
        f'{{{_CONTACT_JSON},"name":{{"first":tru}},"nat":"XA"}}',
        f'{{{_CONTACT_JSON},"dob":{{"age":01}}}}',
        f"\ufeff{{{_CONTACT_JSON}}}",
        f'{{{_CONTACT_JSON},{_DOB_JSON},"nat":"first","nat":"last"}}',
        f'{{{_CONTACT_JSON},{_DOB_JSON},"cell":null}}',
        f'{{{_CONTACT_JSON},{_DOB_JSON},"dob":"the last one counts"}}',
        f'{{{_CONTACT_JSON},{_DOB_JSON},"location":{{"street":{{"number":7,"number":"7b"}}}}}}',
    )
]


def profile(**overrides: object) -> dict:
    """Build a valid, complete profile with the given top-level fields overridden."""
    return {
        "gender": "female",
        "name": {"title": "Ms", "first": "Ada", "last": "Stone"},
        "location": {
            "street": {"number": 12, "name": "Elm Way"},
            "city": "Menev",
            "state": "Lekebom",
            "country": "Roormia",
            "postcode": "08269",
            "coordinates": {"latitude": "32.4867", "longitude": "89.0066"},
            "timezone": {"offset": "+3:30", "description": "Tanav"},
        },
        "email": "ada@example.com",
        "login": {
            name: f"fake-{name}"
            for name in (
                "uuid",
                "username",
                "password",
                "salt",
                "md5",
                "sha1",
                "sha256",
            )
        },
        "dob": {"date": "1990-03-07T04:05:06.789Z", "age": 34},
        "registered": {"date": "2015-06-01T10:00:00.000Z", "age": 9},
        "phone": "555-0100",
        "cell": "555-0200",
        "id": {"name": "NID", "value": "42"},
        "picture": {
            size: f"https://img.example/{size}.jpg"
            for size in ("large", "medium", "thumbnail")
        },
        "nat": "XA",
    } | overrides


def make_message(
    ingest_id: int, value: dict | bytes | None, arrival_ts: datetime = START
) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    topic_metadata = {"topic_partition": 0, "topic_offset": ingest_id, "sent_ts": None}
    return {
        "ingest_id": ingest_id,
        **topic_metadata,
        "arrival_ts": arrival_ts,
        "value": payload,
    }


def make_history_row(
    ingest_id: int | None, at: datetime = START, **overrides: object
) -> dict:
    """Build a history row from a :func:`profile` with the given overrides."""
    return model.history_row(ingest_id, at, profile(**overrides))


def tables(seed: int = 7, tricky_json: bool = True) -> dict[str, Rows]:
    generator = _RandomDataGenerator(seed)
    payloads = PLAIN_PAYLOADS + (TRICKY_PAYLOADS if tricky_json else [])
    messages = generator.messages(payloads)
    history = generator.history(messages)
    return {
        "api_responses": generator.responses(tricky_json),
        "profile_messages": messages,
        "raw_profiles": generator.archive(),
        "profile_history": history,
        "profile_analytics": generator.analytics(history),
        "subject_requests": generator.tickets(),
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, rare_value: object, default: object, one_in: int = 12) -> object:
        return rare_value if self.randrange(one_in) == 0 else default

    def moment(self, hours: int, start: datetime = START) -> datetime:
        """Return a random timestamp within 1 ms of a ten-minute boundary, where the jobs' time thresholds fall."""
        jitter_us = self.choice([0, 0, 0, 1, -1, 400, 1000])
        return start + timedelta(
            minutes=10 * self.randrange(6 * hours), microseconds=jitter_us
        )

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def profile(self) -> dict:
        number = self.randrange(400)
        location = profile()["location"] | {
            "state": self.rarely(None, self.rarely("", "Lekebom")),
            "street": self.rarely(
                None, {"number": self.rarely(None, -number), "name": "Elm Way"}
            ),
            "timezone": self.rarely(
                None,
                {
                    "offset": self.choice(["+3:30", "0:00", None]),
                    "description": "Tanav",
                },
            ),
        }
        record = profile(
            gender=self.choice(GENDERS),
            name={
                "title": None,
                "first": self.choice(FIRST_NAMES),
                "last": self.choice(LAST_NAMES),
            },
            location=location,
            email=self.choice(EMAILS),
            dob={
                "date": self.rarely(self.choice(INVALID_DATES), self.choice(DATES)),
                "age": self.randrange(28, 41),
            },
            registered={
                "date": self.rarely(
                    self.choice(INVALID_DATES), self.choice(DATES[:14])
                ),
                "age": None,
            },
            cell=self.rarely("", f"555-{number}-{self.randrange(9)}"),
            id={
                "name": self.choice(["NID", "TAX", "", None]),
                "value": self.rarely("", str(number * 7)),
            },
            nat=self.choice(NATIONALITIES),
        )
        return {name: self.rarely(None, value, 25) for name, value in record.items()}

    def messages(self, payloads: list[bytes | None]) -> Rows:
        values = [
            json.dumps(
                self.profile(), ensure_ascii=self.rarely(True, False, 2)
            ).encode()
            for _ in range(260)
        ]
        events = [(value, self.moment(50)) for value in values + payloads]
        events += [
            (value, ts + timedelta(minutes=self.choice([0, 10, 10, 20])))
            for value, ts in self.choices(events, k=60)
        ]
        events += [
            (self.choice([values[0], None, b""]), self.moment(4)) for _ in range(50)
        ]
        events += [
            (json.dumps(self.profile() | {"email": EMAILS[0]}).encode(), self.moment(9))
            for _ in range(60)
        ]
        self.shuffle(events)
        offsets = self.sample(range(len(events) * 2), len(events))
        return [
            make_message(1000 + index, value, ts)
            | {
                "topic_partition": self.randrange(3),
                "topic_offset": offset + self.choice([0, 0, 2**16 - 300, 2**33]),
                "sent_ts": self.rarely(
                    None, ts - timedelta(minutes=self.choice([0, 10, 70, 3000, -90]))
                ),
            }
            for index, ((value, ts), offset) in enumerate(zip(events, offsets))
        ]

    def responses(self, tricky_json: bool) -> Rows:
        invalid = [
            None,
            "",
            "<html>",
            "[]",
            "{}",
            '{"results":[]}',
            '{"results":[null,{}]}',
            '{"results":{"0":{}}}',
            '{"results":[{}',
        ]
        atypical = [
            '{"results":["text"]}',
            '{"results":[0]}',
            '{"results":[[]]}',
            '{"results":[{"email":5,"x":1.25}]}',
        ]
        if tricky_json:
            invalid += [
                '{"results":[{}]} more',
                '{"results":[{}],}',
                '{"results":[{}],"results":[]}',
            ]
            atypical += ['{"results":[],"results":[{"email":"a","email":"b"}]}']
        rows = []
        for response_id in self.sample(range(5000), 320):
            valid_body = json.dumps(
                {"results": [self.profile() | {"unknown": None}, profile()], "meta": {}}
            )
            rows.append(
                {
                    "response_id": response_id,
                    "session_id": min(self.randrange(12), self.randrange(12)),
                    "request_id": self.rarely(self.randrange(3), self.randrange(90), 6),
                    "requested_at": self.moment(3),
                    "status": self.choice([200] * 6 + [None, 503, 204]),
                    "body": self.rarely(
                        self.choice(invalid),
                        self.rarely(self.choice(atypical), valid_body),
                        5,
                    ),
                }
            )
        for request_id, attempts in ((500, 6), (501, 7), (502, 8)):
            failure = {
                "session_id": request_id,
                "request_id": request_id,
                "requested_at": START,
                "error": "timeout",
            }
            rows += [
                failure | {"response_id": request_id * 100 + attempt}
                for attempt in range(attempts)
            ]
            rows.append(
                failure
                | {
                    "response_id": request_id * 100 + 50,
                    "status": 200,
                    "body": atypical[3],
                    "error": None,
                }
            )
        return self.with_repeats(rows)

    def archive(self) -> Rows:
        start_times = [
            START,
            datetime(2023, 2, 28, tzinfo=UTC),
            datetime(2024, 2, 28, 23, tzinfo=UTC),
            datetime(2025, 1, 10, tzinfo=UTC),
        ]
        records = [self.profile() for _ in range(200)] + [dict.fromkeys(profile())]
        shared_fields = {"dob": profile()["dob"], "nat": "XA"}
        records += [
            self.profile() | shared_fields | {"email": f"twin{i}@example.com"}
            for i in range(70)
        ]
        return self.with_repeats(
            [
                {
                    "ingest_id": ingest_id,
                    "arrival_ts": self.moment(2, self.choice(start_times)),
                    **record,
                }
                for ingest_id, record in enumerate(records)
            ]
        )

    def damaged(self, value: bytes | None, layers: int = 1) -> bytes | None:
        corrupted = [
            None,
            b"",
            b"label",
            (value or b"x")[:-1],
            aes.encrypt("other key", NEXT_KEY),
            aes.encrypt(b"\xff", KEY, layers),
        ]
        return self.rarely(
            self.choice(
                [*corrupted, aes.encrypt("one layer", KEY), aes.encrypt(b"", KEY)]
            ),
            value,
            25,
        )

    def history(self, messages: Rows) -> Rows:
        month_ends = [
            datetime(2024, month, 1, tzinfo=UTC) - timedelta(hours=1)
            for month in (1, 3, 4, 9)
        ]
        base_profiles = {email: self.profile() for email in EMAILS}
        rows = []
        for _ in range(420):
            email = self.choice(EMAILS)
            record = self.rarely(self.profile(), base_profiles[email], 3) | {
                "email": email
            }
            ts = self.moment(
                3,
                self.choice(month_ends)
                + timedelta(days=self.choice([0, 0, 0, -6, 29, -400])),
            )
            rows.append(
                model.history_row(
                    self.rarely(None, self.rarely(77, self.randrange(700))), ts, record
                )
            )
        for row in rows:
            row |= {
                name: self.damaged(row[name])
                for name in ("complete_name", "complete_address", "phone", "cell")
            }
            row["email"] = self.damaged(row["email"]) or row["email"]

        # Add rows whose keys collide with incoming topic messages, and versions newer than any message.
        for incoming in self.sample(model.build_history(messages), 12):
            delay = self.choice([timedelta(0), timedelta(days=9)])
            rows.append(
                incoming
                | {
                    "ingest_id": 5000,
                    "nat": "stored",
                    "insertion_timestamp": incoming["insertion_timestamp"] + delay,
                }
            )

        # Add a long chain of transitively linked users and two shared cell numbers: one with 20 users (the most
        # that are still linked) and one with 21 (treated as a placeholder).
        chain_ids = self.sample(range(100), 14)
        for i, user_id in enumerate(chain_ids):
            link_keys = {
                "cell": f"chain-{i // 2}",
                "id": {"name": "NID", "value": f"chain-{(i + 1) // 2}"},
            }
            rows.append(
                make_history_row(
                    None,
                    email=f"chain{'-end' if i == 0 else user_id}@example.com",
                    **link_keys,
                )
            )
        for num_users in (20, 21):
            rows += [
                make_history_row(
                    None,
                    email=f"{num_users}-{user_id}@example.com",
                    cell=f"of-{num_users}",
                    id=None,
                )
                for user_id in range(num_users)
            ]
        return list(
            {(row["email"], row["insertion_timestamp"]): row for row in rows}.values()
        )

    def analytics(self, history: Rows) -> Rows:
        lags = [
            timedelta(minutes=minutes, microseconds=jitter_us)
            for minutes in (-1, 0, 10, 300)
            for jitter_us in (-1, 0, 1)
        ]
        documents = []
        for row in self.choices(history, k=len(history) * 3 // 2):
            document = model.build_document(row) | {
                "insertion_timestamp": row["insertion_timestamp"] + self.choice(lags)
            }
            document |= {
                name: self.damaged(document[name], 2)
                for name in ("complete_name", "complete_address")
            }
            document |= {
                name: self.rarely(None, document[name])
                for name in ("age", "nat", "ingest_id", "dob_date")
            }
            document |= {"gender": self.rarely("changed", document["gender"], 30)}
            documents.append(
                document | {"ingest_id": self.rarely(9000, document["ingest_id"], 40)}
            )
        documents += [
            documents[0] | {"gender": "alone", "age": 30, "registration_date": START}
        ]
        documents += [
            documents[0]
            | {"gender": "ageless", "age": 30, "registration_date": self.moment(9000)}
            for _ in range(5)
        ]
        return [
            document | {"doc_id": doc_id}
            for doc_id, document in zip(
                self.sample(range(-9, 2000), len(documents)), documents
            )
        ]

    def tickets(self) -> Rows:
        emails = [*EMAILS[5:30], None, "unknown@example.com", "USER3@domain3.example "]
        requests = [
            (
                self.choice(["access", "erase", "erase", "Erase", None]),
                self.choice(emails),
            )
            for _ in range(45)
        ]
        requests += [
            ("access", MOST_FREQUENT_EMAIL),
            ("erase", "chain-end@example.com"),
            ("erase", "20-0@example.com"),
        ]
        return self.with_repeats(
            [
                {
                    "ticket_id": ticket_id,
                    "received_at": self.moment(40),
                    "kind": kind,
                    "email": email,
                }
                for ticket_id, (kind, email) in zip(
                    self.sample(range(100), len(requests)), requests
                )
            ]
        )
