"""Unit tests for column functions, using hand-picked inputs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from profilemill.functions import crypto, dates, json_text, text
from profilemill.operators.curation import protect_columns
from profilemill.operators.history import lookup_by_email
from profilemill.queries.sample import MOST_FREQUENT_EMAIL, KEY, NEXT_KEY
from profilemill.schemas import PROFILE, leaf_paths, prune_schema
from profilemill.sources.dataset import read_table
from tests.support import aes

# (plaintext, encryption layers, ciphertext), computed with OpenSSL using the sample key.
AES_TEST_VECTORS = [
    ("", 1, "954f64f2e4e86e9eee82d20216684899"),
    ("Ada Stone", 1, "bb108d0aaf82082d5badff82190bb48d"),
    ("Zoë Müller", 1, "4c549daaf0d2a796e364df40a6dcaad6"),
    ("ada@example.com", 1, "66dd4f7d87c95e6dea16d3c64ea0f495"),
    (
        "0123456789abcdef",
        1,
        "281567ab2f4cf0d73d3198225b8b8393954f64f2e4e86e9eee82d20216684899",
    ),
    (
        "Ada Stone",
        2,
        "8b66060b2657827c1d4ad6cb76c1a7a1954f64f2e4e86e9eee82d20216684899",
    ),
]


@pytest.fixture
def value_of(spark):
    return (
        lambda column: spark.range(1)
        .select(column.alias("value"))
        .toArrow()
        .to_pylist()[0]["value"]
    )


@pytest.mark.parametrize(("clear", "layers", "ciphertext"), AES_TEST_VECTORS)
def test_encryption_matches_test_vectors(value_of, clear, layers, ciphertext):
    encrypted = bytes.fromhex(ciphertext)
    assert (
        value_of(crypto.encrypt(lit(clear), KEY, layers))
        == aes.encrypt(clear, KEY, layers)
        == encrypted
    )
    assert (
        value_of(crypto.decrypt(lit(encrypted), KEY, layers))
        == aes.decrypt(encrypted, KEY, layers)
        == clear
    )


# Synthetic corruption: empty value, plaintext, truncated ciphertext, wrong key and invalid UTF-8.
@pytest.mark.parametrize(
    "stored",
    [
        b"",
        b"label",
        aes.encrypt("Ada", KEY)[:-1],
        aes.encrypt("Ada", NEXT_KEY),
        aes.encrypt(b"\xff", KEY),
    ],
)
def test_corrupt_values_decrypt_to_null(value_of, stored):
    assert value_of(crypto.decrypt(lit(stored), KEY)) is None


def test_randomized_encryption_yields_distinct_ciphertexts_and_detects_wrong_key(spark):
    encrypted_df = spark.range(50).select(
        crypto.make_encryptor(KEY, randomized=True)(lit("same")).alias("value")
    )
    decrypted_rows = encrypted_df.select(
        "value",
        *(crypto.decrypt_randomized(col("value"), key) for key in (KEY, NEXT_KEY)),
    ).collect()
    assert len({bytes(row.value) for row in decrypted_rows}) == 50
    assert {tuple(row)[1:] for row in decrypted_rows} == {("same", None)}


def test_invalid_key_length_fails_fast(spark):
    with pytest.raises(ValueError, match="16, 24 or 32"):
        crypto.encrypt(lit("Ada"), b"short")


def test_protect_columns_rejects_conflicting_encryption_modes(spark):
    with pytest.raises(ValueError, match="both"):
        protect_columns(spark.range(1), ["id"], KEY, randomized=["id"])


def test_query_plans_do_not_leak_key(spark, capsys):
    spark.range(1).select(crypto.encrypt(col("id").cast("string"), KEY)).explain(
        "extended"
    )
    assert KEY.hex() not in capsys.readouterr().out.lower()


def test_email_lookup_predicate_is_pushed_down(spark, sample_data, capsys):
    lookup_by_email(
        read_table(spark, sample_data.path, "profile_history"), MOST_FREQUENT_EMAIL, KEY
    ).explain("formatted")
    assert "EqualTo(email," in capsys.readouterr().out


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("1990-03-07T04:05:06.789Z", datetime(1990, 3, 7, 4, 5, 6, 789_000, UTC)),
        ("1990-03-07T04:05:06.7Z", datetime(1990, 3, 7, 4, 5, 6, 700_000, UTC)),
        ("1990-03-07T04:05:06Z", None),
        ("1990-03-07T04:05:06.7890Z", None),
        ("1990-02-29T04:05:06.789Z", None),
        ("1990-03-07T23:59:60.000Z", None),
        ("0000-03-07T04:05:06.789Z", None),
    ],
)
def test_iso_timestamps_are_parsed_strictly(value_of, written, instant):
    assert value_of(dates.parse_iso_timestamp(lit(written))) == instant


def test_date_parts_are_unpadded_and_utc_before_epoch(value_of):
    parts = dates.date_parts(lit(datetime(1969, 12, 31, 23, 5, 59, 999_000, UTC)))
    assert value_of(array(*parts.values())) == ["1969", "12", "31", "23", "5"]


@pytest.mark.parametrize(
    ("today", "exact", "calendar"),
    [
        ((2023, 2, 28), 22, 23),
        ((2023, 3, 1), 23, 23),
        ((2024, 2, 29), 24, 24),
        ((2000, 2, 29), 0, 0),
        ((1999, 5, 5), None, -1),
    ],
)
def test_ages_for_leap_day_birth_date(value_of, today, exact, calendar):
    dob = lit(datetime(2000, 2, 29, 23, tzinfo=UTC))
    as_of = lit(datetime(*today, tzinfo=UTC))
    assert value_of(
        array(dates.exact_age(dob, as_of), dates.calendar_age(dob, as_of))
    ) == [exact, calendar]


@pytest.mark.parametrize(
    ("email", "domain"),
    [
        (" Ada@BÜRO.example ", "büro.example"),
        ("a@b@c", "c"),
        ("@c", "c"),
        ("a@ ", None),
        ("a", None),
        ("", None),
    ],
)
def test_email_domain(value_of, email, domain):
    assert value_of(text.email_domain(lit(email))) == domain


def test_prune_schema_preserves_field_order():
    assert len(leaf_paths(PROFILE)) == 34
    assert leaf_paths(
        prune_schema(PROFILE, ["nat", "location.street", "name.last"])
    ) == [
        "name.last",
        "location.street.number",
        "location.street.name",
        "nat",
    ]


NUMBERS = [
    "10000000.25",
    "0.0005",
    "-69.8240",
    "12345678901234567890.5",
    "1e400",
    "2E-3",
    "-0",
    "1" * 42,
    "7",
]


def test_json_numbers_are_preserved_verbatim(spark):
    bodies = [
        f'{{"results": [{{"nat": {n} , "note": "1.50, \\" 2.50]", "gender": [{n},{{"n":{n}}}]}}]}}'
        for n in NUMBERS
    ]
    message = json_text.first_result_text(col("body"))
    parsed = json_text.parse_profile(message)
    rows = (
        spark.createDataFrame(zip(bodies), "body string")
        .select(message, parsed["nat"], parsed["gender"])
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (
            f'{{"gender":[{n},{{"n":{n}}}],"nat":{n},"note":"1.50, \\" 2.50]"}}',
            n,
            f'[{n},{{"n":{n}}}]',
        )
        for n in NUMBERS
    ]


# Deliberately malformed JSON that tries to close the parser's wrapper early or get a number parsed as a string.
@pytest.mark.parametrize(
    "forged",
    [
        '%s,{"end_of_framed_text":true}]} <html>',
        '%s,{"end_of_framed_text":true}],"x":[1',
        '1],"framed":[%s',
        '{"a":01.5,"b":2.5,"results":[%s]}',
        '{"a":1.5.5,"b":2.5,"results":[%s]}',
        '{1.5:2.5,"results":[%s]}',
    ],
)
def test_json_injection_attempts_parse_to_null(value_of, forged):
    body = lit(forged % '{"results":[{"nat":"XA"}]}')
    assert (
        value_of(
            array(
                json_text.parse_profile(body).isNull(),
                json_text.first_result_text(body).isNull(),
            )
        )
        == [True] * 2
    )
