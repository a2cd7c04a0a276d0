"""String expressions for names, addresses and emails."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    rtrim,
    substring_index,
    trim,
    try_validate_utf8,
    when,
)


def cast_to_string(value: Column) -> Column:
    return value.cast("string")


def decode_message(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(cast_to_string(value))


def full_name(name: Column) -> Column:
    """Concatenate the first and last name, omitting the title. Null parts are skipped, so the result is never null."""
    return concat_ws(" ", name["first"], name["last"])


def full_address(location: Column) -> Column:
    """Format the postal address as a single line. Null parts are skipped, so the result is never null."""
    street = location["street"]
    region = [location[part] for part in ("city", "state", "country", "postcode")]
    return concat_ws(", ", cast_to_string(street["number"]), street["name"], *region)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def email_domain(email: Column) -> Column:
    """Extract the domain after the last ``@`` of the normalized email, or null if there is none."""
    domain = substring_index(lower(trim(email)), "@", -1)
    return when(email.contains("@") & ~rtrim(email).endswith("@"), domain)
