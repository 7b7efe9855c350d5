"""JSON serialization and deserialization of topic messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
)

# Top-level fields of the message payload schema. All four are strings.
PAYLOAD_FIELDS = ("username", "message", "timestamp", "channel")

# The field in which `decode` stores the raw text of a record it could not fully parse.
CORRUPT_RECORD_COLUMN = "_unread"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(fields: Sequence[str] = PAYLOAD_FIELDS) -> Column:
    """Serialize the given columns as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def decode(
    json_col: str, fields: Sequence[str] = PAYLOAD_FIELDS, **typed_fields: str
) -> Column:
    """Parse the given top-level fields of a UTF-8 JSON object into a struct.

    ``fields`` are parsed as strings and ``typed_fields`` as the given SQL types. Missing fields
    are null. If `CORRUPT_RECORD_COLUMN` is set, the input is not a valid JSON object and the
    other fields should be ignored.
    """
    field_types = (
        dict.fromkeys(fields, "string")
        | typed_fields
        | {CORRUPT_RECORD_COLUMN: "string"}
    )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN
    }
    return from_json(col(json_col).cast("string"), schema, options)


def members(json_col: str) -> Column:
    """Parse all top-level fields of a JSON object into a string map; null for any other input."""
    return from_json(
        col(json_col).cast("string"), "map<string, string>", _STRICT_JSON_OPTIONS
    )


def format_log_line() -> Column:
    """Format a payload as a chat log line: ``timestamp channel <username> message``.

    Null fields are shown as a dash. Control characters are replaced with spaces so that a
    message cannot inject line breaks or terminal escape sequences.
    """
    parts = [
        coalesce(name, lit("-"))
        for name in ("timestamp", "channel", "username", "message")
    ]
    return regexp_replace(format_string("%s %s <%s> %s", *parts), r"\p{Cc}", " ")
