"""Expressions for extracting tokens, nicknames and addressees from chat text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    instr,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    substring_index,
    when,
)

# A token is a sequence of Unicode letters and ASCII apostrophes.
_TOKEN = r"[\p{L}']+"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order; null for null input."""
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the text's `tokens` with duplicates removed."""
    return array_distinct(tokens(text))


def is_token(text: Column | str) -> Column:
    """Return whether the entire text is a single token."""
    return rlike(text, lit(rf"\A{_TOKEN}\z"))


def extract_nickname(hostmask: Column | str) -> Column:
    """Return the nickname from ``nick!user@host``, or the whole string if it has no ``!``."""
    return substring_index(hostmask, "!", 1)


def extract_addressee(message: Column | str) -> Column:
    """Return the prefix before the first colon; null if there is no colon or it comes first."""
    return when(instr(message, ":") > 1, substring_index(message, ":", 1))
