"""Predicates and parsers for manually entered text."""

import unicodedata
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    length,
    lower,
    octet_length,
    pandas_udf,
    rpad,
    sha2,
    substring,
    trim,
    when,
)

from colscope.functions.columns import quote_identifier

# Keywords that indicate an ordinal scale. A column is ordinal if any of its values contains one.
ORDINAL_KEYWORDS = (
    "malo",
    "regular",
    "bueno",
    "excelente",
    "bajo",
    "medio",
    "alto",
    "primero",
    "segundo",
    "tercero",
    "small",
    "medium",
    "large",
    "low",
    "high",
)

# Sentinel values that users and devices enter for missing data.
TEXT_PLACEHOLDERS = ("", "n/a", "na", "null", "-", "?", "sin dato")
NUMBER_PLACEHOLDER = -999

# Strings up to this many bytes are not hashed. Hash tokens are padded to be longer, so the two cannot collide.
SHORT_TEXT_BYTES = 256
# Number of leading characters of the original string kept in a hash token.
TOKEN_PREFIX_LENGTH = 32

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def has_ordinal_keyword(name: str) -> Column:
    """Check whether the named column contains an ordinal keyword, ignoring case. Returns null for null input."""
    return expr(
        " OR ".join(
            f"contains(lower({quote_identifier(name)}), '{keyword}')"
            for keyword in ORDINAL_KEYWORDS
        )
    )


def contains_keyword(lowered: Column) -> Column:
    """Check whether an already lowercased string contains an ordinal keyword."""
    return reduce(or_, map(lowered.contains, ORDINAL_KEYWORDS))


def is_long_text(text: Column) -> Column:
    """Check whether a string exceeds ``SHORT_TEXT_BYTES``, which is always true of hash tokens."""
    return octet_length(text) > SHORT_TEXT_BYTES


def column_as_token(name: str) -> Column:
    """Apply ``as_token`` to the named column."""
    return as_token(col(quote_identifier(name)))


def as_token(text: Column) -> Column:
    """Replace a long string with a token made of its prefix and its SHA-256 hash. Short strings are unchanged.

    A token has an ordinal keyword if and only if the original does. Sort order is preserved where prefixes differ.
    """
    keyword = when(exists(array(lower(text)), contains_keyword), ORDINAL_KEYWORDS[0])
    token = concat_ws(
        "-", substring(text, 1, TOKEN_PREFIX_LENGTH), sha2(text, 256), keyword
    )
    return when(is_long_text(text), rpad(token, SHORT_TEXT_BYTES + 1, "-")).otherwise(
        text
    )


def normalize_text(text: Column) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return lower(trim(text))


def placeholder_to_null(text: Column) -> Column:
    """Apply ``normalize_text`` and replace missing-value placeholders with null."""
    return when(~normalize_text(text).isin(*TEXT_PLACEHOLDERS), normalize_text(text))


def is_ascii(text: Column) -> Column:
    """Check whether a string contains only ASCII characters."""
    return octet_length(text) == length(text)


def normalize_nfc(text: Column) -> Column:
    """Normalize a string to Unicode NFC. Spark has no built-in for this, so non-ASCII strings use a pandas UDF."""

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value), na_action="ignore"
        )

    return coalesce(normalize(when(~is_ascii(text), text)), text)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_fraction(numeric_text: Column) -> Column:
    """Check whether a numeric string has a nonzero digit after the decimal point."""
    return numeric_text.rlike(r"\.0*[1-9]")


def try_parse(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it does not match the pattern or the cast fails."""
    return when(full_match(text, pattern), text.try_cast(data_type))
