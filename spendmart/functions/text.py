"""Text normalization for comparing campaign names across platforms."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_name(name: Column) -> Column:
    """Normalize case and separators so that ``Sun Hats | Leads`` matches ``sun_hats_leads``."""
    return trim(regexp_replace(ascii_lower(name), r"[ _|-]+", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct code point trigrams of the whole string, without padding."""
    # The lookahead captures overlapping trigrams, as each match consumes only one code point.
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))
