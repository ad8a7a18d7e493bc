"""Normalization of click dimensions, which arrive with inconsistent padding and case."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when

UNKNOWN = "unknown"


def normalize_country() -> Column:
    """Trim `country` and uppercase its ASCII letters; null or empty values become `UNKNOWN`."""
    return _normalize_dimension("country", ascii_lowercase, ascii_uppercase)


def normalize_device() -> Column:
    """Trim `device` and lowercase its ASCII letters; null or empty values become `UNKNOWN`."""
    return _normalize_dimension("device", ascii_uppercase, ascii_lowercase)


def _normalize_dimension(col_name: str, from_chars: str, to_chars: str) -> Column:
    trimmed = trim(col_name)
    return (
        # `translate` is slow, so apply it only to the few values that need it.
        when(trimmed.rlike(f"[{from_chars}]"), translate(trimmed, from_chars, to_chars))
        .when(trimmed != "", trimmed)
        .otherwise(UNKNOWN)
        .alias(col_name)
    )
