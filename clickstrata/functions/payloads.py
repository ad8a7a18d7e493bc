"""JSON parsing and serialization for click payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_replace,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from clickstrata.schemas import CLICK_SCHEMA, CLICK_FIELDS, build_schema

# Corrupt record field. Request it from `parse_payload` to get the raw text of malformed payloads.
MALFORMED = "_malformed"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NUMERIC_CLICK_FIELD = (
    rf'("(?:{"|".join(CLICK_FIELDS)})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
)

# A much faster prefilter that matches every body the pattern above could match.
_ANY_NUMERIC_VALUE = r":\s*+[-\d][-+.eE\d]*+\s*+[,}]"


def utf8_text(col_name: str) -> Column:
    """Decode a binary column as UTF-8; invalid bytes become replacement characters."""
    return make_valid_utf8(col(col_name).cast("string"))


def parse_payload(
    payload: Column | str, fields: Sequence[str] = CLICK_FIELDS
) -> Column:
    """Parse the top-level `fields` of a log payload into a struct of strings.

    Parsing is lenient because producers may write directly to the log: single quotes and
    trailing text are accepted. Non-object payloads yield null fields.
    """
    schema = build_schema(**dict.fromkeys(fields, StringType()))
    return from_json(payload, schema, {"columnNameOfCorruptRecord": MALFORMED})


def payload_keys(payload: Column | str) -> Column:
    """Return a payload's distinct top-level keys, or null if `parse_payload` finds no object."""
    return array_distinct(map_keys(from_json(payload, "map<string,string>")))


def parse_request(body: Column) -> Column:
    """Parse a request body into a click struct; null unless it is exactly one strict JSON object.

    Numbers keep their original formatting, so a cost of 0.40 stays "0.40". Spark's parser ignores
    trailing content, so the body is wrapped in an array and followed by a sentinel element that
    must parse intact. The sentinel holds the body's hash so that the body cannot spoof it.
    """
    sentinel = xxhash64(body).cast("string")
    quoted_body = regexp_replace(body, _NUMERIC_CLICK_FIELD, '$1"$2"')
    text = when(body.rlike(_ANY_NUMERIC_VALUE), quoted_body).otherwise(body)
    wrapped = concat(lit("["), text, lit(',{"eventId":"'), sentinel, lit('"}]'))

    def unwrap(elements: Column) -> Column:
        has_sentinel = get(elements, 1)["eventId"] == sentinel
        return when(has_sentinel, get(elements, 0))

    # Bind the parsed array to a lambda variable so Spark does not reparse it for each reference.
    return transform(
        array(from_json(wrapped, ArrayType(CLICK_SCHEMA), _STANDARD_JSON)), unwrap
    )[0]


def encode_click(click: Column) -> Column:
    """Encode a click struct as compact UTF-8 JSON with explicit nulls."""
    return to_json(click, {"ignoreNullFields": "false"}).cast("binary")
