"""Pseudonymize PII with keyed surrogates, using only built-in Spark expressions.

All variants of an entity across the corpus map to the same surrogate, and distinct entities map
to distinct surrogates. A surrogate preserves the entity's kind, script and gender, and matches
the format of each mention. Card numbers and IBANs get valid check digits.
"""

import hmac
import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from clickstrata.functions.digests import hmac_sha256
from clickstrata.llm import entities
from clickstrata.llm.columns import let, unique_column_name
from clickstrata.llm.names import GENDERED_ENDINGS, GIVEN_NAMES
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize, stepwise

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.clickstrata.surrogate.secret"

# Each character is replaced with one from the same alphabet: digits, or the vowels or consonants
# of Latin, Cyrillic or Greek. Any other letter in these scripts becomes a vowel of that script.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)

# Inclusive code point ranges of the replacement letters for other scripts.
_SCRIPT_RANGES = {
    "Armenian": (0x0561, 0x0586),
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Han": (0x4E00, 0x4EFF),
    "Hangul": (0xAC00, 0xACFF),
}
_OTHER_LETTERS = {"Cyrillic": _ALPHABETS[3], "Greek": _ALPHABETS[5]} | {
    script: "".join(map(chr, range(first, last + 1)))
    for script, (first, last) in _SCRIPT_RANGES.items()
}

# Prefixes and suffixes left unchanged: calling code, card network, API key vendor, country code,
# top-level domain and gendered surname ending.
_PRESERVED_PREFIXES = {
    "phone": r"^(?:\+[17]|\+\d\d|0)",
    "card": r"^\d",
    "secret": rf"^(?:{entities.KEY_PREFIXES})",
    "iban": r"^[a-z]{2}",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$",
}

# Candidates generated per value in each round, and the number of rounds before a format is
# considered exhausted. After that, the surrogate grows by one character per round.
_DRAWS_PER_ROUND = 4
_FORMAT_PRESERVING_ROUNDS = 4

_ALPHANUMERIC = r"[\p{L}\p{N}]"


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document and report the kinds and number of entities replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(
        docs, get_surrogate_secret(spark), kinds_column="entity_kinds"
    )
    return pseudonymized.withColumn("n_entities", size("entity_kinds").cast("long"))


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read `SECRET_CONFIG_KEY`. If it is unset, surrogates are deterministic but guessable."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, "")
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates are not secret", SECRET_CONFIG_KEY
        )
    return secret


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace every PII mention in `text` with a surrogate derived from `secret`.

    If given, `kinds_column` lists the kind of each replaced mention in order, overwriting any
    existing column of that name, and `length_column` is updated where the text changes. All rows
    and other columns are preserved, including null and empty texts. Duplicate rows get identical
    results.

    Only documents with mentions are shuffled. They are materialized unredacted in the session's
    scratch directory, and the secret appears in query plans: treat both as being as sensitive as
    the input.
    """
    row_id_col, mentions_col, replacements_col = (
        unique_column_name(docs, stem) for stem in ("row", "found", "fills")
    )
    has_mentions = size(entities.extract_pii_mentions(coalesce("text", lit("")))) > 0
    with stepwise(docs.sparkSession):
        pii_docs = materialize(
            docs.filter(has_mentions).withColumns(
                {
                    row_id_col: monotonically_increasing_id(),
                    mentions_col: entities.extract_pii_mentions(col("text")),
                }
            )
        )
        mentions = pii_docs.select(col(row_id_col).alias("row"), inline(mentions_col))
        surrogates = build_surrogate_table(mentions, secret)
    replacement = _apply_mention_format(col("mention"), col("surrogate"))
    replacements_per_row = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("row")
        .agg(
            collect_list(
                struct((2 * col("place") + 1).alias("at"), replacement.alias("text"))
            )
        )
        .toDF(row_id_col, replacements_col)
    )
    new_text = _splice_replacements(col("text"), col(replacements_col))
    rewritten = pii_docs.join(replacements_per_row, row_id_col).withColumn(
        "text", new_text
    )
    unchanged = docs.filter(~has_mentions)
    if length_column:
        rewritten = rewritten.withColumn(length_column, length("text"))
    if kinds_column:
        rewritten = rewritten.withColumn(kinds_column, col(f"{mentions_col}.kind"))
        unchanged = unchanged.withColumn(kinds_column, array().cast("array<string>"))
    return unchanged.union(rewritten.drop(row_id_col, mentions_col, replacements_col))


def build_surrogate_table(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) in `mentions`.

    A candidate is rejected if it collides with a real value in the corpus or an already assigned
    surrogate. If several values pick the same candidate, the smallest value gets it and the rest
    retry. Given names need no collision check: each name maps to the next one of the same script
    and gender, in an order derived from `secret`.
    """
    real_values = materialize(mentions.select("kind", "value").distinct())
    is_given_name = col("kind") == "given_name"
    surrogates = real_values.filter(is_given_name).withColumn(
        "surrogate", _build_given_name_map(secret)[col("value")]
    )
    pending = real_values.filter(~is_given_name)
    join_keys = ["kind", "surrogate"]
    for round_index in count():
        reserved = real_values.toDF(*join_keys).union(surrogates.select(*join_keys))
        first_attempt = round_index * _DRAWS_PER_ROUND
        attempts = explode(
            sequence(lit(first_attempt), lit(first_attempt + _DRAWS_PER_ROUND - 1))
        )
        candidate = _generate_surrogate(
            secret, growth=max(0, round_index + 1 - _FORMAT_PRESERVING_ROUNDS)
        )
        assigned = (
            pending.withColumn("attempt", attempts)
            .withColumn("surrogate", explode(array(candidate)))
            .join(reserved, join_keys, "left_anti")
            .groupBy("kind", "value")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy(*join_keys)
            .agg(F.min("value").alias("value"))
        )
        round_results = materialize(pending.join(assigned, ["kind", "value"], "left"))
        surrogates = surrogates.union(
            round_results.filter(col("surrogate").isNotNull())
        )
        pending = round_results.filter(col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return surrogates


def _build_given_name_map(secret: str) -> Column:
    pairs = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{surrogate}".lower()
            for name, surrogate in zip(permuted, permuted[1:] + permuted[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def _generate_surrogate(secret: str, growth: int) -> Column:
    """Generate the candidate for a `kind`, `value` and `attempt`, adding `growth` characters."""
    kind, value = col("kind"), col("value")

    def extract_affix(patterns: dict[str, str]) -> Column:
        matches = (
            when(kind == name, regexp_extract(value, p, 0))
            for name, p in patterns.items()
        )
        return coalesce(*matches, lit(""))

    def generate_from_seed(seed: Column) -> Column:
        def rand_below(position: Column, limit: Column | int) -> Column:
            return pmod(xxhash64(seed, position), lit(limit)).cast("int")

        prefix = extract_affix(_PRESERVED_PREFIXES)
        suffix = extract_affix(_PRESERVED_SUFFIXES)
        body = value.substr(
            length(prefix) + 1, length(value) - length(concat(prefix, suffix))
        )
        padding = when(kind == "surname", ("na" * growth)[:growth]).otherwise(
            "0" * growth
        )
        is_hex = (kind == "secret") & value.rlike("^[0-9a-fA-F]+$") | (kind == "ipv6")
        randomized = concat(
            prefix,
            _randomize_characters(lower(concat(body, padding)), is_hex, rand_below),
            suffix,
        )
        return let(
            randomized,
            lambda text: when(
                kind == "ipv4", concat(_randomize_octets(value, rand_below), padding)
            )
            .when(kind == "card", entities.with_luhn_digit(text))
            .when(kind == "iban", entities.with_iban_digits(text))
            .otherwise(text),
        )

    return let(
        hmac_sha256(secret, concat_ws(":", "attempt", kind, value)), generate_from_seed
    )


def _randomize_characters(
    text: Column, is_hex: Column, rand_below: Callable[..., Column]
) -> Column:
    def randomize(character: Column, position: Column) -> Column:
        alphabet = coalesce(
            when(is_hex & character.between("a", "f"), "abcdef"),
            *(
                when(lit(letters).contains(character), letters)
                for letters in _ALPHABETS
            ),
            when(~character.rlike(_ALPHANUMERIC), character),
            *(
                when(character.rlike(rf"\p{{Is{script}}}"), letters)
                for script, letters in _OTHER_LETTERS.items()
            ),
            lit(_ALPHABETS[1]),
        )
        return let(
            alphabet,
            lambda chars: chars.substr(rand_below(position, length(chars)) + 1, lit(1)),
        )

    return array_join(
        transform(regexp_extract_all(text, lit("(?s)."), 0), randomize), ""
    )


def _randomize_octets(address: Column, rand_below: Callable[..., Column]) -> Column:
    """Replace each IPv4 octet with a pseudorandom one that has the same number of digits."""

    def randomize(octet: Column, position: Column) -> Column:
        choices = [
            low + rand_below(position, high - low)
            for low, high in ((0, 10), (10, 100), (100, 256))
        ]
        return element_at(array(*choices), length(octet)).cast("string")

    return array_join(transform(split(address, r"\."), randomize), ".")


def _apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format the letters and digits of `surrogate` with the separators and case of `mention`."""

    def match_case(old_char: Column, new_char: Column) -> Column:
        is_upper = coalesce(old_char != lower(old_char), mention == upper(mention))
        return when(is_upper, upper(new_char)).otherwise(new_char)

    old_chars, new_chars = (
        regexp_extract_all(text, lit(_ALPHANUMERIC), 0) for text in (mention, surrogate)
    )
    parts = zip_with(
        split(mention, _ALPHANUMERIC),
        zip_with(old_chars, new_chars, match_case),
        lambda separator, character: concat_ws("", separator, character),
    )
    return array_join(parts, "")


def _splice_replacements(text: Column, replacements: Column) -> Column:
    """Rebuild `text` from its segments, substituting each replacement at its `at` index."""

    def deduplicate_and_concat(sorted_segments: Column) -> Column:
        def is_last_in_group(segment: Column, index: Column) -> Column:
            return ~segment["at"].eqNullSafe(get(sorted_segments, index + 1)["at"])

        return array_join(F.filter(sorted_segments, is_last_in_group)["text"], "")

    def to_ranked_segment(index: Column, rank: int, segment: Column) -> Column:
        return struct(index.alias("at"), lit(rank).alias("rank"), segment.alias("text"))

    old_segments = transform(
        entities.pieces(text),
        lambda segment, index: to_ranked_segment(index, 0, segment),
    )
    new_segments = transform(
        replacements, lambda r: to_ranked_segment(r["at"], 1, r["text"])
    )
    return let(sort_array(concat(old_segments, new_segments)), deduplicate_and_concat)
