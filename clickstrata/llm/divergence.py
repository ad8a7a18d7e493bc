"""Quality rules that compare each document with its language, using only built-in expressions.

A document's character class and common word histograms are compared with its language's reference
histograms using the base-2 Jensen-Shannon distance, which lies between 0 and 1. Tables, symbol
noise and all-caps text have large distances. Basic length and repetition counts are also computed.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    from_json,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from clickstrata.llm.columns import let
from clickstrata.llm.words import WORD
from clickstrata.operators.picks import top_per_group
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize

# Lowercase and caseless letters, uppercase letters, digits and sentence punctuation.
# All other characters in a word fall into one additional class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:!?'"()¿¡…。、，\p{Pd}\p{Pi}\p{Pf}]+""",
)
_NUM_CLASS_BINS = len(CHARACTER_CLASSES) + 1

_WINDOW_WORDS = 5

# A text that is far from its declared language may be mislabelled, so it is also compared with
# this many of the largest languages.
_SECOND_CHANCES = 32

BASE_COUNTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row, i, list(word) OVER (
        PARTITION BY row ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM (SELECT row, unnest(range(len(words))) AS i, unnest(words) AS word FROM split)
), repeated AS (
    SELECT row, i FROM windows WHERE len(passage) = 5
    QUALIFY count(*) OVER (PARTITION BY row, passage) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS n
    FROM (SELECT row, unnest(range(i, i + 5)) AS word FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules.

    The base rules require `min_words`, of which at most `max_repeat_percent` lie in repeated
    five-word windows. Distances are computed only for texts with at least `min_chars_to_compare`
    characters or `min_words_to_compare` words respectively, and their thresholds are raised to
    allow for sampling noise in short texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.22


def language_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance from its language reference."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_documents(docs, build_language_references(docs))


def build_language_references(
    docs: DataFrame, n_common_words: int = 12, min_reference_words: int = 1_000
) -> DataFrame:
    """Compute `class_counts`, `common_words` and their `word_counts` for each `lang`.

    All words in `docs` are counted. Common words are the most frequent alphabetic words, with
    ties broken alphabetically; the last element of `word_counts` counts all other words.
    Null languages and languages with fewer than `min_reference_words` words are excluded.
    """
    words_df = docs.filter(col("lang").isNotNull()).select(
        "lang", explode(_extract_words()).alias("word")
    )
    counts_df = materialize(words_df.groupBy("lang", "word").agg(count("*").alias("n")))
    class_counts_df = counts_df.select(
        "lang", "n", inline(array(struct(_count_character_classes(col("word")))))
    )
    class_sums = [
        F.sum(col("col1")[index] * col("n")) for index in range(_NUM_CLASS_BINS)
    ]
    totals_df = class_counts_df.groupBy("lang").agg(
        array(*class_sums).alias("class_counts"), F.sum("n").alias("total")
    )
    alphabetic_df = counts_df.filter(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    common_words_df = (
        top_per_group(alphabetic_df, "lang", [desc("n"), "word"], n_common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "n"))).alias("top"))
    )
    references = materialize(
        totals_df.filter(col("total") >= min_reference_words)
        .join(common_words_df, "lang", "left")
        .select(
            "lang",
            "class_counts",
            col("top.word").alias("common_words"),
            _append_remainder(col("top.n"), col("total")).alias("word_counts"),
        )
        .hint("rebalance")
    )
    discard(counts_df)
    return references


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and flags for each row of `docs` (`doc_id`, `text` and `lang`).

    Counts: `n_words`; `word_chars`, the code points in those words; `n_symbols`, occurrences of
    `#*$%&|<>`; `n_dup_lines`, the non-blank lines that duplicate an earlier line; and
    `n_repeat_words`, the words in five-word windows that occur at least twice. `base_failed`
    applies the base rules. `kept` also requires `char_distance` and `word_distance` to be null or
    within their `thresholds`. If the word distance from the declared language is too large, the
    minimum over that language and the largest languages is used.

    Null text is treated as empty and fails the base rules. A text whose language has no reference
    is compared with the pooled character counts of all languages, and has a null word distance.
    Duplicate rows produce duplicate results, and other columns are ignored.
    """
    class_sums = (
        coalesce(F.sum(col("class_counts")[index]), lit(0))
        for index in range(_NUM_CLASS_BINS)
    )
    pooled_counts = lit(list(references.agg(*class_sums).first())).cast("array<long>")
    top_languages_df = references.orderBy(
        _array_sum(col("word_counts")).desc(), "lang"
    ).limit(_SECOND_CHANCES)
    fallback_references = from_json(
        lit(json.dumps([row.asDict() for row in top_languages_df.collect()])),
        ArrayType(top_languages_df.schema),
    )
    text = coalesce("text", lit(""))

    def compute_word_distance(words: Column) -> Column:
        def distance_from(reference: Column) -> Column:
            counts = _count_common_words(words, reference["common_words"])
            return let(
                counts,
                lambda doc_counts: jensen_shannon_distance(
                    doc_counts, reference["word_counts"]
                ),
            )

        def apply_fallback(distance: Column) -> Column:
            min_distance = least(
                distance, array_min(transform(fallback_references, distance_from))
            )
            return when(
                distance > thresholds.max_word_distance, min_distance
            ).otherwise(distance)

        declared_lang_distance = let(
            struct("common_words", "word_counts"), distance_from
        )
        return when(
            F.size(words) >= thresholds.min_words_to_compare,
            let(declared_lang_distance, apply_fallback),
        )

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return struct(
            F.size(words).cast("long").alias("n_words"),
            length(regexp_replace(text, "[^#*$%&|<>]+", ""))
            .cast("long")
            .alias("n_symbols"),
            let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _count_character_classes(array_join(words, "")).alias("own_classes"),
            compute_word_distance(words).alias("word_distance"),
        )

    # `inline` is an optimiser barrier: without it, each use of a metric would recompute them all.
    metrics_df = (
        docs.select("doc_id", "text", "lang")
        .join(references, "lang", "left")
        .select(
            "doc_id",
            "class_counts",
            "word_counts",
            inline(array(let(_extract_words(), compute_metrics))),
        )
    )
    n_words = col("n_words")
    word_chars = _array_sum(col("own_classes"))
    char_distance = when(
        word_chars >= thresholds.min_chars_to_compare,
        jensen_shannon_distance(
            col("own_classes"), coalesce("class_counts", pooled_counts)
        ),
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_divergent = _exceeds_threshold(
        char_distance, thresholds.max_char_distance, lit(_NUM_CLASS_BINS), word_chars
    ) | _exceeds_threshold(
        col("word_distance"),
        thresholds.max_word_distance,
        F.size("word_counts"),
        n_words,
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        word_chars.alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_divergent).alias("kept"),
        char_distance.alias("char_distance"),
        "word_distance",
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the distance between histograms with the same bins; null if one is null or empty."""

    def normalise(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda n: transform(histogram, lambda x: try_divide(x, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalise(counts),
        normalise(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _exceeds_threshold(
    distance: Column, threshold: float, n_bins: Column, sample_size: Column
) -> Column:
    """Check whether the divergence exceeds the squared threshold plus expected sampling noise."""
    noise = try_divide(n_bins - 1, 8 * math.log(2) * sample_size)
    return coalesce(F.pow(distance, 2) > threshold**2 + noise, lit(False))


def _extract_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, n: acc + n)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda bin_counts: array_append(bin_counts, total - _array_sum(bin_counts)),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _count_character_classes(
    text: Column, patterns: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """Count the characters in each class.

    Classes are stripped one at a time, so only the first pattern scans the whole text.
    """
    if not patterns:
        return array(length(text).cast("long"))

    def build_counts(before: Column, after: Column) -> Column:
        class_count = array((length(before) - length(after)).cast("long"))
        return concat(class_count, _count_character_classes(after, patterns[1:]))

    return let(
        text,
        lambda before: let(
            regexp_replace(before, patterns[0], ""),
            lambda after: build_counts(before, after),
        ),
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    def count_occurrences(matches: Column) -> Column:
        return transform(
            common_words,
            lambda word: F.size(matches) - F.size(array_remove(matches, word)),
        )

    def filter_common_words(max_bytes: Column) -> Column:
        return F.filter(
            words,
            lambda w: (octet_length(w) <= max_bytes) & array_contains(common_words, w),
        )

    matches = let(
        array_max(transform(common_words, lambda w: octet_length(w))),
        filter_common_words,
    )
    return _append_remainder(let(matches, count_occurrences), F.size(words))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, comparing text only for windows with duplicate hashes."""

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

        return _array_sum(transform(starts, count_new_words))

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda window_hash, start: shiftleft(window_hash, 32) + start
        )
        candidates = transform(
            _keep_duplicates(keys, lambda key: shiftright(key, 32)), decode_window
        )
        starts = sort_array(
            _keep_duplicates(candidates, lambda window: window["text"])["start"]
        )
        return when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    hashes = let(transform(words, lambda word: xxhash64(word)), _hash_windows)
    return when(
        F.size(words) > _WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def _hash_windows(ones: Column) -> Column:
    """Build 5-gram hashes from the unigram hashes in `ones`, via bigram and 4-gram hashes."""

    def extend_hashes(prefixes: Column, prefix_words: int, suffixes: Column) -> Column:
        size = F.size(suffixes) - prefix_words
        return zip_with(
            F.slice(prefixes, 1, size),
            F.slice(suffixes, prefix_words + 1, size),
            lambda prefix, suffix: prefix.bitwiseXOR(shiftright(suffix, prefix_words)),
        )

    return extend_hashes(
        let(
            extend_hashes(ones, 1, ones),
            lambda bigrams: extend_hashes(bigrams, 2, bigrams),
        ),
        4,
        ones,
    )


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `values` with a duplicate `key`, which must be their leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            previous_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == previous_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)
