"""Benchmark contamination detection using an Aho-Corasick automaton.

The corpus and the benchmark use the same normalisation: A-Z is lowercased, and ASCII punctuation
and whitespace are word separators. The automaton holds every n-gram of the benchmark's questions
and answers, so each text is scanned once, in linear time and without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    lit,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from clickstrata.llm.columns import unique_column_name
from clickstrata.llm.words import utf8_chunks
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, NULL AS item_id, true AS is_doc, text FROM documents
    UNION ALL SELECT row_number() OVER (), NULL, item_id, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS MATERIALIZED (
    SELECT * EXCLUDE (words), len(words) AS n, unnest(range(len(words))) AS i, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY is_doc, row ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM placed
), windows AS (
    SELECT DISTINCT item_id, len(next) AS size, next AS passage
    FROM ahead WHERE NOT is_doc AND len(next) = least(n, 10)
), passages AS (
    SELECT row, size, i, next[:size] AS passage
    FROM ahead, (SELECT DISTINCT size FROM windows) WHERE is_doc
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row, item_id, unnest(range(i, i + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row) WHERE is_doc
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document come from the benchmark, and from which items."""
    matches_df = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each row of `docs`.

    `n_hit` counts the words covered by a matching benchmark n-gram; see `with_benchmark_matches`
    for the `options`. `spans` are the maximal runs of matched words, each with its `first_word`,
    `n_words` and the code point offsets `start` and `end` in the original text. `item_ids` are
    sorted lexicographically.

    Null and empty texts have no words, and duplicate rows produce duplicate results. Duplicate
    items count once; an item with a null id still matches but is omitted from `item_ids`. Other
    columns are ignored.
    """
    matches_df = with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, "found", **options
    )
    n_hit = aggregate(
        "found.spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return matches_df.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), "found.spans", "found.item_ids"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark n-gram, preserving all columns."""
    result_col = unique_column_name(docs, "found")
    scanned_df = with_benchmark_matches(docs, benchmark, result_col, **options)
    return scanned_df.where(size(f"{result_col}.spans") == 0).drop(result_col)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    result_col: str,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the struct column `result_col` with the benchmark matches in each `text`.

    Each of a benchmark item's `fields`, such as its question and answer, is split into n-grams
    of `window_words` words; a shorter field is a single n-gram. The automaton is broadcast, so it
    is capped at `max_automaton_bytes` of n-grams and item ids, and uses about fifty times that in
    memory. A larger benchmark is split across multiple automata, as are the items that share one
    n-gram if necessary. Each additional automaton costs one more pass.
    """
    items_df = benchmark.select(col("item_id").cast("string"), explode(array(*fields)))
    ngrams = (
        (item_id, ngram)
        for item_id, text in items_df.toLocalIterator()
        for ngram in _iter_ngrams(text or "", window_words)
    )
    scanned_df = docs.withColumn(
        result_col, lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    )
    materialized_dfs = []
    for pass_index, automaton in enumerate(
        _build_automata(ngrams, max_automaton_bytes)
    ):
        if pass_index:
            scanned_df = materialize(scanned_df)
            discard(*materialized_dfs)
            materialized_dfs = [scanned_df]
        scanned_df = scanned_df.withColumn(
            result_col, _build_scan_column(docs.sparkSession, automaton, result_col)
        )
    return scanned_df


def _normalise(text: bytes) -> str:
    """Return the normalised words of `text`, each surrounded by spaces, one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _iter_ngrams(text: str, window_words: int) -> Iterator[str]:
    words = _normalise(text.encode()).split(" ")[1:-1]
    for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
        yield f" {' '.join(words[start : start + window_words])} "


def _build_automata(
    ngrams: Iterable[tuple[str | None, str]], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automata that map each n-gram to its word count and item ids."""
    ids_by_ngram, size_bytes = defaultdict(set), 0
    for item_id, ngram in ngrams:
        if item_id in ids_by_ngram.get(ngram, ()):
            continue
        id_bytes = len((item_id or "").encode())
        if ids_by_ngram and size_bytes + id_bytes + len(ngram) > max_bytes:
            yield _build_automaton(ids_by_ngram)
            ids_by_ngram, size_bytes = defaultdict(set), 0
        size_bytes += id_bytes + (0 if ngram in ids_by_ngram else len(ngram))
        ids_by_ngram[ngram].add(item_id)
    yield _build_automaton(ids_by_ngram)


def _build_automaton(ids_by_ngram: dict[str, set[str | None]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _build_scan_column(
    spark: SparkSession, automaton: ahocorasick.Automaton, previous_col: str
) -> Column:
    automaton_bc = spark.sparkContext.broadcast(automaton)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        rows = zip(
            (text for chunk in utf8_chunks(texts) for text in chunk),
            previous_results.to_pylist(),
        )
        return pa.array(
            [_scan_text(automaton_bc.value, text, previous) for text, previous in rows],
            _SCAN_RESULT_TYPE,
        )

    # Mark as nondeterministic so the optimiser does not copy the scan into filters on its result.
    return scan.asNondeterministic()("text", previous_col)


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, previous: dict | None
) -> dict:
    """Scan `text` with `automaton` and merge the matches with the `previous` scan result."""
    previous = previous or {"spans": [], "item_ids": []}
    word_ranges = [
        (span["first_word"], span["first_word"] + span["n_words"])
        for span in previous["spans"]
    ]
    item_ids = set(previous["item_ids"])
    normalised = _normalise(text)
    char_offset = word_offset = 0
    for match_end, (n_words, matched_ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        word_offset += normalised.count(" ", char_offset, match_end)
        char_offset = match_end
        word_ranges.append((word_offset - n_words, word_offset))
        item_ids.update(matched_ids)
    spans = _to_original_spans(text, word_ranges) if word_ranges else []
    return {
        "n_words": normalised.count(" ") - 1,
        "spans": spans,
        "item_ids": sorted(item_ids),
    }


def _to_original_spans(
    text: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    word_spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    merged = []
    for start, end in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [
        (start, end - start, word_spans[start][0], word_spans[end - 1][1])
        for start, end in merged
    ]
