"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute each text's compact windows under several hash functions. Drop windows whose MinHash
   occurs in no other document.
2. Use an interval join to find the intervals where windows of enough hash functions overlap.
3. Align each interval with the earliest one that has the same MinHashes, so a passage with
   n copies produces O(n) candidates rather than O(n^2).
4. Verify candidates by the exact Jaccard similarity of their shingles. Group subsequences that
   differ from the earliest interval by content, so that a false-positive source cannot mask an
   exact duplicate.
5. Compare intervals that may still contain duplicate words against all distinct earlier intervals
   with the same MinHashes, in size-bounded tiles, so that near duplicates are not masked either.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from clickstrata.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_group_ids,
    is_run_start,
)
from clickstrata.llm.compact_windows import (
    cartesian_windows,
    intersect_windows,
    merge_tied_windows,
    sliding_jaccard,
    hash_shingle_windows,
)
from clickstrata.llm.look_alikes import (
    MATCH_SCHEMA,
    SEGMENT_TYPE,
    find_additional_matches,
    extract_segments,
)
from clickstrata.llm.words import WORD, Hashed, hash_words, utf8_chunks
from clickstrata.operators.groups import with_group_aggregates
from clickstrata.operators.joins import skew_safe_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize, stepwise

# Composite keys that identify and order documents.
_DOC_KEY = ["doc_id", "digest"]
_SOURCE_KEY = ["source_id", "source_digest"]
_MIN_DOC_KEY = ["least_doc_id", "least_digest"]

# Start positions per block of shingles fetched for verification. Bounds row size for long documents.
_BLOCK_SIZE = 512

# Approximate number of shingles per tile when indexing the segments that share a signature.
_TILE_SHINGLES = 1 << 20

_POSITION_FIELDS = ("first", "last", "anchor")
_INTERVAL_TYPE = pa.struct(
    [("signature", pa.int64()), *((name, pa.int32()) for name in _POSITION_FIELDS)]
)
# `leads` is set on exactly one window per text and signature.
_WINDOW_TYPE = pa.struct(
    [*_INTERVAL_TYPE, ("function", pa.int8()), ("leads", pa.int8())]
)
_MATCH_TYPE = pa.struct(
    [("first", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())]
)
_COMPARISON_TYPE = pa.struct(
    {
        "matches": pa.list_(_MATCH_TYPE),
        "starts": pa.list_(pa.int64()),
        "sums": pa.list_(pa.int64()),
    }
)
_PASSAGE_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("first_word", "n_words", "start", "end")),
        ("similarity", pa.float64()),
        ("source_doc_ids", pa.list_(pa.int64())),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("passages", pa.list_(_PASSAGE_TYPE))]
)

# Shingle range `low` to `high` in a block. Candidate spans also record where the source span starts.
_SPAN_TYPE = pa.struct(
    [
        ("is_source", pa.bool_()),
        *(
            (name, pa.int64())
            for name in ("block", "low", "high", "source_block", "source_low")
        ),
        ("source_id", pa.int64()),
        ("source_digest", pa.int32()),
    ]
)
_EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int32(),
        "span": _SPAN_TYPE,
        "hashes": pa.binary(),
        "stretches": pa.list_(_INTERVAL_TYPE),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Matching:
    """Settings for near-duplicate matching.

    Subsequences of `min_words` words match if the Jaccard similarity of their shingles is at least
    `min_similarity`. They are compared if `agreeing` of their `hashes` MinHashes are equal. With
    the defaults, recall is 100% for exact duplicates and 97% for isolated subsequences right at
    the threshold.
    """

    shingle_words: int = 5
    min_words: int = 50
    min_similarity: float = 0.8
    hashes: int = 4
    agreeing: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a subsequence."""
        return self.min_words - self.shingle_words + 1


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that already occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(
    docs: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Deduplicate passages across documents.

    Returns one row per input row, with `doc_id`, the remaining `text`, `n_removed_words`,
    `source_doc_ids` and the removed `passages`.

    A passage is a run of overlapping matches against documents with lower ids that starts and ends
    with a shared shingle and has at least `min_words` words. It records its word range
    (`first_word`, `n_words`), its code point range in the original text (`start`, `end`) and the
    minimum `similarity` of its matches. First occurrences and repeats within a document are kept.

    Null, empty and short texts and rows without an id pass through unchanged. Duplicate rows count
    as one document and get the same result; different texts with the same id are ordered by hash.
    Other columns are ignored.
    """
    docs = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("digest"), "text"
    )
    docs_with_id = docs.where(col("doc_id").isNotNull())
    with stepwise(docs.sparkSession):
        intervals = _find_shared_intervals(docs_with_id, matching)
        aligned = _align_intervals(_assign_earliest_sources(intervals))
        discard(intervals)
        candidates = _build_candidates(aligned)
        excerpts = _extract_excerpts(
            docs_with_id, _build_spans(candidates, matching), aligned, matching
        )
        discard(aligned, candidates)
        initial_matches = _verify_candidates(excerpts, matching)
        regions = excerpts.where("shingles IS NOT NULL").select(
            *_DOC_KEY, "stretches", "shingles"
        )
        segments = _find_unresolved_segments(regions, initial_matches, matching)
        matches = _add_segment_matches(initial_matches, segments, regions, matching)
        discard(initial_matches, segments, excerpts)

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_matches(texts: pa.Array, match_lists: pa.Array) -> pa.Array:
        rows = zip(
            (text for chunk in utf8_chunks(texts) for text in chunk),
            match_lists.to_pylist(),
        )
        return pa.array(
            [
                doc_matches and _remove_passages(text, doc_matches, matching.min_words)
                for text, doc_matches in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    docs_without_id = docs.where(col("doc_id").isNull())
    joined = docs_with_id.join(matches, _DOC_KEY, "left").unionByName(
        docs_without_id, allowMissingColumns=True
    )
    matched_text = when(col("matches").isNotNull(), col("text"))
    passages = coalesce("cut.passages", array())
    n_removed = aggregate(
        passages["n_words"], lit(0).cast("long"), lambda total, n: total + n
    )
    source_ids = sort_array(array_distinct(flatten(passages["source_doc_ids"])))
    return joined.withColumn("cut", remove_matches(matched_text, "matches")).select(
        "doc_id",
        coalesce("cut.text", "text").alias("text"),
        n_removed.alias("n_removed_words"),
        source_ids.alias("source_doc_ids"),
        passages.alias("passages"),
    )


def _find_shared_intervals(docs: DataFrame, matching: Matching) -> DataFrame:
    """Find the intervals where enough compact windows shared with other documents overlap."""

    @arrow_udf(from_arrow_type(pa.list_(_WINDOW_TYPE)))
    def build_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            _compute_windows(chunk, matching) for chunk in utf8_chunks(texts)
        )

    @arrow_udf(from_arrow_type(pa.list_(_INTERVAL_TYPE)))
    def find_overlaps(window_lists: pa.Array) -> pa.Array:
        chunks = (
            window_lists.slice(start, 512)
            for start in range(0, max(len(window_lists), 1), 512)
        )
        return pa.concat_arrays(_compute_intervals(chunk, matching) for chunk in chunks)

    windows = materialize(
        docs.select(*_DOC_KEY, build_windows("text").alias("windows"))
    )
    exploded_windows = windows.select(*_DOC_KEY, inline("windows"))
    shared_windows = (
        with_group_aggregates(exploded_windows, "signature", texts=F.sum("leads"))
        .where("texts > 1")
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct(*_INTERVAL_TYPE.names, "function")).alias("windows"))
    )
    intervals = materialize(
        shared_windows.select(*_DOC_KEY, inline(find_overlaps("windows")))
    )
    discard(windows)
    return intervals


def _assign_earliest_sources(stretches: DataFrame) -> DataFrame:
    """Keep intervals that share a signature, and assign the earliest of each group as the source."""
    with_stats = with_group_aggregates(
        stretches,
        "signature",
        [*_DOC_KEY, "anchor"],
        tied=bool_or(col("last") > col("anchor")),
        holders=count("*"),
    )
    source_renames = dict(
        zip([*_MIN_DOC_KEY, "least_anchor"], [*_SOURCE_KEY, "source_anchor"])
    )
    return with_stats.where("holders > 1").withColumnsRenamed(source_renames)


def _align_intervals(stretches: DataFrame) -> DataFrame:
    """Align intervals with their sources and keep those flagged `candidate`, `crowded` or both.

    An interval is `crowded` if more than two intervals have its signature. When a signature recurs
    within a text, the alignment is ambiguous. The earliest document's own intervals then become
    candidates without a source, so that they can be matched by content.
    """
    is_later_doc = expr("doc_id != source_id OR digest != source_digest")
    shift = col("source_anchor") - col("anchor")
    aligned = stretches.select(
        *_DOC_KEY,
        *_INTERVAL_TYPE.names,
        *(when(is_later_doc, col(name)).alias(name) for name in _SOURCE_KEY),
        when(is_later_doc, shift).otherwise(0).alias("shift"),
        (is_later_doc | col("tied") | (shift != 0)).alias("candidate"),
        (col("holders") > 2).alias("crowded"),
    )
    return materialize(aligned.where("candidate OR crowded"))


def _build_candidates(aligned: DataFrame) -> DataFrame:
    """Build ranges of start positions, each within one document block and one source block."""
    candidates = aligned.where("candidate")
    for block_col, shift in (("block", lit(0)), ("source_block", col("shift"))):
        low, high = (
            floor((col(bound) + shift) / _BLOCK_SIZE) for bound in ("first", "last")
        )
        start = col(block_col) * _BLOCK_SIZE - shift
        candidates = candidates.withColumn(
            block_col, explode(sequence(low, high))
        ).withColumns(
            {
                "first": greatest("first", start),
                "last": least("last", start + _BLOCK_SIZE - 1),
            }
        )
    return materialize(
        candidates.groupBy(
            *_DOC_KEY, "block", *_SOURCE_KEY, "source_block", "shift"
        ).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _build_spans(candidates: DataFrame, matching: Matching) -> DataFrame:
    """Build one span per candidate and one per distinct source block."""
    size = col("last") - col("first") + matching.width
    low = pmod("first", lit(_BLOCK_SIZE))
    source_low = pmod(col("first") + col("shift"), lit(_BLOCK_SIZE))
    candidate_spans = candidates.withColumns(
        {
            "low": low,
            "high": low + size,
            "source_low": source_low,
            "is_source": lit(False),
        }
    )
    source_spans = (
        candidates.where("source_id IS NOT NULL")
        .groupBy(*_SOURCE_KEY, "source_block")
        .agg(F.min(source_low), F.max(source_low + size))
        .toDF(*_DOC_KEY, "block", "low", "high")
        .withColumn("is_source", lit(True))
    )
    return candidate_spans.unionByName(source_spans, allowMissingColumns=True)


def _extract_excerpts(
    docs: DataFrame, spans: DataFrame, aligned: DataFrame, matching: Matching
) -> DataFrame:
    """Extract all shingles needed for matching, so that it shuffles the texts only once.

    Each row holds either a span with its `own` or `source` shingles, or a document's region: its
    `crowded` intervals (`stretches`) and the `shingles` they cover.
    """
    crowded_intervals = aligned.where("crowded").select(
        *_DOC_KEY, struct(*_INTERVAL_TYPE.names).alias("stretch")
    )
    ranges_per_doc = (
        spans.select(*_DOC_KEY, struct(*_SPAN_TYPE.names).alias("span"))
        .unionByName(crowded_intervals, allowMissingColumns=True)
        .groupBy(*_DOC_KEY)
        .agg(
            collect_list("span").alias("spans"),
            collect_list("stretch").alias("stretches"),
        )
    )
    excerpts = (
        docs.join(ranges_per_doc, _DOC_KEY)
        .dropDuplicates(_DOC_KEY)
        .mapInArrow(
            partial(_iter_excerpt_batches, matching), from_arrow_schema(_EXCERPT_SCHEMA)
        )
    )
    # Separate columns let each side of a comparison prune the other side's shingles.
    candidate_hashes = when(~col("span.is_source"), col("hashes")).alias("own")
    source_hashes = when(col("span.is_source"), col("hashes")).alias("source")
    return materialize(
        excerpts.select(
            *_DOC_KEY,
            "span.*",
            candidate_hashes,
            source_hashes,
            "stretches",
            "shingles",
        )
    )


def _verify_candidates(excerpts: DataFrame, matching: Matching) -> DataFrame:
    """Return verified `matches` per document: words `first` to `end`, `similarity`, `source_id`."""

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare_spans(
        starts: pa.Array, candidate_runs: pa.Array, source_runs: pa.Array
    ) -> pa.Array:
        rows = zip(starts.to_pylist(), candidate_runs, source_runs.fill_null(b""))
        results = [
            _compare_shingle_runs(start, a.as_py(), b.as_py(), matching)
            for start, a, b in rows
        ]
        return pa.array(results, _COMPARISON_TYPE)

    join_keys = [*_SOURCE_KEY, "source_block"]
    sources = excerpts.where("is_source").select(*_DOC_KEY, "block", "low", "source")
    candidates = excerpts.where("NOT is_source").drop("source")
    pairs = candidates.join(
        sources.toDF(*join_keys, "omitted", "source"), join_keys, "left"
    )
    offset = col("source_low") - col("omitted")
    length = col("high") - col("low")
    source_hashes = substring("source", 8 * offset + 1, 8 * length)
    comparison = compare_spans(
        col("block") * _BLOCK_SIZE + col("low"), "own", source_hashes
    ).alias("verdict")
    comparisons = materialize(pairs.select(*_DOC_KEY, *_SOURCE_KEY, comparison))

    mismatches = comparisons.select(
        *_DOC_KEY, inline(arrays_zip("verdict.starts", "verdict.sums"))
    )
    content_matches = with_group_aggregates(mismatches, "sums", _DOC_KEY).select(
        *_DOC_KEY, *_MIN_DOC_KEY, "starts", col("starts") + matching.min_words, lit(1.0)
    )
    matches = materialize(
        comparisons.select(*_DOC_KEY, *_SOURCE_KEY, inline("verdict.matches"))
        .union(content_matches)
        .where("doc_id != source_id OR digest != source_digest")
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct(*_MATCH_TYPE.names, "source_id")).alias("matches"))
    )
    discard(comparisons)
    return matches


def _find_unresolved_segments(
    regions: DataFrame, matches: DataFrame, matching: Matching
) -> DataFrame:
    """Return the segments that may still gain a match, along with their potential sources.

    Resolved segments with the same signatures are deduplicated by content, keeping the earliest.

    A shingle is flagged only in its earliest document. Other documents can infer that it occurred
    before, so no join has to fan out to every occurrence.
    """
    fields = ["shingles", "new", "lone"]
    fields += [col("stretches")[name].alias(name) for name in _INTERVAL_TYPE.names]
    fields += [col("matches")[name].alias(f"match_{name}") for name in ("first", "end")]

    @arrow_udf(from_arrow_type(pa.list_(SEGMENT_TYPE)))
    def split_into_segments(docs: pa.Array) -> pa.Array:
        chunks = (docs.slice(start, 512) for start in range(0, len(docs), 512))
        segment_lists = (_extract_segments_per_doc(chunk, matching) for chunk in chunks)
        return pa.concat_arrays([pa.array([], pa.list_(SEGMENT_TYPE)), *segment_lists])

    doc_key = struct(*_DOC_KEY)
    occurrences = regions.select(*_DOC_KEY, explode("shingles").alias("shingle"))
    shingle_doc_ranges = occurrences.groupBy("shingle").agg(
        F.min(doc_key).alias("earliest"), F.max(doc_key).alias("latest")
    )
    first_seen_shingles = (
        shingle_doc_ranges.select(
            "earliest.*", "shingle", expr("earliest = latest").alias("alone")
        )
        .groupBy(*_DOC_KEY)
        .agg(
            collect_list("shingle").alias("new"),
            collect_list(when(col("alone"), col("shingle"))).alias("lone"),
        )
    )
    segments = materialize(
        regions.join(first_seen_shingles, _DOC_KEY, "left")
        .join(matches, _DOC_KEY, "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("new", "lone", "matches")}
        )
        .select(*_DOC_KEY, inline(split_into_segments(struct(*fields))))
    )
    unresolved = segments.where("uncovered IS NOT NULL")
    unresolved_signatures = unresolved.select("signature").distinct()
    resolved = (
        skew_safe_join(
            segments.where("uncovered IS NULL"), unresolved_signatures, "signature"
        )
        .groupBy("signature", "offset", "content")
        .agg(F.min(struct(*segments.columns)).alias("earliest"))
    )
    search_segments = materialize(unresolved.unionByName(resolved.select("earliest.*")))
    discard(segments)
    return search_segments


def _add_segment_matches(
    matches: DataFrame, segments: DataFrame, regions: DataFrame, matching: Matching
) -> DataFrame:
    """Extend `matches` with the matches found among `segments`.

    Each segment is indexed as a source in one tile of its signature. Unresolved segments probe all
    tiles of that signature.
    """

    def search_tiles(tiles: pa.Table) -> pa.Table:
        return find_additional_matches(tiles, matching)

    tile_counts = segments.groupBy("signature").agg(
        ceil(F.sum("size") / _TILE_SHINGLES).alias("tiles")
    )
    segments_per_doc = (
        skew_safe_join(segments, tile_counts, "signature")
        .groupBy(*_DOC_KEY)
        .agg(collect_list(struct(*SEGMENT_TYPE.names, "tiles")).alias("pieces"))
    )
    index_tile = pmod(xxhash64(*_DOC_KEY, "first"), col("tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    target_tiles = when(col("uncovered").isNull(), array(index_tile)).otherwise(
        all_tiles
    )
    # Most tiles hold only a few segments, so batch many tiles into each UDF call.
    n_calls = segments.count() // 1024 + 1
    additional_matches = (
        segments_per_doc.join(regions, _DOC_KEY)
        .select(*_DOC_KEY, "shingles", inline("pieces"))
        .withColumn("shingles", F.slice("shingles", col("at") + 1, col("size")))
        .withColumn("number", explode(target_tiles))
        .withColumns(
            {
                "listed": col("number") == index_tile,
                "tile": xxhash64("signature", "number"),
            }
        )
        .withColumn("call", pmod("tile", lit(n_calls)))
        .drop("signature", "content", "at", "tiles", "number")
        .groupBy("call")
        .applyInArrow(search_tiles, from_arrow_schema(MATCH_SCHEMA))
    )
    return materialize(
        matches.select(*_DOC_KEY, inline("matches"))
        .unionByName(additional_matches)
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct(*_MATCH_TYPE.names, "source_id")).alias("matches"))
    )


def _compute_windows(texts: list[bytes], matching: Matching) -> pa.Array:
    """Compute compact windows for all hash functions at once, using one copy of the texts for each."""
    shingles = hash_words(texts).ngrams(matching.shingle_words)
    seeds = np.arange(matching.hashes, dtype=np.uint64)
    values = np.concatenate([combine_hashes(shingles.hashes, seed) for seed in seeds])
    bounds = lengths_to_offsets(np.tile(np.diff(shingles.bounds), matching.hashes))
    windows = merge_tied_windows(
        values, bounds, cartesian_windows(values, bounds, matching.width)
    )
    function_ids, positions = np.divmod(windows, max(len(shingles.hashes), 1))
    signatures = values[windows[-1]]
    is_first = _flag_first_occurrences(
        signatures, shingles.bounds.searchsorted(positions[-1], "right")
    )
    columns = dict(
        zip(_WINDOW_TYPE.names, [signatures, *positions, function_ids[-1], is_first])
    )
    return _group_by_text(columns, shingles.bounds, _WINDOW_TYPE)


def _flag_first_occurrences(signatures: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return 1 for the first occurrence of each signature in each text, and 0 otherwise."""
    order = np.lexsort([signatures, texts])
    is_first = np.empty(len(texts), np.int64)
    is_first[order] = is_run_start(signatures[order]) | is_run_start(texts[order])
    return is_first


def _compute_intervals(window_lists: pa.Array, matching: Matching) -> pa.Array:
    """Intersect the windows of many texts at once by giving each text a disjoint position range."""
    bounds = np.arange(len(window_lists) + 1) << 32
    offsets = bounds[
        offsets_to_group_ids(
            lengths_to_offsets(window_lists.value_lengths().to_numpy())
        )
    ]
    names = window_lists.type.value_type.names
    windows = {name: window_lists.flatten().field(name).to_numpy() for name in names}
    windows |= {name: windows[name] + offsets for name in _POSITION_FIELDS}
    windows["signature"] = windows["signature"].view(np.uint64)
    return _group_by_text(
        intersect_windows(windows, matching.hashes, matching.agreeing),
        bounds,
        _INTERVAL_TYPE,
    )


def _group_by_text(
    columns: dict[str, np.ndarray], bounds: np.ndarray, kind: pa.StructType
) -> pa.Array:
    """Group rows into one list of structs per text in `bounds`, with text-relative positions."""
    order = np.argsort(columns["anchor"], kind="stable")
    list_offsets = np.searchsorted(columns["anchor"][order], bounds)
    text_offsets = bounds[offsets_to_group_ids(list_offsets)]
    columns = {name: column[order].view(np.int64) for name, column in columns.items()}
    columns |= {name: columns[name] - text_offsets for name in _POSITION_FIELDS}
    fields = [pa.array(columns[field.name], field.type) for field in kind]
    structs = pa.StructArray.from_arrays(fields, fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), structs)


def _extract_segments_per_doc(docs: pa.StructArray, matching: Matching) -> pa.Array:
    """Return one list of segments per document. Each field of `docs` must be a numeric list."""
    rows = [{} for _ in range(len(docs))]
    for name, lists in zip(docs.type.names, docs.flatten()):
        values = lists.flatten().to_numpy()
        for row, (start, end) in zip(
            rows, pairwise(lengths_to_offsets(lists.value_lengths().to_numpy()))
        ):
            row[name] = values[start:end]
    for row in rows:
        row["places"] = _get_shingle_positions(row["first"], row["last"], matching)
    columns = list(zip(*(extract_segments(row, matching) for row in rows)))
    fields = [
        pa.array(np.concatenate(parts), field.type)
        for parts, field in zip(columns, SEGMENT_TYPE)
    ]
    list_offsets = pa.array(
        lengths_to_offsets([len(part) for part in columns[0]]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, fields=list(SEGMENT_TYPE))
    )


def _iter_excerpt_batches(
    matching: Matching, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `_EXCERPT_SCHEMA` batches for documents with `text`, `spans` and `stretches` columns."""
    for batch in batches:
        offset = 0
        for chunk in utf8_chunks(batch["text"]):
            docs = batch.slice(offset, len(chunk))
            shingles = hash_words(chunk).ngrams(matching.shingle_words)
            tables = _extract_span_hashes(docs, shingles), _extract_regions(
                docs, shingles, matching
            )
            yield from pa.concat_tables(tables, promote_options="default").to_batches()
            offset += len(chunk)


def _extract_span_hashes(docs: pa.RecordBatch, shingles: Hashed) -> pa.Table:
    """Return one row per `span`, with the `hashes` of its shingles."""
    row_indices = docs["spans"].value_parent_indices()
    spans = docs["spans"].flatten()
    span_bounds = (spans.field(name).to_pylist() for name in ("block", "low", "high"))
    hashes = [
        shingles.of_text(row)[block * _BLOCK_SIZE :][low:high].tobytes()
        for row, block, low, high in zip(row_indices.to_pylist(), *span_bounds)
    ]
    columns = [
        *docs.select(_DOC_KEY).take(row_indices).columns,
        spans,
        pa.array(hashes, pa.binary()),
    ]
    return pa.table(columns, [*_DOC_KEY, "span", "hashes"])


def _extract_regions(
    docs: pa.RecordBatch, shingles: Hashed, matching: Matching
) -> pa.Table:
    """Return the documents that have intervals (`stretches`), with the `shingles` those cover."""
    row_indices = np.flatnonzero(docs["stretches"].value_lengths())
    regions = []
    for row in row_indices.tolist():
        intervals = docs["stretches"][row].values
        first, last = (intervals.field(bound).to_numpy() for bound in ("first", "last"))
        regions.append(
            shingles.of_text(row)[_get_shingle_positions(first, last, matching)].view(
                np.int64
            )
        )
    docs_with_intervals = pa.table(
        docs.select([*_DOC_KEY, "stretches"]).take(row_indices)
    )
    return docs_with_intervals.append_column(
        "shingles", pa.array(regions, pa.list_(pa.int64()))
    )


def _get_shingle_positions(
    first: np.ndarray, last: np.ndarray, matching: Matching
) -> np.ndarray:
    """Return the sorted shingle positions covered by subsequences starting from `first` to `last`."""
    end_counts = np.bincount(last + matching.width)
    return np.flatnonzero(
        (np.bincount(first, minlength=len(end_counts)) - end_counts).cumsum()
    )


def _compare_shingle_runs(
    first: int, own: bytes, source: bytes, matching: Matching
) -> dict:
    """Return the matches between two aligned shingle runs and the start positions where they differ."""
    a = np.frombuffer(own, np.uint64)
    b = np.frombuffer(source, np.uint64)
    trailing_words = matching.shingle_words - 1
    if own == source:
        return {
            "matches": [(first, first + len(a) + trailing_words, 1.0)],
            "starts": [],
            "sums": [],
        }
    window_hashes = hash_shingle_windows(a, matching.width)
    source_hashes = hash_shingle_windows(b, matching.width)
    is_equal = np.zeros(len(window_hashes), bool)
    is_equal[: len(source_hashes)] = (
        window_hashes[: len(source_hashes)] == source_hashes
    )
    similarity = is_equal.astype(float)
    if len(inexact := np.flatnonzero(~is_equal[: len(source_hashes)])):
        span = slice(inexact[0], inexact[-1] + matching.width)
        similarity[inexact[0] : inexact[-1] + 1] = sliding_jaccard(
            a[span], b[span], matching.width
        )

    matches = []
    is_similar = np.zeros(len(window_hashes) + 2, bool)
    is_similar[1:-1] = similarity >= matching.min_similarity
    edges = np.flatnonzero(is_similar[1:] != is_similar[:-1])
    for start, stop in edges.reshape(-1, 2).tolist():
        span = slice(start, stop + matching.width - 1)
        source_shingles, indexed_shingles = set(b[span].tolist()), enumerate(
            a[span].tolist(), first + start
        )
        shared_positions = [
            position
            for position, shingle in indexed_shingles
            if shingle in source_shingles
        ]
        matches.append(
            (
                shared_positions[0],
                shared_positions[-1] + trailing_words + 1,
                similarity[start:stop].min(),
            )
        )
    mismatches = np.flatnonzero(~is_equal)
    return {
        "matches": matches,
        "starts": first + mismatches,
        "sums": window_hashes[mismatches].view(np.int64),
    }


def _remove_passages(data: bytes, matches: list[dict], min_words: int) -> dict:
    """Merge overlapping `matches` into passages and remove those of at least `min_words` words."""
    text = data.decode(errors="replace")
    words = list(re.finditer(WORD, text))
    runs, max_end = [], -1
    for match in sorted(matches, key=lambda match: match["first"]):
        if match["first"] > max_end:
            runs.append([])
        runs[-1].append(match)
        max_end = max(max_end, match["end"])
    passages, retained_parts, cursor = [], [], 0
    for run in runs:
        first = run[0]["first"]
        end = max(match["end"] for match in run)
        if end - first >= min_words:
            start = words[first].start()
            retained_parts.append(text[cursor:start])
            cursor = words[end - 1].end()
            similarity = min(match["similarity"] for match in run)
            source_ids = sorted({match["source_id"] for match in run})
            passages.append((first, end - first, start, cursor, similarity, source_ids))
    return {"text": "".join([*retained_parts, text[cursor:]]), "passages": passages}
