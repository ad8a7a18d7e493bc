"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs by at most one bit (Zhang et al., HmSearch, SSDBM 2013). Such segments match once that bit
is replaced by a wildcard, so an equi-join on the one-wildcard variants finds every close pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from clickstrata.llm.arrays import ranges
from clickstrata.llm.columns import unique_column_name
from clickstrata.llm.words import utf8_chunks
from clickstrata.operators.graphs import connected_components
from clickstrata.operators.joins import skew_safe_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize, stepwise

_SEED = 42

# Number of shingles unpacked into bits, or of pairs compared, per chunk.
_CHUNK_SIZE = 1 << 18


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each
    connected component is labelled with its minimum id. Null and blank texts have fingerprint 0
    and so form one group. Duplicate rows are preserved. A row with a null id is linked like any
    other, but never supplies the component id. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_component_min(fingerprints, "doc_id", max_distance).select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the minimum id is kept. A row with a null id is kept only if its group has no
    non-null id. Ties on id are broken by the hash of the text.
    """
    key_col = unique_column_name(docs, "row")
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text"))
    fingerprints = docs.select(row_key, fingerprint("text", shingle_words)).toDF(
        key_col, "fingerprint"
    )
    canonical = _with_component_min(fingerprints, key_col, max_distance).filter(
        col(key_col) == col("least")
    )
    counts = materialize(canonical.groupBy(key_col).count())

    def select_canonical(condition: Column) -> DataFrame:
        return docs.withColumn(key_col, row_key).join(
            counts.filter(condition), key_col, "left_semi"
        )

    # Only rows with duplicate keys need their texts shuffled again for deduplication.
    deduped = select_canonical(col("count") > 1).dropDuplicates([key_col])
    unique = select_canonical(col("count") == 1)
    return (
        unique if counts.filter("count > 1").isEmpty() else unique.union(deduped)
    ).drop(key_col)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`: the bitwise majority of its shingles' XXH64 hashes.

    A-Z is lowercased, and shingles are `shingle_words` words joined by a space, duplicates
    included. A shorter text is a single shingle, and a text with no words hashes to 0. Tied bits
    are set to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [
            _simhash(text, shingle_words)
            for chunk in utf8_chunks(texts)
            for text in chunk
        ]
        return pa.array(hashes, pa.int64())

    return simhash(text)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges (a, b) that link the distinct `fingerprint`s into near-duplicate groups.

    The edges give the same connected components as all pairs within `max_distance` would.

    Variants are built from distinct segment values, so each signature has at most one match and
    the join cannot be skewed. Fingerprints that share a value are split into blocks of about
    `block_size`. Block pairs (tiles) are verified in parallel and reduced to a spanning forest.

    All joins are sort-merge joins. Spark estimates the size of exploded rows from their source
    file, so it would otherwise broadcast the dozens of variants per value as a small table.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    segments = [
        part.tolist() for part in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]
    values = [col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments]
    exploded = fingerprints.select(
        "fingerprint", posexplode(array(*values)).alias("segment", "value")
    )
    counts = exploded.groupBy("segment", "value").count()
    sizes = materialize(counts.withColumn("blocks", ceil(col("count") / block_size)))
    postings = (
        exploded.join(sizes.hint("merge"), ["segment", "value"])
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(collect_list("fingerprint").alias("prints"))
    )

    exact_matches = sizes.filter("count > 1").select(
        "segment", "value", "blocks", "value", "blocks"
    )
    tiles = _join_one_bit_neighbours(sizes, segments).union(exact_matches)
    for side in "ab":
        block = explode(sequence(lit(0).cast("long"), col(f"{side}_blocks") - 1))
        tiles = tiles.withColumn(f"{side}_block", block)
    tiles = tiles.filter("a_value != b_value OR a_block <= b_block")
    for side in "ab":
        join_keys = ["segment", f"{side}_value", f"{side}_block"]
        tiles = tiles.join(postings.toDF(*join_keys, side).hint("merge"), join_keys)
    verify = partial(_build_spanning_forest, max_distance=max_distance)
    edges = materialize(tiles.select("a", "b").mapInArrow(verify, "a long, b long"))
    discard(sizes)
    return edges


def _with_component_min(
    fingerprints: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Add a `least` column with the minimum of `id_col` in each row's connected component.

    The joined tables are narrow but all grow with the corpus, so none is worth broadcasting.
    """
    with stepwise(fingerprints.sparkSession):
        fingerprints = materialize(fingerprints)
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("own"))
        )
        edges = link_fingerprints(distinct, max_distance)
        components = connected_components(edges).toDF("fingerprint", "component")
        discard(edges)
    components = components.hint("merge")
    members = components.join(distinct, "fingerprint")
    component_mins = members.groupBy("component").agg(F.min("own").alias("low"))
    member_labels = skew_safe_join(components, component_mins, "component")
    labels = distinct.join(member_labels.hint("merge"), "fingerprint", "left").select(
        "fingerprint", coalesce("low", "own").alias("least")
    )
    return skew_safe_join(fingerprints, labels.hint("merge"), "fingerprint")


def _join_one_bit_neighbours(sizes: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Pair segment values that differ only at the wildcard bit: 0 on side a and 1 on side b."""
    wildcards = array(
        *(array(*(_bit_mask([bit]) for bit in bits)) for bits in segments)
    )
    variants = sizes.withColumn("wildcard", explode(wildcards[col("segment")])).select(
        "segment",
        "wildcard",
        expr("value & ~wildcard").alias("rest"),
        "value",
        "blocks",
    )
    join_keys = ["segment", "wildcard", "rest"]
    bit_unset = variants.filter("value = rest").toDF(*join_keys, "a_value", "a_blocks")
    bit_set = variants.filter("value != rest").toDF(*join_keys, "b_value", "b_blocks")
    return bit_unset.join(bit_set.hint("merge"), join_keys).drop("wildcard", "rest")


def _bit_mask(bits: list[int]) -> Column:
    unsigned = np.uint64(sum(1 << bit for bit in bits))
    return lit(int(unsigned.view(np.int64))).cast("long")


def _simhash(text: bytes, shingle_words: int) -> int:
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalised + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK_SIZE):
        shingles = zip(
            starts[i : i + _CHUNK_SIZE].tolist(), ends[i : i + _CHUNK_SIZE].tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(normalised[a:b], _SEED) for a, b in shingles], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > len(starts), bitorder="little").view("<i8")[0]
    )


def _build_spanning_forest(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's `a` and `b` fingerprints and yield a spanning forest of the matches."""
    for batch in tiles:
        a, b = (side.flatten().to_numpy() for side in batch.columns)
        a_sizes, b_sizes = (side.value_lengths().to_numpy() for side in batch.columns)
        starts = np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        n_candidates = np.repeat(b_sizes, a_sizes)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_candidates) // _CHUNK_SIZE)) + 1
        )
        forest = np.empty((2, 0), np.int64)
        for rows in np.split(np.arange(len(a)), split_points):
            left = np.repeat(a[rows], n_candidates[rows])
            right = b[ranges(starts[rows], n_candidates[rows])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            forest = _link_to_component_min(
                np.hstack([forest, np.stack([left[is_match], right[is_match]])])
            )
        yield pa.record_batch(list(forest), ["a", "b"])


def _link_to_component_min(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_root = parent != np.arange(len(nodes))
    return np.stack([nodes[non_root], nodes[parent[non_root]]])
