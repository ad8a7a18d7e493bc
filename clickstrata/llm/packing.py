"""Pack lexically similar documents together into training sequences.

Documents are partitioned into size-bounded shards by a MinHash of their words, so similar ones
tend to be co-located. Each shard has a BM25 inverted index that uses corpus-wide statistics. The
first document of a sequence is the seed query, and the top-scoring unused documents fill the
rest. The last of them is split at the sequence boundary and seeds the next sequence, so only the
last sequence of a shard is padded (based on Staniszewski et al., Structured Packing in LLM
Training, 2023).
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, xxhash64

from clickstrata.llm.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    ranges,
    is_run_start,
    count_values,
)
from clickstrata.llm.bpe import BpeEncoder, default_tokenizer_path
from clickstrata.llm.words import Hashed, hash_words, utf8_chunks
from clickstrata.sources.datasets import read_table

# Document frequencies and bytes per routing key are counted per hash bucket to bound memory use.
_TERM_BITS, _ROUTE_BITS = 18, 16

# Per-row overhead added to the text size. It limits the number of tiny documents in a shard.
_ROW_BYTES = 512

# BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of `length` tokens, with each document terminated by `end_id`.

    A seed's `query_terms` highest-weighted terms are used to search about `shard_bytes` of text.
    """

    length: int = 1024
    end_id: int = 0
    query_terms: int = 64
    shard_bytes: int = 6 << 20


@dataclass(frozen=True)
class CorpusStatistics:
    """IDF per term bucket, mean document length, and cumulative byte offsets per routing key."""

    idf: np.ndarray
    mean_words: float
    route_bounds: np.ndarray


class Bm25Index:
    """Inverted index for one shard, excluding terms that occur in only one of its documents."""

    def __init__(self, words: Hashed, corpus_stats: CorpusStatistics):
        lengths = np.diff(words.bounds)
        self._size = len(lengths)
        doc_bits = self._size.bit_length()
        keys, frequencies = count_values(
            words.hashes.view(np.int64) << doc_bits | offsets_to_group_ids(words.bounds)
        )
        is_term_start = is_run_start(keys >> doc_bits)
        is_shared = ~(is_term_start & np.roll(is_term_start, -1))
        keys = keys[is_shared]
        frequencies = frequencies[is_shared]
        is_term_start = is_term_start[is_shared]

        self._docs = (keys & ((1 << doc_bits) - 1)).astype(
            np.min_scalar_type(self._size)
        )
        self._terms = np.cumsum(is_term_start) - 1
        self._term_bounds = np.append(np.flatnonzero(is_term_start), len(keys))
        length_norm = _K1 * (1 - _B + _B * lengths / corpus_stats.mean_words)
        idf = corpus_stats.idf[(keys >> doc_bits) & ((1 << _TERM_BITS) - 1)]
        self._weights = (
            idf * frequencies * (_K1 + 1) / (frequencies + length_norm[self._docs])
        )
        self._by_doc = np.argsort(self._docs, kind="stable")
        self._doc_bounds = lengths_to_offsets(
            np.bincount(self._docs, minlength=self._size)
        )

    def search(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score for the highest-weighted terms of `seed_doc`."""
        seed_postings = self._by_doc[
            self._doc_bounds[seed_doc] : self._doc_bounds[seed_doc + 1]
        ]
        if len(seed_postings) > query_terms:
            seed_postings = seed_postings[
                np.argsort(-self._weights[seed_postings], kind="stable")[:query_terms]
            ]
        terms = self._terms[seed_postings]
        starts = self._term_bounds[terms]
        postings = ranges(starts, self._term_bounds[terms + 1] - starts)
        return np.bincount(self._docs[postings], self._weights[postings], self._size)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, as pieces with token ids and checksums."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs, BpeEncoder(spark, default_tokenizer_path()))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each piece in `training_sequences`, without the token ids."""
    return training_sequences(spark, data_dir).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` column that loaders can use to verify each piece's `token_ids`."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pack_documents(
    docs: DataFrame, encoder: BpeEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as
    little-endian uint32 `token_ids`. It is located at `offset` in sequence `sequence_id`.
    Sequences have no gaps; their ids are unique but not consecutive.

    A null or empty text is packed as just the end token. Duplicate rows are all packed, with or
    without an id. Score ties are broken by the lowest `doc_id`, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    broadcast_stats = docs.sparkSession.sparkContext.broadcast(
        astuple(compute_corpus_statistics(docs))
    )

    @arrow_udf("long")
    def assign_shard(texts: pa.Array, salts: pa.Array) -> pa.Array:
        # Routing keys map to consecutive byte ranges, which are range-partitioned into shards.
        # Salting spreads documents over their key's range, so a skewed key spans many shards.
        routing_keys = np.concatenate(
            [_compute_routing_keys(hash_words(chunk)) for chunk in utf8_chunks(texts)]
        )
        bounds = CorpusStatistics(*broadcast_stats.value).route_bounds
        starts = bounds[routing_keys]
        ends = bounds[routing_keys + 1]
        byte_offsets = starts + salts.to_numpy() % np.maximum(ends - starts, 1)
        return pa.array(byte_offsets // config.shard_bytes)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        corpus_stats = CorpusStatistics(*broadcast_stats.value)
        next_sequence_id = key[0].as_py() << 32
        for table in _iter_bounded_tables(batches, 2 * config.shard_bytes):
            pieces = _pack_shard(table, next_sequence_id, encoder, corpus_stats, config)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    sharded = docs.withColumn("shard", assign_shard("text", xxhash64("doc_id", "text")))
    return sharded.groupBy("shard").applyInArrow(pack_group, _PIECE_SCHEMA)


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Aggregate BM25 and routing statistics over all `docs` using one fixed-length count vector."""
    section_offsets = lengths_to_offsets([1 << _TERM_BITS, 1 << _ROUTE_BITS, 2])

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(section_offsets[-1], np.int64)
        doc_freqs, route_bytes, totals = np.split(counts, section_offsets[1:-1])
        for chunk in (
            chunk for batch in batches for chunk in utf8_chunks(batch["text"])
        ):
            words = hash_words(chunk)
            np.add.at(
                doc_freqs,
                count_values(words.text_buckets(_TERM_BITS))[0] & (len(doc_freqs) - 1),
                1,
            )
            np.add.at(
                route_bytes,
                _compute_routing_keys(words),
                [len(text) + _ROW_BYTES for text in chunk],
            )
            totals += len(chunk), len(words.hashes)
        slots = np.flatnonzero(counts)
        yield pa.record_batch([slots, counts[slots]], ["slot", "n"])

    partial_counts = docs.select("text").mapInArrow(
        compute_partial_counts, "slot long, n long"
    )
    slot_totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(section_offsets[-1], np.int64)
    counts[slot_totals["slot"].to_numpy()] = slot_totals["n"].to_numpy()
    doc_freqs, route_bytes, (n_docs, n_words) = np.split(counts, section_offsets[1:-1])
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf, max(n_words, 1) / max(n_docs, 1), lengths_to_offsets(route_bytes)
    )


def _compute_routing_keys(words: Hashed) -> np.ndarray:
    min_hashes = np.zeros(len(words.bounds) - 1, np.uint64)
    non_empty_docs = np.flatnonzero(np.diff(words.bounds))
    min_hashes[non_empty_docs] = np.minimum.reduceat(
        words.hashes, words.bounds[non_empty_docs]
    )
    return min_hashes.view(np.int64) & ((1 << _ROUTE_BITS) - 1)


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or several if rows with identical hashes make it oversized."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), 64):
            buffered.append(batch.slice(start, 64))
            buffered_bytes += buffered[-1].nbytes + len(buffered[-1]) * _ROW_BYTES
            if buffered_bytes > max_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_shard(
    shard: pa.Table,
    first_sequence_id: int,
    encoder: BpeEncoder,
    corpus_stats: CorpusStatistics,
    config: PackingConfig,
) -> pa.RecordBatch:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, hashes, n_words = [], [], []
    for chunk in utf8_chunks(shard["text"]):
        token_ids += [encoder.encode(text.decode(errors="replace")) for text in chunk]
        words = hash_words(chunk)
        hashes.append(words.hashes)
        n_words.append(np.diff(words.bounds))
    index = Bm25Index(
        Hashed(np.concatenate(hashes), lengths_to_offsets(np.concatenate(n_words))),
        corpus_stats,
    )
    doc_tokens = np.array([len(ids) + 1 for ids in token_ids])
    order = _greedy_order(index, doc_tokens.tolist(), config)

    end_token = np.array([config.end_id], np.uint32)
    stream = np.concatenate(
        [part for doc in order for part in (token_ids[doc], end_token)], dtype="<u4"
    )
    doc_bounds = lengths_to_offsets(doc_tokens[order])
    piece_bounds, _ = count_values(
        np.append(doc_bounds, np.arange(0, len(stream), config.length))
    )
    starts = piece_bounds[:-1]
    doc_positions = np.searchsorted(doc_bounds, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(stream),
    ]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].combine_chunks().take(order[doc_positions]),
            "start": starts - doc_bounds[doc_positions],
            "length": np.diff(piece_bounds),
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": doc_tokens[order[doc_positions]],
            "sequence_id": first_sequence_id + starts // config.length,
            "offset": starts % config.length,
        }
    )


def _greedy_order(
    index: Bm25Index, doc_tokens: list[int], config: PackingConfig
) -> np.ndarray:
    """Return the order in which to concatenate a shard's documents."""
    order = np.empty(len(doc_tokens), np.int64)
    scores, used_penalty = np.zeros((2, len(doc_tokens)))
    sequence_offset = 0
    for position in range(len(order)):
        order[position] = doc = int(scores.argmax())
        scores[doc] = used_penalty[doc] = -np.inf
        if sequence_offset == 0 or sequence_offset + doc_tokens[doc] > config.length:
            scores = index.search(doc, config.query_terms) + used_penalty
        sequence_offset = (sequence_offset + doc_tokens[doc]) % config.length
    return order
