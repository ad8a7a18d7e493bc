"""Tests for lossless sequence packing, and for retrieval against a reference BM25."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickstrata.llm.packing import (
    Bm25Index,
    PackingConfig,
    compute_corpus_statistics,
    pack_documents,
    packed_sequences,
)
from clickstrata.llm.words import hash_words
from clickstrata.sources.datasets import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, write_corpus


def collect_checked_sequences(chunks, sequence_length):
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert 0 < chunk.length <= sequence_length - chunk.offset
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


def make_topic_documents(n_docs, n_topics):
    def make_text(n):
        return " ".join(
            [
                generate_prose(n, 12),
                *(f"topic{n % n_topics}term{(n + k) % 9}" for k in range(5)),
            ]
        )

    return [(n, make_text(n)) for n in range(n_docs)]


def test_sample_documents_are_packed_losslessly_into_fewest_sequences(
    spark, sample_dir, ids_of
):
    docs = read_table(spark, sample_dir, "documents").collect()
    remaining_tokens = {row.doc_id: [*ids_of(row.text), 0] for row in docs}
    total_tokens = sum(map(len, remaining_tokens.values()))
    chunks = packed_sequences(spark, sample_dir).orderBy("start").collect()
    for chunk in chunks:
        ids = remaining_tokens[chunk.doc_id]
        assert chunk.doc_tokens - chunk.start == len(ids) >= chunk.length
        assert chunk.ids_crc32 == crc32(np.array(ids[: chunk.length], "<u4").tobytes())
        del ids[: chunk.length]
    assert not any(remaining_tokens.values())
    assert len(collect_checked_sequences(chunks, 1024)) == math.ceil(
        total_tokens / 1024
    )


def test_tokens_round_trip_for_edge_cases_and_many_duplicates(spark, encoder, ids_of):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(1, 20_000)),
        *[(2, "the same row")] * 300,
    ]
    rows += [(10 + n, "the same text") for n in range(300)]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["shard", "start"], lit("mine"))
    )
    chunks = pack_documents(
        docs, encoder, PackingConfig(length=16, shard_bytes=20_000)
    ).collect()
    collect_checked_sequences(chunks, 16)
    packed = Counter(
        (chunk.doc_id, *token)
        for chunk in chunks
        for token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    )
    assert packed == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 0])
    )
    assert (
        len(
            {
                chunk.sequence_id >> 32
                for chunk in chunks
                if chunk.doc_id in range(10, 310)
            }
        )
        > 5
    )


def test_packs_similar_documents_together_regardless_of_input_partitioning(
    spark, encoder
):
    rows = make_topic_documents(200, 10)
    config = PackingConfig(length=256)
    chunks = pack_documents(documents(spark, rows), encoder, config).collect()
    adjacent = [
        pair
        for sequence in collect_checked_sequences(chunks, 256)
        for pair in pairwise(sequence)
    ]
    assert sum(a.doc_id % 10 == b.doc_id % 10 for a, b in adjacent) > 0.8 * len(
        adjacent
    )
    assert_same_rows(
        pack_documents(documents(spark, rows[::-1], 1), encoder, config), chunks
    )


def test_index_scores_match_reference_bm25_with_corpus_wide_statistics(spark):
    rows = make_topic_documents(40, 4)
    term_freqs = [Counter(text.lower().split()) for _, text in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_len = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_len))
        )

    shard = hash_words([text.encode() for _, text in rows[:20]])
    scores = Bm25Index(shard, compute_corpus_statistics(documents(spark, rows))).search(
        0, query_terms=64
    )
    expected = [
        sum(score_term(term, tf) for term in term_freqs[0]) for tf in term_freqs[1:20]
    ]
    assert scores[1:].tolist() == pytest.approx(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, tmp_path, rows):
    chunks = packed_sequences(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(chunks, [(1, 0, 1, crc32(bytes(4)), 1, 0, 0)] * len(rows))
