"""Test SimHash grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from clickstrata.llm import simhash
from clickstrata.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_prose,
    split_on_whitespace,
    write_corpus,
)


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def hamming_distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def make_near_duplicates():
    words = generate_prose(1, 900).split()
    return [(40 - n, " ".join(words[: 900 - 3 * n])) for n in range(30)]


def test_components_match_all_pairs_reference(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicates(),
        (50, generate_prose(2, 30_000)),
        (51, "WORD"),
        (52, "two words"),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 3),
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in fingerprints if v in components[value] and i),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    result_df = simhash.simhash_components(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 4), (5, 512)])
def test_links_dense_fingerprint_clusters_without_emitting_all_pairs(
    spark, max_distance, block_size
):
    rng, values = random.Random(0), set()
    for bits in (range(64), range(28, 36), range(40, 64)):
        centre = rng.getrandbits(64)
        for _ in range(250):
            values.add(
                (centre ^ sum(1 << b for b in rng.sample(bits, rng.randint(1, 5))))
                - (1 << 63)
            )
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, block_size
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(values, edges) == reference_components(
        values, close_pairs
    )
    assert len(edges) < len(close_pairs) / 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (7, "A  row that\nhas no ID"), (8, "a row that has no id")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["fingerprint", "row_0", "count"], lit("x"))
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [-5, 7, 9001, 9004, 9005, 9006, 9007, 9007]
    assert_same_rows(
        deduplicated_df["doc_id", "fingerprint", "row_0"],
        [(i, "x", "x") for i in expected_ids],
    )


def test_empty_input_returns_no_components(spark, tmp_path):
    assert simhash.simhash_components(spark, write_corpus(tmp_path)).collect() == []


def test_fingerprint_tables_are_not_broadcast(spark, written_plans):
    groups_df = materialize(
        simhash.near_duplicate_groups(documents(spark, make_near_duplicates()))
    )
    assert groups_df.count() == 30
    assert any("Join" in plan for plan in written_plans)
    assert not any(
        "Broadcast" in plan for plan in written_plans if "fingerprint" in plan
    )
