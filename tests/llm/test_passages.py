"""Test compact windows and passage removal against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations, groupby, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from clickstrata.llm import compact_windows, passages
from clickstrata.llm.arrays import lengths_to_offsets, combine_hashes, ranges
from clickstrata.llm.compact_windows import (
    cartesian_windows,
    sliding_jaccard,
    window_jaccard,
)
from clickstrata.llm.passages import deduplicated_passages, remove_repeated_passages
from clickstrata.llm.words import hash_words
from clickstrata.sources.datasets import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_prose,
    split_on_whitespace,
    write_corpus,
)


def unique_words(prefix, count):
    return [f"{prefix}w{i}" for i in range(count)]


def make_shared_passage_rows():
    """Build documents that share passages, with a doc_id range for each test scenario."""

    def make_row(doc_id, words):
        prefix_words = unique_words(f"a{doc_id}", doc_id % 37)
        return doc_id, " ".join(
            [*prefix_words, *words, *unique_words(f"z{doc_id}", doc_id % 11)]
        )

    rows = [make_row(n, unique_words("crowd", 60)) for n in range(100, 200)]
    rows += [make_row(n, unique_words("short", 49)) for n in (200, 201)]
    rows.append(make_row(202, unique_words("inner", 70) * 2))
    for n in range(1000, 1120, 3):
        # The first document is a near miss: it has most of the passage, but too little to match.
        passage = unique_words(f"hidden{n}", 50)
        rows += [
            make_row(n, passage[:44]),
            make_row(n + 1, passage),
            make_row(n + 2, passage),
        ]
    for n in range(2000, 2200, 2):
        passage = unique_words(f"near{n}", 50)
        edit = ["changed"] if n % 4 else ["inserted", passage[25]]
        rows += [
            make_row(n, passage),
            make_row(n + 1, [*passage[:25], *edit, *passage[26:]]),
        ]
    prose = generate_prose(1, 6_000).split()
    rows += [
        make_row(3000, prose),
        make_row(3001, prose[700:]),
        make_row(3002, prose[:90] + prose[3000:3070]),
    ]
    rows += [
        make_row(3003, ["tick", "tock"] * 60),
        make_row(3004, ["tick", "tock"] * 40),
    ]
    for n in range(3100, 3140):
        rng = random.Random(n)
        word_runs = [
            word for word in rng.choices("xyz", k=8) for _ in range(rng.randint(10, 40))
        ]
        rows.append(make_row(n, word_runs))
    return [
        *rows,
        (4000, "😀 keep\n" + "\n\t".join(unique_words("CROWD", 60)) + "  this"),
    ]


ROWS = make_shared_passage_rows()


@pytest.fixture(scope="module")
def results(spark):
    rows = [*ROWS, *EDGE_CASE_ROWS, ROWS[0], ROWS[1], (None, ROWS[0][1])]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["digest", "matches"], lit("mine"))
    )
    return remove_repeated_passages(docs).collect()


def removed(results):
    return {
        row.doc_id: {
            n
            for p in row.passages
            for n in range(p.first_word, p.first_word + p.n_words)
        }
        for row in results
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_subsequence_maps_to_one_window_anchored_at_leftmost_minimum(texts, width):
    values = np.array([value for text in texts for value in text], np.uint64)
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = zip(*cartesian_windows(values, offsets, width))
    actual = [
        (start, anchor)
        for first, last, anchor in windows
        for start in range(first, last + 1)
    ]
    starts = [
        start for a, b in zip(offsets, offsets[1:]) for start in range(a, b - width + 1)
    ]
    assert actual == [
        (start, start + values[start : start + width].argmin()) for start in starts
    ]


def test_window_jaccard_matches_set_jaccard():
    a, b = (random.Random(seed).choices(range(12), k=30) for seed in (1, 2))
    sets = [
        (set(a[start : start + 8]), set(b[start : start + 8])) for start in range(23)
    ]
    actual = window_jaccard(np.array(a), np.array(b), np.arange(23), 8)
    assert actual.tolist() == [len(x & y) / len(x | y) for x, y in sets]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=6),
    st.integers(1, 6),
)
def test_sliding_jaccard_matches_window_jaccard(pairs, width):
    a, b = np.array(pairs, np.uint64).T
    expected = window_jaccard(a, b, np.arange(len(a) - width + 1), width)
    assert sliding_jaccard(a, b, width).tolist() == expected.tolist()


def test_cartesian_tree_scans_less_than_twice_the_input_size(monkeypatch):
    scan_counts = []

    def ranges_spy(starts, lengths):
        scan_counts.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr(compact_windows, "ranges", ranges_spy)
    values = combine_hashes(np.arange(20_000, dtype=np.uint64))
    cartesian_windows(values, lengths_to_offsets([len(values)]), 46)
    assert 0 < sum(scan_counts) < 2 * len(values)


def test_removes_all_exact_fifty_word_duplicates_despite_near_misses(results):
    removed_positions = removed(results)
    first_doc_ids = {}
    for doc_id, text in ROWS:
        words = split_on_whitespace(ascii_lower(text))
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert removed_positions[doc_id] >= set(range(start, start + 50))
    assert [len(removed_positions[n]) for n in (101, 1002, 3001, 3002, 3004)] == [
        60,
        50,
        5300,
        160,
        80,
    ]


def test_keeps_first_occurrences_short_repeats_and_within_document_repeats(results):
    removed_positions = removed(results)
    unchanged_ids = [
        100,
        200,
        201,
        202,
        3000,
        3003,
        *range(1000, 1120, 3),
        *range(1001, 1120, 3),
    ]
    assert not any(
        removed_positions[n] for n in [*unchanged_ids, *range(2000, 2200, 2)]
    )


def test_recall_is_high_at_similarity_threshold(results):
    duplicates = [
        row for row in results if row.doc_id in range(2001, 2200, 2) and row.passages
    ]
    assert len(duplicates) >= 90
    for row in duplicates:
        assert (
            row.source_doc_ids == [row.doc_id - 1]
            and 0.8 <= row.passages[0].similarity < 1
        )


def test_duplicates_reference_first_occurrence_and_keep_surrounding_text(results):
    duplicates = [row for row in results if row.doc_id in [*range(101, 200), 4000]]
    assert len(duplicates) == 101
    for row in duplicates:
        text, (passage,) = dict(ROWS)[row.doc_id], row.passages
        assert (row.source_doc_ids[0], row.n_removed_words) == (100, 60)
        assert set(row.source_doc_ids) <= set(range(100, min(row.doc_id, 200)))
        assert (
            row.text == text[: passage.start] + text[passage.end :]
            and "crowd" not in row.text
        )
    assert "😀 keep\n  this" in [row.text for row in duplicates]


def test_edge_case_rows_pass_through_unchanged(results):
    actual = [row for row in results if row.doc_id not in dict(ROWS)]
    assert_same_rows(
        actual, [(*row, 0, [], []) for row in [*EDGE_CASE_ROWS, (None, ROWS[0][1])]]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert deduplicated_passages(spark, write_corpus(tmp_path)).collect() == []


def test_sample_data_removals_match_brute_force_alignment(spark, sample_dir):
    texts = dict(read_table(spark, sample_dir, "documents")["doc_id", "text"].collect())
    shingles = {}
    inverted_index = defaultdict(list)
    expected = set()
    for doc_id in sorted(texts):
        words = split_on_whitespace(ascii_lower(texts[doc_id]))
        doc_shingles = shingles[doc_id] = [
            " ".join(words[pos : pos + 5]) for pos in range(len(words) - 4)
        ]
        alignments = {
            (start, source_id, start + source_pos - pos)
            for pos, shingle in enumerate(doc_shingles)
            for source_id, source_pos in inverted_index[shingle]
            for start in range(
                max(pos - 45, pos - source_pos, 0), min(pos, len(doc_shingles) - 46) + 1
            )
        }
        covered = set()
        for start, source_id, source_pos in alignments:
            a, b = doc_shingles[start : start + 46], set(
                shingles[source_id][source_pos : source_pos + 46]
            )
            if source_pos + 46 <= len(shingles[source_id]) and len(
                b & set(a)
            ) >= 0.8 * len(b | set(a)):
                shared_positions = [
                    pos for pos, shingle in enumerate(a, start) if shingle in b
                ]
                covered.update(range(shared_positions[0], shared_positions[-1] + 5))
        for is_covered, run in groupby(range(len(words)), covered.__contains__):
            if is_covered and len(run := list(run)) >= 50:
                expected.update((doc_id, pos) for pos in run)
        for shingle, pos in {
            shingle: pos for pos, shingle in reversed([*enumerate(doc_shingles)])
        }.items():
            inverted_index[shingle].append((doc_id, pos))

    removed_positions = removed(deduplicated_passages(spark, sample_dir).collect())
    actual = {
        (doc_id, pos)
        for doc_id, positions in removed_positions.items()
        for pos in positions
    }
    assert len(actual & expected) >= 0.99 * len(actual | expected) > 1000


def test_near_duplicate_removal_matches_brute_force_with_many_near_misses(
    spark, monkeypatch
):
    # Synthetic texts: near misses with two edits each, the original, and a copy with one edit.
    texts, expected = {}, defaultdict(set)
    for group in range(0, 1000, 100):
        original = unique_words(f"g{group}", 50)
        edits = [*((pos, pos + 6) for pos in range(0, 44, 2)), (), (25,)]
        for doc_id, positions in enumerate(edits, group):
            words = [
                f"x{doc_id}" if pos in positions else word
                for pos, word in enumerate(original)
            ]
            texts[doc_id] = words
    shingles = {
        n: [tuple(words[pos : pos + 5]) for pos in range(46)]
        for n, words in texts.items()
    }
    shingle_hashes = {
        n: hash_words([" ".join(words).encode()]).ngrams(5).hashes
        for n, words in texts.items()
    }
    minhashes = {
        n: {combine_hashes(hashes, np.uint64(seed)).min() for seed in range(4)}
        for n, hashes in shingle_hashes.items()
    }
    for source_id, doc_id in combinations(texts, 2):
        a = set(shingles[doc_id])
        b = set(shingles[source_id])
        if len(minhashes[source_id] & minhashes[doc_id]) >= 2 and len(
            a & b
        ) >= 0.8 * len(a | b):
            if {shingles[doc_id][0], shingles[doc_id][-1]} <= b:
                expected[doc_id] = set(range(50))
    assert len(expected) >= 9

    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    assert removed(remove_repeated_passages(docs).collect()) == {
        n: expected[n] for n in texts
    }
    monkeypatch.setattr(passages, "_TILE_SHINGLES", 200)
    assert removed(remove_repeated_passages(docs).collect()) == {
        n: expected[n] for n in texts
    }


def test_plan_joins_texts_once_and_aligns_without_joins(spark, settings, written_plans):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    remove_repeated_passages(documents(spark, ROWS[:3]))
    join_plans = [plan for plan in written_plans if "Join" in plan]
    assert sum("text#" in plan for plan in join_plans) == 1
    (alignment_plan,) = (plan for plan in written_plans if "holders#" in plan)
    assert "Join" not in alignment_plan
    (verification_plan,) = (plan for plan in join_plans if "verify(" in plan)
    assert verification_plan.count("Exchange") == 2
    assert not any("Broadcast" in plan for plan in join_plans)


def test_plan_shuffles_twice_by_signature_and_once_by_sums(
    spark, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    remove_repeated_passages(documents(spark, ROWS[:3]))
    plans_before_split = "".join(
        takewhile(lambda plan: "split(" not in plan, written_plans)
    )
    assert plans_before_split.count("Exchange hashpartitioning(signature#") == 2
    assert plans_before_split.count("Exchange hashpartitioning(sums#") == 1


def test_results_are_independent_of_hot_key_selection(spark, results, monkeypatch):
    def get_most_frequent_keys(df, key):
        return [
            row[key] for row in df.groupBy(key).count().orderBy(desc("count")).take(300)
        ]

    monkeypatch.setattr(
        "clickstrata.operators.groups._hot_keys", get_most_frequent_keys
    )
    docs = documents(
        spark, [*ROWS, *EDGE_CASE_ROWS, ROWS[0], ROWS[1], (None, ROWS[0][1])]
    )
    assert_same_rows(remove_repeated_passages(docs), results)


def test_each_text_has_one_leader_window_per_signature():
    repeated_text = " ".join(unique_words("inner", 200) * 2).encode()
    for windows in passages._compute_windows(
        [repeated_text, b"", repeated_text], passages.Matching()
    ).to_pylist():
        leader_signatures = [
            window["signature"] for window in windows if window["leads"]
        ]
        assert sorted(leader_signatures) == sorted(
            {window["signature"] for window in windows}
        )
    assert len(leader_signatures) < len(windows)


def test_finds_source_excerpts_among_null_and_duplicate_rows(spark):
    words = unique_words("source", 1200)
    parts = words, words[90:150], words[480:580], words[1130:]
    source, early, middle, late = map(" ".join, parts)
    excerpts = [(2, early), (2, early), (3, middle), (3, late)]
    unchanged = [(1, source), (1, source), (2, None), (3, ""), (None, early)]
    result_df = remove_repeated_passages(documents(spark, excerpts + unchanged))
    assert_same_rows(
        result_df.drop("passages"),
        [(doc_id, "", len(text.split()), [1]) for doc_id, text in excerpts]
        + [(*row, 0, []) for row in unchanged],
    )
