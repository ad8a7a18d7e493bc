"""Tests for the quality rules against reference SQL, the distance formula and known examples."""

import math

import pytest
from pyspark.sql.functions import lit

from clickstrata.llm import divergence
from clickstrata.llm.divergence import BASE_COUNTS_SQL, language_divergence
from tests.helpers import make_df
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    junk,
    generate_prose,
    write_corpus,
)

REPEATS = [
    (1, "x x x x x", "en"),
    (2, "x x x x x x", "en"),
    (3, f"a b c d e {generate_prose(1, 40)} a b c d e", "en"),
    (4, f"a b c d e {generate_prose(1, 39)} a\nb c d e", None),
    (5, "<#> a|b $%&*\n<#> a|b $%&*\r\n<#> a|b $%&*\n \n ", "xx"),
    (
        6,
        " ".join(
            [generate_prose(2, 15_000), generate_prose(3, 30), generate_prose(2, 5_000)]
        ),
        "en",
    ),
]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        language_divergence(spark, sample_dir), BASE_COUNTS_SQL, sample_dir
    )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, *REPEATS], EDGE_CASE_ROWS, []])
def test_matches_reference_sql_on_edge_cases_and_empty_tables(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, documents=rows)
    results = language_divergence(spark, data_dir)
    assert_matches_sql(results, BASE_COUNTS_SQL, data_dir)
    assert results.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = [0.25, 0.75, 0], [0.2, 0.2, 0.6]
    expected = math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )
    pairs = [
        ([1, 3, 0], [2, 2, 6]),
        ([1, 2], [3, 6]),
        ([4, 0], [0, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    df = make_df(spark, pairs, "a array<long>, b array<long>")
    distances = df.select(divergence.jensen_shannon_distance(df.a, df.b)).collect()
    assert [row[0] for row in distances] == pytest.approx([expected, 0, 1, None, None])


def test_mislabelled_text_is_evaluated_against_its_actual_language(spark):
    def generate_foreign_text(seed):
        return " ".join(
            f"z{word}" for word in generate_prose(seed, 400).lower().split()
        )

    rows = [(n, generate_prose(n, 400), "en") for n in range(10)] + [
        (n, generate_foreign_text(n), "zz") for n in range(10)
    ]
    docs = documents(spark, [*rows, (99, generate_foreign_text(99), "en")])
    results = divergence.evaluate_documents(
        docs, divergence.build_language_references(docs)
    )
    assert results.filter("NOT kept OR word_distance IS NULL").isEmpty()


def test_rejects_divergent_texts_and_exempts_short_ones(spark, capsys):
    clean_rows = [(n, generate_prose(n, 60 + 5 * n), "en") for n in range(100)]
    junk_rows = [(100 + n, junk(n, 600), "en") for n in range(3)] + [
        (103, junk(0, 300), None)
    ]
    exempt_rows = [
        (104, junk(0, 12), "en"),
        (105, generate_prose(5, 300), None),
        (106, generate_prose(6, 300), "rare"),
    ]
    colliding_cols = dict.fromkeys(["word", "kept", "common_words"], lit(1))
    docs = documents(spark, [*clean_rows, *junk_rows, *exempt_rows]).withColumns(
        colliding_cols
    )
    references = divergence.build_language_references(docs)
    (reference,) = references.collect()
    assert (
        reference.lang == "en"
        and len(set(reference.common_words) & set(COMMON_WORDS)) >= 10
    )

    results = divergence.evaluate_documents(docs, references)
    by_id = {row.doc_id: row for row in results.collect()}
    assert sorted(n for n, row in by_id.items() if not row.kept) == [100, 101, 102, 103]
    assert not any(row.base_failed for row in by_id.values())
    assert (
        by_id[104].char_distance
        is by_id[105].word_distance
        is by_id[106].word_distance
        is None
    )
    results.explain()
    assert "Python" not in capsys.readouterr().out
