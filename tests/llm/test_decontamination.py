"""Tests for automaton-based decontamination against a brute-force n-gram search."""

import pytest
from pyspark.sql.functions import lit

from clickstrata.llm import decontamination
from clickstrata.llm.decontamination import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.helpers import assert_same_rows, column, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    assert_matches_sql,
    documents,
    generate_prose,
    write_corpus,
)

QUESTION = generate_prose(1, 30)
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "A b, A"),
    (3, "?!"),
    (4, None),
    (5, "École"),
]
CONTAMINATED_ROWS = [
    (1, f"{generate_prose(2, 20_000)} {QUESTION.replace(' ', ' -- ')}"),
    (2, " ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12])),
    (4, "x" + " ".join(QUESTION.split()[3:13])),
    (5, "école"),
]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), BENCHMARK_OVERLAP_SQL, sample_dir
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([*EDGE_CASE_ROWS, *CONTAMINATED_ROWS], ITEMS), (EDGE_CASE_ROWS, []), ([], ITEMS)],
)
def test_matches_reference_sql_on_edge_cases_and_empty_tables(
    spark, tmp_path, rows, items
):
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=items)
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [("q1", "What is 2 + 2?", "It is four"), (None, "nameless item", None)]
    benchmark = make_df(spark, items, "item_id string, question string, answer string")
    text = "😀 Né…  -- WHAT is\n(2+2)? Well: it, is, four. Also a nameless item"
    (result,) = decontamination.find_benchmark_passages(
        documents(spark, [(1, text)]), benchmark, fields=["question", "answer"]
    ).collect()
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["WHAT is\n(2+2", "it, is, four", "nameless item"]
    assert (result.n_hit, result.item_ids) == (9, ["q1"])


def test_multiple_automata_give_same_result_as_single_automaton(spark):
    inputs = documents(spark, [*EDGE_CASE_ROWS, *CONTAMINATED_ROWS]), make_df(
        spark, ITEMS, SCHEMAS["benchmark"]
    )
    multi_pass_result = decontamination.find_benchmark_passages(
        *inputs, max_automaton_bytes=900
    )
    assert_same_rows(
        multi_pass_result, decontamination.find_benchmark_passages(*inputs)
    )


def test_items_sharing_an_ngram_are_split_across_automata(spark, monkeypatch):
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast_size(automaton):
        sizes.append(sum(len("".join(item_ids)) for _, item_ids in automaton.values()))
        return original_broadcast(automaton)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast_size)
    items = [(f"item-{number:03}", "True or false?") for number in range(100)]
    (result,) = decontamination.find_benchmark_passages(
        documents(spark, [(1, "Is it true or false")]),
        make_df(spark, items, "item_id string, text string"),
        max_automaton_bytes=500,
    ).collect()
    assert max(sizes) <= 500
    assert (result.n_hit, result.item_ids) == (3, [item_id for item_id, _ in items])


def test_drops_only_contaminated_rows_and_preserves_schema(spark):
    docs = documents(spark, [*CONTAMINATED_ROWS, (6, None)]).withColumn(
        "found_0", lit("mine")
    )
    clean_docs = decontamination.drop_contaminated(
        docs, make_df(spark, ITEMS, SCHEMAS["benchmark"])
    )
    assert column(clean_docs, "doc_id") == [3, 4, 5, 6]
    assert clean_docs.schema == docs.schema
