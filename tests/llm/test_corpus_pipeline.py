"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    generate_prose,
    write_corpus,
)

QUESTION = generate_prose(1000, 20)

# Synthetic email address used as test PII.
ADDRESS = "jo.bloggs@example.org"


def test_each_stage_handles_its_target_rows_and_preserves_clean_documents(
    spark, tmp_path, ids_of
):
    junk_ids = set(range(0, 300, 5))
    rows = [
        (n, junk(n, 120) if n in junk_ids else generate_prose(n, 120))
        for n in range(300)
    ]
    rows += [(400, rows[1][1]), (401, f"{generate_prose(401, 90)} {QUESTION}")]
    rows += [(402, f"{generate_prose(402, 20_000)} {ADDRESS}"), *EDGE_CASE_ROWS]
    labels = [(n, int(n not in junk_ids), 0) for n in range(300)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )

    colliding_cols = dict.fromkeys(
        ["score", "fingerprint", "found", "kind", "shard"], lit("mine")
    )
    docs, outputs = (
        read_table(spark, data_dir, "documents").withColumns(colliding_cols),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        outputs.append(
            {
                row.doc_id: row
                for row in docs.filter("doc_id BETWEEN 0 AND 402").collect()
            }
        )
    clean_ids = set(range(300)) - junk_ids
    assert [by_id.keys() ^ clean_ids for by_id in outputs] == [
        {400, 401, 402},
        {401, 402},
        {402},
        {402},
    ]
    assert all(outputs[-1][n].text == rows[n][1] for n in clean_ids)
    pii_row = outputs[-1][402]
    assert ADDRESS not in pii_row.text and pii_row.n_chars == len(pii_row.text)

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    )
    assert sum(chunk.start == 0 for chunk in chunks) == docs.count()
    packed = b"".join(chunk.token_ids for chunk in chunks if chunk.doc_id == 402)
    assert np.frombuffer(packed, "<u4").tolist() == [*ids_of(pii_row.text), 0]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_near_duplicates_are_dropped_without_broadcasting_their_variants(
    spark, written_plans
):
    docs = documents(spark, [(n, generate_prose(n % 2, 30)) for n in range(4)])
    deduplicated = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1]
    (join_plan,) = (plan for plan in written_plans if "wildcard" in plan)
    assert "BroadcastExchange" not in join_plan
