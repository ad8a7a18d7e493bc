"""Tests for the quality classifier: held-out accuracy and the FTRL update rule."""

import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from clickstrata.llm.classifier import (
    NgramHasher,
    FtrlParams,
    quality_scores,
    train_classifier,
)
from clickstrata.sources.datasets import read_table
from tests.helpers import assert_same_rows, column, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    junk,
    generate_prose,
    write_corpus,
)

ROWS = [(n, junk(n, 120) if n % 5 == 0 else generate_prose(n, 120)) for n in range(400)]
LABELS = [(n, int(n % 5 != 0), 0) for n in range(400)]


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int")).alias("right")
    class_accuracies = column(
        scored.filter("held_out").groupBy("quality").agg(accuracy), "right"
    )
    assert len(class_accuracies) == 2 and min(class_accuracies) >= 0.9


def test_held_out_labels_and_edge_case_rows_do_not_affect_scores(
    spark, tmp_path_factory
):
    flipped = [(n, label ^ (crc32(b"%d" % n) % 3 == 1), 0) for n, label, _ in LABELS]
    rows = [*ROWS, *EDGE_CASE_ROWS, (500, generate_prose(0, 100_000))]
    baseline, perturbed = (
        quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
        ).collect()
        for tables in (
            {"documents": rows, "labels": LABELS},
            {
                "documents": rows[::-1],
                "labels": [*flipped * 2, (None, 0, 0), (9004, None, 0)],
            },
        )
    )
    assert_same_rows(perturbed, baseline)
    assert len(perturbed) == len(rows)
    for row in perturbed:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == (
            row.doc_id is not None and crc32(b"%d" % row.doc_id) % 3 == 1
        )


def test_sharded_training_on_capped_sample_yields_accurate_model(spark):
    docs = documents(spark, ROWS).withColumns(
        dict.fromkeys(["target", "shard", "quality"], lit(0))
    )
    labels = make_df(spark, LABELS[:300], SCHEMAS["labels"])
    model = train_classifier(
        docs, labels, "quality", max_examples=280, shard_examples=100
    )
    rejected = docs.filter((col("doc_id") >= 300) & (model.probability("text") < 0.5))
    assert column(rejected, "doc_id") == list(range(300, 400, 5))


def test_weights_match_reference_ftrl(spark):
    hasher = NgramHasher(bits=8)
    ftrl = FtrlParams(epochs=4)
    text = "one two, two three"
    _, buckets, values = hasher.extract([text.encode()])
    example = dict(zip(buckets.tolist(), values.tolist())) | {256: 1.0}
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    def predict():
        return 1 / (1 + math.exp(-sum(weight(i) * x for i, x in example.items())))

    for _ in range(ftrl.epochs):
        error = predict() - 1
        for i, x in example.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / ftrl.alpha
            z[i] += error * x - sigma * weight(i)
            n[i] += (error * x) ** 2

    docs = documents(spark, [(1, text)] * 2)
    labels = make_df(spark, [(1, 1, 0)], SCHEMAS["labels"])
    model = train_classifier(docs, labels, "quality", hasher, ftrl)
    np.testing.assert_allclose(
        model.weights, [weight(i) for i in range(257)], atol=1e-6
    )
    assert docs.select(model.probability("text")).first()[0] == pytest.approx(predict())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_scores_default_to_one_half_without_labels(spark, tmp_path, rows):
    scores = quality_scores(spark, write_corpus(tmp_path, documents=rows))
    assert column(scores, "score") == [0.5] * len(rows)
