"""Test incremental token counts against fully re-encoding the edited text."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickstrata.llm.bpe import BpeEncoder
from clickstrata.llm.token_counts import PreTokenTree, apply_edits, count_tokens
from clickstrata.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

PARTS = [
    *" \n\t\r\x1c\x85  'sta1é日😀.",
    "  ",
    "'ll",
    " word",
    "<|endoftext|>",
    "x" * 90,
]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)
EDITED_SCHEMA = "doc_id long, text string, edits array<struct<start:long,end:long,replacement:string>>"


@settings(deadline=None)
@given(text=TEXTS)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


@pytest.mark.parametrize("run", ["ab", " "])
def test_encodes_very_long_pre_tokens(encoder, ids_of, run):
    text = f"before {run * 100_000} after"
    assert encoder.encode(text).tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeEncoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("seed", range(8))
def test_tree_sums_stay_exact_after_random_edits(encoder, ids_of, seed):
    rng = random.Random(seed)
    text = "".join(rng.choices(PARTS, k=40 * seed))
    tree = PreTokenTree.of(text, encoder.encode)
    for _ in range(250):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 0, 1, 2, 5, 700]), len(text))
        replacement = "".join(rng.choices(PARTS, k=rng.choice([0, 1, 1, 2, 3, 90])))
        tree.replace(start, end, replacement)
        text = text[:start] + replacement + text[end:]
        assert "".join(tree.leaves) == text and tree.tokens[1] == len(ids_of(text))
    for sums in tree.sums().values():
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_materialized_trees_update_incrementally_across_edit_batches(
    spark, encoder, ids_of
):
    text = generate_prose(1, 50_000)
    df = count_tokens(
        make_df(
            spark, [(1, text, [(70_000, 70_003, "new 's"), (5, 5, " ")])], EDITED_SCHEMA
        ),
        encoder,
    )
    for _ in range(2):
        df = apply_edits(materialize(df), encoder)
        text = f"{text[:5]} {text[5:70_000]}new 's{text[70_003:]}"
    (row,) = df.collect()
    assert (row.text, row.n_tokens) == (text, len(ids_of(text)))
    assert 0 < row.n_reencoded < 500


def test_handles_null_and_out_of_range_edits(spark, encoder, ids_of):
    cases = [
        (None, None, None),
        (None, [(0, 9, None)], None),
        (None, [(3, 9, "grown")], "grown"),
        ("some text", [None, (None, 3, "ignored")], "some text"),
        ("some text", [(-4, 4, None), (99, None, "s"), (1, 0, "con")], " contexts"),
        ("some text", [(0, 99, "")], ""),
    ]
    df = make_df(
        spark, [(None, text, edits) for text, edits, _ in cases], EDITED_SCHEMA
    )
    conflicting_columns = dict.fromkeys(["tree", "n_tokens", "edited_0"], lit("mine"))
    edited_df = apply_edits(
        count_tokens(df.withColumns(conflicting_columns), encoder), encoder
    )
    expected = [
        (edited_text, len(ids_of(edited_text)), "mine") for *_, edited_text in cases
    ]
    assert_same_rows(edited_df["text", "n_tokens", "edited_0"], expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_counts_tokens_for_edge_case_rows_and_empty_input(spark, encoder, ids_of, rows):
    counts_df = count_tokens(documents(spark, rows), encoder)
    assert_same_rows(
        counts_df["doc_id", "n_tokens"], [(i, len(ids_of(text))) for i, text in rows]
    )
