"""Test the Pitman-Yor sampler against enumeration, and its scores against SQL and held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickstrata.llm import seating
from clickstrata.llm.parcels import Post, concat_by_sender
from clickstrata.llm.pitman_yor import (
    ADD_ONE_SCORES_SQL,
    SamplingConfig,
    language_model_scores,
    score_documents,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    ascii_lower,
    split_on_whitespace,
)

FAST_SAMPLING = SamplingConfig(burn_in=1, samples=1)


def enumerate_seatings(dishes, parent_probs, discount, strength, tables=()):
    """Yield every Chinese restaurant process seating for `dishes`, with its probability."""
    if not dishes:
        yield tables, 1.0
        return
    dish = dishes[0]
    n_customers = sum(size for _, size in tables)
    choices = [
        ((*tables, (dish, 1)), (strength + discount * len(tables)) * parent_probs[dish])
    ]
    for index, (table_dish, size) in enumerate(tables):
        if table_dish == dish:
            choices.append(
                (
                    (*tables[:index], (dish, size + 1), *tables[index + 1 :]),
                    size - discount,
                )
            )
    for next_tables, weight in choices:
        for final_tables, remaining_prob in enumerate_seatings(
            dishes[1:], parent_probs, discount, strength, next_tables
        ):
            yield final_tables, weight / (strength + n_customers) * remaining_prob


def test_gibbs_sampler_converges_to_chinese_restaurant_posterior():
    discount = 0.6
    strength = 1.5
    parent_probs = np.array([0.3, 0.1])
    customer_counts = np.array([4, 3])
    exact = Counter()
    for tables, probability in enumerate_seatings(
        [0, 0, 0, 0, 1, 1, 1], parent_probs, discount, strength
    ):
        exact[
            tuple(
                sum(table_dish == dish for table_dish, _ in tables) for dish in (0, 1)
            )
        ] += probability

    n_chains, rng = 40_000, np.random.default_rng(0)
    tables = np.ones((n_chains, 2), np.int64)
    for _ in range(8):
        rates = (
            seating.sample_rate_factors(tables.sum(axis=1), discount, strength, rng)[
                :, None
            ]
            * parent_probs
        )
        tables = seating.sample_table_counts(
            np.tile(customer_counts, n_chains), rates.ravel(), discount, rng
        )
        tables = tables.reshape(n_chains, 2)
    sampled = Counter(map(tuple, tables.tolist()))
    assert (
        sum(abs(sampled[key] / n_chains - exact[key] / exact.total()) for key in exact)
        < 0.02
    )


@pytest.mark.parametrize("rate", [0.01, 3, 100, 700, 50_000])
def test_table_counts_approximate_exact_mean_for_large_customer_counts(rate):
    log_weights = seating.log_stirling(600, 0.8)[600] + np.arange(601) * math.log(rate)
    expected_mean = np.average(
        np.arange(601), weights=np.exp(log_weights - log_weights.max())
    )
    samples = seating.sample_table_counts(
        np.full(5000, 600), np.full(5000, rate), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(expected_mean, rel=0.05)


@pytest.mark.parametrize(
    ("addresses", "hops"), [(1, 1), (4, 1), (5, 2), (27, 3), (50, 3)]
)
def test_routes_entries_to_shards_in_order_with_bounded_fan_out(addresses, hops):
    router = Post.among(addresses, fan_out=4)
    destinations = np.random.default_rng(0).integers(addresses, size=(addresses, 200))
    pending = {
        sender: [destinations[sender], np.arange(200)] for sender in range(addresses)
    }
    for hop in range(hops):
        inboxes = defaultdict(list)
        for shard, columns in pending.items():
            messages = list(router.send("kind", shard, *columns, hop=hop))
            assert len(messages) <= 4
            for message in messages:
                inboxes[message.shard].insert(0, message)
        pending = {shard: concat_by_sender(inbox) for shard, inbox in inboxes.items()}
    assert router.hops == hops
    for shard in range(addresses):
        np.testing.assert_array_equal(pending[shard], np.nonzero(destinations == shard))


def test_baseline_matches_sql_and_model_beats_it_on_held_out_text(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir)
    assert_matches_sql(scores, ADD_ONE_SCORES_SQL, sample_dir)
    model_score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.95 * base_score < model_score < 0


def test_sharded_training_gives_exact_counts_and_learns_word_order(spark):
    rng, cycle = random.Random(0), "abcde"

    def generate_random_walk(length):
        steps = np.cumsum([rng.choice([1] * 9 + [2]) for _ in range(length)])
        return " ".join(cycle[step % 5] for step in steps)

    train_rows = [(n, generate_random_walk(rng.randint(0, 12))) for n in range(300)] + [
        (300, generate_random_walk(5_000)),
        *EDGE_CASE_ROWS,
    ]
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_on_whitespace(ascii_lower(text)), " "]
    )
    words = [*counts.keys() - {" "}, "unknown"]
    held_out_texts = [
        "",
        "b c d e a",
        "b a e d c",
        "unknown unknown",
        *words,
        *(f"c {word}" for word in words),
    ]
    rows = [*train_rows, *((10_000 + n, text) for n, text in enumerate(held_out_texts))]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["held_out", "shard"], lit("mine"))
    )
    config = SamplingConfig(burn_in=1, samples=2, shard_tokens=1_500, fan_out=4)
    scores = score_documents(docs, col("doc_id") >= 10_000, config).collect()

    def make_expected_row(doc_id, text):
        token_counts = [
            counts[token] for token in [*split_on_whitespace(ascii_lower(text)), " "]
        ]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        return (
            doc_id,
            (doc_id or 0) >= 10_000,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    assert_same_rows(
        [row[:6] for row in scores], [make_expected_row(*row) for row in rows]
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )
    probs = {
        held_out_texts[row.doc_id - 10_000]: 10**row.score
        for row in scores
        if row.held_out
    }
    assert probs["b c d e a"] > 1e6 * probs["b a e d c"]
    assert probs[""] < sum(probs.values()) < 1


def test_score_matches_a_parent_seating_when_bigrams_are_unique(spark):
    rows = [(1, "a b"), (2, "b a"), (3, "a b c")]
    scores = score_documents(documents(spark, rows), col("doc_id") == 3, FAST_SAMPLING)
    # Six unique bigrams: three contexts with two tables, three parent dishes with two customers.
    (row,) = scores.filter("held_out").collect()
    candidates = []
    for extra_tables in np.ndindex(2, 2, 2):
        new_table_mass = (1 + 0.75 * (3 + sum(extra_tables))) / 4
        p_a, p_b, p_end = (
            (2 - 0.75 * (1 + extra) + new_table_mass) / 7 for extra in extra_tables
        )
        discount = 7 / 8
        strength = seating.STRENGTH_GRID[-1]
        discounted = (1 - discount) / (strength + 2)
        backoff = (strength + 2 * discount) / (strength + 2)
        candidates.append(
            math.log10(
                (discounted + backoff * p_a)
                * (discounted + backoff * p_b)
                * backoff
                * new_table_mass
                / 7
                * p_end
            )
        )
    assert any(
        row.score == pytest.approx(candidate, abs=1e-9) for candidate in candidates
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing was learnt")]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores = score_documents(documents(spark, rows), lit(True), FAST_SAMPLING)
    assert_same_rows(scores, [(1, True, 4, 0, 0, 0.0, 0.0, 1.0)] * len(rows))
