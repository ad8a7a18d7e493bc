"""Compare skew-aware operators with brute-force implementations on small random inputs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, format_string, lit, when

from clickstrata.operators import graphs, joins
from clickstrata.operators.cooccurrence import count_cooccurrences
from clickstrata.operators.graphs import connected_components, spread_marks
from clickstrata.operators.medians import lower_medians
from clickstrata.operators.offsets import find_offset_anomalies
from clickstrata.operators.overlaps import find_overlapping_pairs, find_similar_pairs
from clickstrata.operators.rings import find_overlap_components
from clickstrata.operators.throttle import aggregate_charged_clicks
from clickstrata.reports import fraud
from clickstrata.schemas import LOG_POSITION_SCHEMA
from clickstrata.sources.scratch import materialize, get_checkpoint_root
from tests.helpers import NOON, assert_same_rows, at, click, make_df, local_path
from tests.odd_tables import SCHEMAS, generate_edge_case_tables

SEEDS = range(2)


def random_sets(rng, num_sets=60, num_items=40):
    """Generate sets of widely varying size with skewed item frequencies, plus near-duplicates."""
    weights = [1 / (rank + 1) for rank in range(num_items)]
    sample_sizes = (rng.choice([2, 4, 6, 9, 60]) for _ in range(num_sets))
    sets = [
        set(rng.choices(range(num_items), weights, k=size)) for size in sample_sizes
    ]
    sets += [members | {rng.randrange(num_items)} for members in sets[:20]]
    return {f"o{index}": members for index, members in enumerate(sets)}


def make_sets_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(spark, rows, "owner string, item long")


@pytest.mark.parametrize("long_series", [10, 10_000])
@pytest.mark.parametrize("wait", [timedelta(minutes=1), timedelta(minutes=90)])
def test_throttling_matches_sequential_reference(spark, long_series, wait):
    rng = random.Random(0)
    clicks = []
    click_patterns = [
        ("dense", 3000, [0, 1, 7, 20]),
        ("mixed", 300, [0, 59, 60, 61, 4000]),
    ]
    for user, count, gaps in click_patterns:
        seconds = 10 * 3600
        for _ in range(count):
            seconds += rng.choice(gaps)
            revenue = rng.choice([0.5, 1.0, -2.0, math.nan, -math.inf])
            clicks.append(click(when=at(seconds), revenue=revenue, userId=user))
    clicks += [click(when=at(seconds), userId="brief") for seconds in (0, 40, 80)]
    clicks += [
        click(when=at(seconds), userId=None) for seconds in [0, 1, 1, *[30] * 20]
    ]

    expected = defaultdict(lambda: [0, 0.0, 0])
    last_charged = {}
    for row in sorted(
        clicks, key=lambda c: (c["clickTS"], math.isnan(c["revenue"]), c["revenue"])
    ):
        expected[row["clickDate"]][2] += 1
        cooldown_end = last_charged.get(row["userId"], at(days=-1)) + wait
        if row["userId"] is None or row["clickTS"] >= cooldown_end:
            last_charged[row["userId"]] = row["clickTS"]
            expected[row["clickDate"]][0] += 1
            expected[row["clickDate"]][1] += (
                row["revenue"] if math.isfinite(row["revenue"]) else 0
            )

    charged_df = aggregate_charged_clicks(make_df(spark, clicks), wait, long_series)
    totals_df = charged_df.groupBy("day").agg(
        F.sum("clicks"), F.sum("revenue"), F.sum("seen")
    )
    assert_same_rows(totals_df, [(day, *metrics) for day, metrics in expected.items()])


@pytest.mark.parametrize("block_bits", [0, 2, 4, 20])
def test_offset_anomalies_do_not_depend_on_block_boundaries(spark, block_bits):
    rng = random.Random(block_bits)
    rows, expected = [], []
    for partition in range(3):
        runs = [
            [rng.choice([0, 1, 1, 2, 3])] * rng.choice([1, 1, 2, 5, 40])
            for _ in range(60)
        ]
        counts = [1 + partition, *(count for run in runs for count in run), 2]
        rows += [
            ("t", partition, offset)
            for offset, n in enumerate(counts)
            for _ in range(n)
        ]
        for state, run in groupby(
            range(len(counts)), key=lambda offset: min(counts[offset], 2)
        ):
            offsets = list(run)
            if affected_count := sum(abs(counts[offset] - 1) for offset in offsets):
                kind = "repeated" if state else "missing"
                expected.append(
                    ("t", partition, offsets[0], offsets[-1], kind, affected_count)
                )
    assert_same_rows(
        find_offset_anomalies(make_df(spark, rows, LOG_POSITION_SCHEMA), block_bits),
        expected,
    )


def test_medians_are_exact_for_clustered_and_extreme_values(spark):
    rng = random.Random(0)
    groups = {
        f"close{n}": [1 + rng.random() * 1e-9 for _ in range(n)]
        for n in (1, 2, 3, 100, 101)
    }
    groups["wide"] = [10 ** rng.uniform(-300, 300) for _ in range(200)] + [5e-324]
    groups["repeats"] = [rng.choice([0.1, 0.2, 0.4]) for _ in range(200)]
    rows = [(group, value) for group, values in groups.items() for value in values]
    medians_df = lower_medians(make_df(spark, rows, "g string, v double"), "g", "v")
    assert_same_rows(
        medians_df, [(g, statistics.median_low(values)) for g, values in groups.items()]
    )


@pytest.mark.parametrize("at_least", [2, 3, 4])
def test_overlapping_pairs_match_brute_force_intersection(spark, at_least):
    sets = random_sets(random.Random(at_least))
    all_pairs = combinations(sorted(sets), 2)
    expected = [(a, b) for a, b in all_pairs if len(sets[a] & sets[b]) >= at_least]
    pairs_df = find_overlapping_pairs(make_sets_df(spark, sets), at_least)
    assert_same_rows(map(sorted, pairs_df.collect()), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    sets = random_sets(random.Random(threshold.denominator))
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= 3)
    scored_pairs = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in combinations(eligible_owners, 2)
    ]
    expected = [
        (a, b, float(score)) for a, b, score in scored_pairs if score >= threshold
    ]
    assert expected
    assert_same_rows(
        find_similar_pairs(make_sets_df(spark, sets), threshold, min_size=3), expected
    )


def test_cooccurrence_counts_are_summed_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sets = [sorted(map(str, items)) for items in random_sets(random.Random(0)).values()]
    expected = Counter((a, b) for items in sets for a in items for b in items if a <= b)
    counts_df = count_cooccurrences(
        make_df(spark, zip(sets), "items array<string>"), "items"
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_connected_components_on_chain_star_and_clique(spark):
    nodes = [f"n{index}" for index in range(400)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:390]
    clique = nodes[390:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star[1:]),
        *combinations(clique, 2),
    ]
    edges += [pair, pair]
    expected = [
        (node, min(component))
        for component in (chain, star, clique, pair)
        for node in component
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a string, b string")), expected
    )


@pytest.mark.parametrize("mass_crowd", [1, 15, 1000])
def test_overlap_components_do_not_depend_on_hot_key_threshold(spark, mass_crowd):
    sets = random_sets(random.Random(0))
    sets |= {f"far{n}": {100 + n, 101 + n, 102 + n, 103 + n} for n in range(5)}
    adjacency = {
        a: {b for b in sets if a != b and len(sets[a] & sets[b]) >= 3} for a in sets
    }
    expected = []
    for owner in filter(adjacency.get, sets):
        component = {owner}
        while frontier := set().union(*map(adjacency.get, component)) - component:
            component |= frontier
        expected.append((owner, min(component), len(component), len(adjacency[owner])))
    assert_same_rows(
        find_overlap_components(make_sets_df(spark, sets), 3, mass_crowd), expected
    )


def test_ring_detection_handles_hot_keys_without_enumerating_all_pairs(spark):
    users_df = spark.range(30_000).select(
        format_string("u%05d", "id").alias("userId"), "id"
    )
    shared_ads = when(col("id") < 20_000, lit(["x", "y", "z"])).otherwise(
        lit(["v", "w"])
    )
    # Each user also shares one ad with each adjacent user, so no two have identical ad sets.
    ad_id = explode(
        concat(shared_ads, array("id", col("id") + 1).cast("array<string>"))
    )
    clicks_df = users_df.select(
        "userId", ad_id.alias("adId"), lit(NOON).alias("clickTS")
    )
    expected_botnet = [("u00000", 20_000, 19_999, 20_000)]
    expected_chain = [("u20000", 10_000, 2, 9_998), ("u20000", 10_000, 1, 2)]
    rings_df = (
        fraud.find_rings(clicks_df).groupBy("ringId", "ringSize", "linkCount").count()
    )
    assert_same_rows(rings_df, expected_botnet + expected_chain)


@pytest.mark.parametrize("seed", SEEDS)
def test_repeat_k_core_matches_sequential_peeling(spark, seed):
    rng = random.Random(seed)
    pairs = [(f"{rng.randrange(40)}", f"{rng.randrange(40)}") for _ in range(190)]
    clicks = [
        click(event, userId=user, adId=ad) for user, ad in pairs for event in "ab"
    ]
    clicks += [click("copy", userId="0", adId=f"{ad}") for ad in range(40, 50)] * 2
    clicks += [
        click(event, userId=None, adId=f"{ad}") for ad in range(40) for event in "ab"
    ]

    edges = {(("user", user), ("ad", ad)) for user, ad in pairs}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        min_degree_node = min(degrees, key=degrees.get)
        if degrees[min_degree_node] >= 3:
            break
        edges = {edge for edge in edges if min_degree_node not in edge}
    expected = [(*node, degree) for node, degree in degrees.items()]
    assert_same_rows(fraud.find_repeat_k_core(make_df(spark, clicks)), expected)


def test_risk_propagation_matches_reference_after_ten_iterations(spark):
    rng = random.Random(0)
    tables = generate_edge_case_tables()
    clicks = tables["silver_history"][:25]
    node_ids = [f"u{index}" for index in range(30)]
    clicks += [
        click(userId=rng.choice(node_ids), adId=rng.choice(node_ids)) for _ in range(60)
    ]
    sorted_reviews = sorted(
        tables["bot_reviews"], key=lambda review: (review[2], review[0])
    )
    seed_scores = {
        user: float(is_bot)
        for _, user, _, is_bot in sorted_reviews
        if is_bot is not None
    }

    ads_by_user = defaultdict(set)
    users_by_ad = defaultdict(set)
    for user, ad in ((row["userId"], row["adId"]) for row in clicks):
        if user is not None and ad is not None:
            ads_by_user[user].add(ad)
            users_by_ad[ad].add(user)
    user_risk = {user: seed_scores.get(user, 0) for user in ads_by_user}
    for _ in range(10):
        ad_risk = {
            ad: statistics.fmean(map(user_risk.get, users_by_ad[ad]))
            for ad in users_by_ad
        }
        user_risk = {
            user: 0.2 * seed_scores.get(user, 0)
            + 0.8 * statistics.fmean(map(ad_risk.get, ads))
            for user, ads in ads_by_user.items()
        }
    assert len(set(user_risk.values())) > 10

    reviews_df = make_df(spark, tables["bot_reviews"], SCHEMAS["bot_reviews"])
    expected = [("user", *risk) for risk in user_risk.items()]
    expected += [("ad", *risk) for risk in ad_risk.items()]
    assert_same_rows(fraud.propagate_risk(make_df(spark, clicks), reviews_df), expected)


def test_risk_propagation_does_not_depend_on_hub_degree_threshold(spark):
    edges_df = make_sets_df(spark, random_sets(random.Random(0)))
    seeds_df = make_df(
        spark, [("o1",), ("o2",), ("o2",), ("stranger",)], "owner string"
    )
    without_hubs, with_hubs = (
        spread_marks(edges_df, seeds_df, 3, 0.2, hub_degree) for hub_degree in (1000, 4)
    )
    for without_hubs_df, with_hubs_df in zip(without_hubs, with_hubs):
        assert_same_rows(without_hubs_df, with_hubs_df)


def test_k_core_prunes_long_chain_in_few_iterations_and_leaves_one_checkpoint(
    spark, monkeypatch
):
    checkpoints = []

    def materialize_spy(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    existing_dirs = set(local_path(get_checkpoint_root(spark)).glob("*"))
    edges = [(0, 1), (1, 2), (2, 0), *pairwise(range(2, 300))]
    core_df = graphs.core_degrees(make_df(spark, edges, "a int, b int"), min_degree=2)
    assert_same_rows(core_df, [(0, 2), (1, 2), (2, 2)])
    assert len(checkpoints) < 20
    assert (
        len(set(local_path(get_checkpoint_root(spark)).glob("*")) - existing_dirs) == 1
    )


@pytest.mark.parametrize(("words", "most_suspects"), [(1, 1001), (1024, 110)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    values = [(None,), *((str(n),) for n in range(1000))]
    input_df, keys_df = (
        make_df(spark, rows, "key string") for rows in (values, values[:100] * 2)
    )
    candidates, unmatched = (
        df.collect() for df in joins.split_by_bloom_filter(input_df, keys_df, "key")
    )
    assert_same_rows(candidates + unmatched, values)
    assert set(values[:100]) <= set(candidates) and len(candidates) <= most_suspects
