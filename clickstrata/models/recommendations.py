"""Recommend campaigns using item-based collaborative filtering on click co-occurrence."""

import math
import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from clickstrata.operators.cooccurrence import (
    campaigns_per_user,
    count_cooccurrences,
    index_ranges,
)
from clickstrata.operators.picks import top_per_group
from clickstrata.sources.datasets import read_history
from clickstrata.sources.scratch import discard, materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The model is broadcast in blocks of candidates. These are the approximate targets per block for
# the number of non-zero affinities (32 MB) and the number of candidates.
BLOCK_CELLS = 4_000_000
BLOCK_CANDIDATES = 8_192

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 22

# Affinities are fixed-point integers (millionths), so scores do not depend on summation order.
_AFFINITY_SCALE = 1_000_000


def recommend(
    clicks: DataFrame, n: int = 5, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each user's top `n` unclicked campaigns, with the rank in `place`.

    The affinity of campaign A for campaign B is the fraction of A's users who also clicked B.
    A candidate's score is the sum of the affinities from the user's clicked campaigns. Ties,
    including those at a score of zero, are broken in favour of the larger audience.
    """
    histories = materialize(campaigns_per_user(clicks))
    cooccurrences = materialize(count_cooccurrences(histories, "campaigns"))
    is_diagonal = col("a") == col("b")
    audiences = (
        cooccurrences.filter(is_diagonal)
        .select("a", "shared")
        .toDF("campaignId", "audience")
    )
    pairs = cooccurrences.filter(~is_diagonal)
    affinity = (_AFFINITY_SCALE * col("shared") / col("audience")).cast("int")
    affinities = (
        pairs.union(pairs.select("b", "a", "shared"))
        .toDF("clicked", "campaignId", "shared")
        .join(audiences.withColumnRenamed("campaignId", "clicked"), "clicked")
        .select("clicked", "campaignId", affinity.alias("affinity"))
    )
    min_blocks = max(
        2 * cooccurrences.count() / block_cells, audiences.count() / BLOCK_CANDIDATES
    )
    n_blocks = max(1, math.ceil(min_blocks))
    block_id = pmod(xxhash64("campaignId"), lit(n_blocks))
    top_per_block = (
        _select_top_candidates(
            histories,
            affinities.filter(block_id == i),
            audiences.filter(block_id == i),
            n,
        )
        for i in range(n_blocks)
    )
    candidates = reduce(lambda acc, df: acc.union(df), top_per_block)
    discard(histories, cooccurrences)
    sort_order = [desc("score"), desc("audience"), "campaignId"]
    recommendations = top_per_group(candidates, "userId", sort_order, n)
    return recommendations.select("userId", "place", "campaignId")


def _select_top_candidates(
    histories: DataFrame, affinities: DataFrame, audiences: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` candidates in one block, broadcasting it to avoid a shuffle."""
    candidates = audiences.toArrow().sort_by(
        [("audience", "descending"), ("campaignId", "ascending")]
    )
    entries = affinities.toArrow().sort_by("clicked")
    row_counts = pc.value_counts(entries["clicked"])
    column_indices = pc.index_in(
        entries["campaignId"], candidates["campaignId"]
    ).to_numpy()
    # Row 0 of the CSR matrix is left empty for campaigns with no affinities in this block.
    row_offsets = np.cumsum([0, 0, *row_counts.field("counts").to_numpy()])
    matrix = (
        row_counts.field("values"),
        row_offsets,
        column_indices,
        entries["affinity"].to_numpy(),
    )
    broadcast_model = histories.sparkSession.sparkContext.broadcast(
        (candidates, matrix)
    )

    def rank_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(
            1, _MAX_SCORES_PER_BATCH // max(len(broadcast_model.value[0]), 1)
        )
        for users in batches:
            for start in range(0, len(users), chunk_size):
                yield from _select_top_unclicked(
                    users.slice(start, chunk_size), *broadcast_model.value, n
                )

    schema = "campaignId string, audience long, userId string, score long"
    top_candidates = materialize(histories.mapInArrow(rank_candidates, schema))
    broadcast_model.destroy()
    return top_candidates


def _select_top_unclicked(
    users: pa.RecordBatch, candidates: pa.Table, matrix: tuple, n: int
) -> Iterator[pa.RecordBatch]:
    row_campaigns, row_offsets, column_indices, affinities = matrix
    clicked = users["campaigns"].flatten()
    history_lengths = users["campaigns"].value_lengths().to_numpy()
    row_indices = pc.index_in(clicked, row_campaigns).fill_null(-1).to_numpy() + 1
    history_starts = np.cumsum(history_lengths) - history_lengths
    user_indices = np.arange(len(users))
    scores = np.zeros((len(users), len(candidates)), np.int64)
    for position in range(history_lengths.max(initial=0)):
        active_users = np.flatnonzero(history_lengths > position)
        starts, ends = (
            row_offsets[row_indices[history_starts[active_users] + position] + shift]
            for shift in (0, 1)
        )
        entry_indices = index_ranges(starts, ends)
        scores[
            np.repeat(active_users, ends - starts), column_indices[entry_indices]
        ] += affinities[entry_indices]
    clicked_columns = (
        pc.index_in(clicked, candidates["campaignId"]).fill_null(-1).to_numpy()
    )
    scores[
        np.repeat(user_indices, history_lengths)[clicked_columns >= 0],
        clicked_columns[clicked_columns >= 0],
    ] = -1

    for _ in range(min(n, len(candidates))):
        best_columns = scores.argmax(axis=1)
        selected = candidates.take(best_columns).append_column(
            "userId", users["userId"]
        )
        selected = selected.append_column(
            "score", pa.array(scores[user_indices, best_columns])
        )
        yield from selected.filter(scores[user_indices, best_columns] >= 0).to_batches()
        scores[user_indices, best_columns] = -1


def campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Recommend five new campaigns to each user, based on clicks before `cutoff`."""
    return recommend(read_history(spark, data_dir).filter(col("clickTS") < cutoff))
