"""Count pairwise item co-occurrences as a blockwise sparse matrix product."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def campaigns_per_user(clicks: DataFrame) -> DataFrame:
    """Collect each user's distinct `campaigns`, sorted. Repeat clicks do not grow the array."""
    campaigns = sort_array(collect_set("campaignId")).alias("campaigns")
    return clicks.dropna(subset="userId").groupBy("userId").agg(campaigns)


def count_cooccurrences(itemsets: DataFrame, items_column: str) -> DataFrame:
    """Count the itemsets containing each co-occurring pair `a` <= `b`, as `shared`.

    `items_column` must hold sorted arrays. Where `a` equals `b`, `shared` is the number of itemsets
    containing that item. Itemsets are never exploded into pairs: each task pre-aggregates one
    block at a time and emits only the non-zero partial counts.
    """
    partial_counts = itemsets.select(items_column).mapInArrow(
        _compute_block_products, "a string, b string, shared long"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _compute_block_products(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        itemsets = block.column(0)
        encoded = itemsets.flatten().dictionary_encode()
        items = encoded.dictionary
        codes = encoded.indices.to_numpy()
        sizes = itemsets.value_lengths().to_numpy()
        set_ends = np.repeat(np.cumsum(sizes), sizes)
        positions_by_item = np.split(np.argsort(codes), np.cumsum(np.bincount(codes)))
        for item, positions in zip(items, positions_by_item):
            counts = np.bincount(codes[index_ranges(positions, set_ends[positions])])
            paired_codes = np.flatnonzero(counts)
            columns = [
                pa.repeat(item, len(paired_codes)),
                items.take(paired_codes),
                counts[paired_codes],
            ]
            yield pa.record_batch(columns, names=["a", "b", "shared"])


def index_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges from `starts` to `ends` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
