"""Message passing between shards, using rows that each hold a few compressed NumPy arrays.

Shuffling one row per word pair would be dominated by per-row overhead. As in block-wise matrix
factorisation, entries with the same route are batched into a single row.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from io import BytesIO
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clickstrata.llm.arrays import is_run_start

_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int64(),
        "arrays": pa.binary(),
        "figures": pa.list_(pa.float64()),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


class ShardMessage(NamedTuple):
    """A payload of `arrays`, tagged with a `kind` and addressed to a `shard`.

    `figures` holds statistics to be summed across all shards.
    """

    kind: str
    shard: int
    arrays: Sequence[np.ndarray]
    figures: Sequence[float] = ()


Inbox = dict[str, list[ShardMessage]]


@dataclass(frozen=True)
class Post:
    """Radix router that moves entries between any two shards in `hops` shuffles.

    With a direct all-to-all exchange, messages would shrink as the corpus grows. Each hop instead
    resolves one digit of the destination, so a shard sends at most `base` messages per kind.
    """

    base: int
    hops: int

    @classmethod
    def among(cls, n_shards: int, fan_out: int) -> "Post":
        """Create a router for `n_shards` with the fewest hops that the `fan_out` limit allows."""
        hops = next(hops for hops in count(1) if fan_out**hops >= n_shards)
        min_base = math.floor(n_shards ** (1 / hops))
        return cls(
            next(base for base in count(min_base) if base**hops >= n_shards), hops
        )

    def send(
        self,
        kind: str,
        sender: int,
        destinations: np.ndarray,
        *columns: np.ndarray,
        hop: int = 0,
    ) -> Iterator[ShardMessage]:
        """Partition the entries of `columns` into messages for the next hop to their `destinations`.

        Each resolved digit is replaced by the sender's, so the final address identifies the sender.
        """
        stride = self.base**hop
        destinations = destinations.astype(np.int64)
        sender_digit = sender // stride % self.base
        digits = destinations // stride % self.base
        columns = destinations + (sender_digit - digits) * stride, *columns
        order = np.argsort(digits.astype(np.min_scalar_type(self.base)), kind="stable")
        group_starts = np.flatnonzero(is_run_start(digits[order]))
        for digit, indices in zip(
            digits[order[group_starts]].tolist(), np.split(order, group_starts[1:])
        ):
            yield ShardMessage(
                kind,
                sender + (digit - sender_digit) * stride,
                [column[indices] for column in columns],
            )

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Route messages from `send` through all hops but the last, which `map_shards` performs."""
        for hop in range(1, self.hops):
            messages = map_shards(partial(self._pass_on, hop), messages)
        return messages

    def _pass_on(self, hop: int, shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
        for kind, messages in inbox.items():
            yield from self.send(kind, shard, *_concat_arrays(messages), hop=hop)


def concat_by_sender(messages: list[ShardMessage]) -> list[np.ndarray]:
    """Concatenate the senders and columns of delivered `messages`, by sender and then send order."""
    columns = _concat_arrays(messages)
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def align_replies(
    request_shards: np.ndarray, replies: list[ShardMessage]
) -> list[np.ndarray]:
    """Return the reply columns in the order of the original requests to `request_shards`."""
    reply_indices = np.empty(len(request_shards), np.int64)
    reply_indices[np.argsort(request_shards, kind="stable")] = np.arange(
        len(request_shards)
    )
    return [column[reply_indices] for column in concat_by_sender(replies)[1:]]


def filter_by_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Return the messages of the given `kind`."""
    return messages.where(col("kind") == kind).select(*MESSAGE_SCHEMA.names)


def map_messages(
    func: Callable[[ShardMessage], Iterable[ShardMessage]], messages: DataFrame
) -> DataFrame:
    """Apply `func` to each message without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for message in _deserialize_messages(batch):
                yield from to_batches(func(message))

    return messages.mapInArrow(process_partition, MESSAGE_SCHEMA)


def map_shards(
    func: Callable[[int, Inbox], Iterable[ShardMessage]], *message_dfs: DataFrame
) -> DataFrame:
    """Run `apply_per_shard` with a `func` that returns messages."""

    def apply_and_serialize(shard: int, inbox: Inbox) -> pa.Table:
        return pa.Table.from_batches(to_batches(func(shard, inbox)), _ARROW_SCHEMA)

    return apply_per_shard(apply_and_serialize, MESSAGE_SCHEMA, *message_dfs)


def apply_per_shard(
    func: Callable[[int, Inbox], pa.Table],
    schema: StructType | str,
    *message_dfs: DataFrame,
) -> DataFrame:
    """Union `message_dfs` and call `func` once per shard with its messages grouped by kind."""

    def process_shard(rows: pa.Table) -> pa.Table:
        inbox = defaultdict(list)
        for message in _deserialize_messages(rows):
            inbox[message.kind].append(message)
        return func(rows["shard"][0].as_py(), inbox)

    return (
        reduce(DataFrame.unionByName, message_dfs)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def sum_statistics(messages: DataFrame, length: int) -> np.ndarray:
    """Sum `figures` element-wise across messages, each of which has `length` values or none."""
    sums = (f"coalesce(sum(get(figures, {i})), 0)" for i in range(length))
    return np.array(messages.selectExpr(*sums).first())


def to_batches(messages: Iterable[ShardMessage]) -> Iterator[pa.RecordBatch]:
    """Serialize `messages` into Arrow record batches, one row per message."""
    rows = (
        ShardMessage(
            kind, shard, _serialize_arrays(arrays), [*map(float, stats)]
        )._asdict()
        for kind, shard, arrays, stats in messages
    )
    return (
        pa.RecordBatch.from_pylist(list(batch), _ARROW_SCHEMA)
        for batch in batched(rows, 16)
    )


def _concat_arrays(messages: list[ShardMessage]) -> list[np.ndarray]:
    return [
        np.concatenate(parts)
        for parts in zip(*(message.arrays for message in messages))
    ]


def _serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Byte-shuffle each array (all first bytes, then all second bytes, etc.) and compress it.

    Hashes do not compress, so multiple hash arrays are encoded with a shared dictionary, which is
    stored last.
    """
    arrays = list(arrays)
    hash_indices = [i for i, array in enumerate(arrays) if array.dtype == np.uint64]
    encoded_indices = hash_indices if len(hash_indices) > 1 else []
    if encoded_indices:
        dictionary, codes = np.unique(
            [arrays[i] for i in encoded_indices], return_inverse=True
        )
        for i, array_codes in zip(encoded_indices, codes.astype(np.int32)):
            arrays[i] = array_codes
        arrays.append(dictionary)
    planes = (
        np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T for a in arrays
    )
    compressor = zstandard.ZstdCompressor(level=1)
    frames = [compressor.compress(plane.tobytes()) for plane in planes]
    metadata = [(array.dtype.str, len(frame)) for array, frame in zip(arrays, frames)]
    return b"".join([json.dumps([metadata, encoded_indices]).encode(), b"\n", *frames])


def _deserialize_arrays(data: bytes) -> list[np.ndarray]:
    stream = BytesIO(data)
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    metadata, encoded_indices = json.loads(stream.readline())
    for dtype, size in metadata:
        planes = np.frombuffer(decompressor.decompress(stream.read(size)), np.uint8)
        arrays.append(
            planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)
        )
    dictionary = arrays.pop() if encoded_indices else None
    return [
        dictionary[array] if i in encoded_indices else array
        for i, array in enumerate(arrays)
    ]


def _deserialize_messages(rows: pa.Table | pa.RecordBatch) -> Iterator[ShardMessage]:
    for i in range(len(rows)):
        (row,) = rows.slice(i, 1).to_pylist()
        yield ShardMessage(**row | {"arrays": _deserialize_arrays(row["arrays"])})
