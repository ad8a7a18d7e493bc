"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document is split into leaves of a few pre-tokens, and two segment trees sum the leaves'
character and token counts. An edit locates the affected leaves in the character tree, re-encodes
only those, and updates their ancestors. The trees are stored in a column, so they can be
persisted with the documents between batches of edits. No shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

from clickstrata.llm.bpe import BpeEncoder
from clickstrata.llm.columns import unique_column_name
from clickstrata.llm.words import utf8_chunks

# A space or newline followed by non-whitespace always starts a pre-token, regardless of the
# preceding text. A leaf ends at the first such boundary after 96 characters.
_LEAF_PATTERN = re.compile(r".{96,}?(?=[ \n]\S)|.+", re.DOTALL)
_CONTEXT = 2

# Number of leaves by which an edited region may exceed its slots before the tree is rebuilt.
_SLACK = 3

_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))]
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _TREE_TYPE), ("n_reencoded", pa.int64())]
)


def count_tokens(docs: DataFrame, encoder: BpeEncoder) -> DataFrame:
    """Add `n_tokens` and `tree` for each `text`, overwriting existing columns with those names.

    Null and empty texts have zero tokens. All rows are preserved and counted independently.
    """

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.array(
                [PreTokenTree.of(text, encoder.encode).sums() for text in chunk],
                _TREE_TYPE,
            )
            for chunk in _iter_text_chunks(texts)
        )

    return _with_token_count(docs.withColumn("tree", build_trees("text")))


def apply_edits(
    docs: DataFrame, encoder: BpeEncoder, edits_column: str = "edits"
) -> DataFrame:
    """Apply edits to each document and update its `text`, `tree` and `n_tokens`.

    `docs` is the output of `count_tokens` or of this function. `edits_column` holds an array of
    (`start`, `end`, `replacement`) structs, applied in order. Positions are code point offsets
    into the result of the previous edit. `n_reencoded` is set to the number of re-encoded
    characters. All rows and other columns are preserved.

    Out-of-range positions are clamped to the text. An `end` that is null or before `start` means
    an insertion, and a null `replacement` means a deletion. Null arrays, null edits and edits with
    a null `start` are no-ops. A null text is treated as empty, and stays null unless the result
    is non-empty.
    """

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in _iter_text_chunks(texts):
            chunk_trees, chunk_edits = (
                array.slice(offset, len(chunk)).to_pylist() for array in (trees, edits)
            )
            rows = [
                _edit_text(*row, encoder.encode)
                for row in zip(chunk, chunk_trees, chunk_edits)
            ]
            results.append(pa.array(rows, _EDIT_RESULT_TYPE))
            offset += len(chunk)
        return pa.concat_arrays(results)

    result_column = unique_column_name(docs, "edited")
    result = col(result_column)
    edited = docs.withColumn(
        result_column, edit_batch("text", "tree", edits_column)
    ).withColumns(
        {
            "text": when(
                col("text").isNotNull() | (result["text"] != ""), result["text"]
            ),
            "tree": result["tree"],
            "n_reencoded": result["n_reencoded"],
        }
    )
    return _with_token_count(edited.drop(result_column))


class PreTokenTree:
    """Text leaves indexed by two array-backed segment trees. Node n has children 2n and 2n + 1."""

    def __init__(
        self, leaves: list[str], chars: list[int], tokens: list[int], encode: Callable
    ):
        self.leaves = leaves
        self.chars = chars
        self.tokens = tokens
        self._encode = encode

    @classmethod
    def of(cls, text: str, encode: Callable) -> "PreTokenTree":
        """Build a tree by encoding all of `text` once."""
        tree = cls([], [], [], encode)
        leaves = _LEAF_PATTERN.findall(text)
        tree._lay_out(leaves, [len(encode(leaf)) for leaf in leaves])
        return tree

    @classmethod
    def restored(cls, text: str, sums: dict, encode: Callable) -> "PreTokenTree":
        """Restore the tree for `text` from its stored `sums`, without re-encoding."""
        chars = sums["chars"]
        if chars[1] != len(text):
            raise ValueError("the text was changed after its tokens were counted")
        offsets = accumulate(chars[len(chars) // 2 :], initial=0)
        return cls(
            [text[a:b] for a, b in pairwise(offsets)], chars, sums["tokens"], encode
        )

    def sums(self) -> dict:
        """Return the character and token sums to persist alongside the text."""
        return {"chars": self.chars, "tokens": self.tokens}

    def replace(self, start: int, end: int, replacement: str) -> int:
        """Apply one edit and return the number of re-encoded characters.

        A leaf's start boundary depends on its first two characters, so an edit that touches them
        also re-encodes the previous leaf.
        """
        first_slot, offset = self._locate(start - _CONTEXT)
        last_slot, _ = self._locate(end - 1)
        old_region = "".join(self.leaves[first_slot : last_slot + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )
        leaves, n_slots = _LEAF_PATTERN.findall(new_region), last_slot + 1 - first_slot
        if len(leaves) <= n_slots + _SLACK:
            leaves = [*leaves[: n_slots - 1], "".join(leaves[n_slots - 1 :])]
            for slot, leaf in enumerate(
                leaves + [""] * (n_slots - len(leaves)), first_slot
            ):
                self._set(slot, leaf)
        else:
            token_counts = self.tokens[len(self.leaves) :]
            token_counts[first_slot : last_slot + 1] = [
                len(self._encode(leaf)) for leaf in leaves
            ]
            self.leaves[first_slot : last_slot + 1] = leaves
            self._lay_out(
                list(filter(None, self.leaves)), list(filter(None, token_counts))
            )
        return len(new_region)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the slot and start offset of the leaf containing the character at `position`."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self.leaves), offset

    def _set(self, slot: int, leaf: str) -> None:
        node = slot + len(self.leaves)
        char_delta = len(leaf) - self.chars[node]
        token_delta = len(self._encode(leaf)) - self.tokens[node]
        self.leaves[slot] = leaf
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _lay_out(self, leaves: list[str], token_counts: list[int]) -> None:
        padding = (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        self.leaves = leaves + [""] * padding
        self.chars = _build_sum_tree([len(leaf) for leaf in self.leaves])
        self.tokens = _build_sum_tree(token_counts + [0] * padding)


def _build_sum_tree(level: list[int]) -> list[int]:
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _edit_text(
    text: str, sums: dict, edits: list[dict | None] | None, encode: Callable
) -> dict:
    tree = (
        PreTokenTree.restored(text, sums, encode)
        if sums
        else PreTokenTree.of(text, encode)
    )
    n_reencoded = 0
    for edit in edits or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), tree.chars[1])
            end = min(max(edit["end"] or 0, start), tree.chars[1])
            n_reencoded += tree.replace(start, end, edit["replacement"] or "")
    return {
        "text": "".join(tree.leaves),
        "tree": tree.sums(),
        "n_reencoded": n_reencoded,
    }


def _iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    return (
        [text.decode(errors="replace") for text in chunk]
        for chunk in utf8_chunks(texts)
    )


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("tree.tokens")[1])
