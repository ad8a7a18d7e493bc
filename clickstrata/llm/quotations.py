"""Reconstruct chat conversations from email or forum messages by matching quoted text.

A line's quote level is its number of leading ">" markers. Passages are normalised to ignore line
wrapping, case and punctuation, then hashed. Each quoted passage is joined to the earliest message
in the same channel that contains it unquoted. A message's parent is the source of most of its
quoted text at the shallowest level with a match. If several messages contain a passage, priority
goes to those whose own quotes match the quotes nested beneath it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from clickstrata.llm.words import utf8_chunks
from clickstrata.operators.joins import skew_safe_join
from clickstrata.operators.picks import first_per_key
from clickstrata.sources.scratch import discard, materialize, stepwise

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_SENTENCE_END = re.compile(r"(?<=[.!?。])\s")

# Attribution lines that introduce a quote in English, French, German and Spanish email.
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|a écrit|schrieb.{0,100}|escribió) ?:"
)

_PASSAGE_TYPE = pa.struct(
    {
        "level": pa.int32(),
        "hash": pa.int64(),
        "n_words": pa.int64(),
        "below": pa.list_(pa.int64()),
    }
)
_PARSED_MESSAGE_TYPE = pa.struct(
    [("content", pa.string()), ("passages", pa.list_(_PASSAGE_TYPE))]
)


def link_messages(messages: DataFrame, min_sentence_words: int = 4) -> DataFrame:
    """Link `messages` (`message_id`, `channel`, `sent`, `role`, `text`) into threads.

    Each message gets its `content` with quotes removed, its `parent_id`, the thread's root id as
    `conversation_id`, its `depth` from the root, and a zero-based `position` ordered by depth,
    `sent` and id. A passage is a run of consecutive lines at one quote level, or a sentence of at
    least `min_sentence_words` words. If a parent is missing, deeper quotes link the message to
    its nearest available ancestor.

    A parent must sort earlier by `sent` (nulls first) and then by id, which prevents cycles.
    A message with no matched quotes, including a null or empty one, starts a new conversation.
    Null is treated as a channel of its own. Rows are deduplicated by id, keeping the earliest, and
    a null id is replaced by a hash of the row. Other columns are ignored.
    """

    @arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.array(
                [_parse_message(text, min_sentence_words) for text in chunk],
                _PARSED_MESSAGE_TYPE,
            )
            for chunk in utf8_chunks(texts)
        )

    columns = ["channel", "sent", "role", "text"]
    message_id = coalesce(col("message_id").cast("long"), xxhash64(*columns))
    with_ids = messages.select(message_id.alias("message_id"), *columns)
    deduped = first_per_key(with_ids, "message_id", ["sent"]).withColumn(
        "parsed", parse("text")
    )
    with stepwise(messages.sparkSession):
        parsed = materialize(deduped.select("message_id", *columns[:-1], "parsed.*"))
        parents = materialize(_find_parents(parsed))
        roots = _find_roots(parents)
        with_roots = parsed.select("message_id", "sent").join(
            roots, "message_id", "left"
        )
        positions = _with_positions(
            with_roots.withColumns(
                {
                    "conversation_id": coalesce("ancestor", "message_id"),
                    "depth": coalesce("depth", lit(0)),
                }
            )
        )
        discard(parents, roots)
    return parsed.join(positions.drop("sent"), "message_id").select(
        "conversation_id",
        "position",
        "message_id",
        "parent_id",
        "depth",
        *columns[:-1],
        "content",
    )


def to_conversations(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Group `link_messages` output into rows of `conversation_id`, `part` and ordered `messages`.

    Threads longer than `max_messages` are split into multiple parts to bound the row size.
    """
    message = struct("position", "message_id", "parent_id", "role", "content")
    part = expr(f"position DIV {max_messages:d}").alias("part")
    return linked_messages.groupBy("conversation_id", part).agg(
        count("*").alias("n_messages"),
        sort_array(collect_list(message)).alias("messages"),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    passages = parsed.select(
        struct("sent", "message_id").alias("message"), "channel", inline("passages")
    ).select("*", posexplode("below").alias("closeness", "context"))
    passages = passages.withColumn("key", xxhash64("channel", "hash", "context"))
    originals = (
        passages.where("level = 0")
        .groupBy("key")
        .agg(F.min("message").alias("original"))
    )
    candidates = (
        skew_safe_join(passages.where("level > 0"), originals, "key")
        .where("original < message")
        .groupBy("message.message_id", "level", "hash", "n_words")
        .agg(max_by("original", "closeness").alias("original"))
        .groupBy("message_id", "level", "original")
        .agg(F.sum("n_words").alias("n_words"))
    )
    best = F.max(struct(-col("level"), "n_words", "original"))
    return candidates.groupBy("message_id").agg(
        best["original"]["message_id"].alias("parent_id")
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's root `ancestor` and its `depth` by pointer jumping.

    Each iteration doubles the jump distance. Replies that have reached their root drop out of
    later iterations, so a single very deep thread does not cause them to be rewritten repeatedly.
    """
    pending = parents.withColumns(
        {
            "ancestor": col("parent_id"),
            "depth": lit(1).cast("long"),
            "rooted": lit(False),
        }
    )
    resolved, steps = pending.limit(0), []
    while not pending.isEmpty():
        pointers = pending.union(resolved).select(
            "message_id", "ancestor", "depth", "rooted"
        )
        next_hops = pointers.toDF("ancestor", "further", "more", "at_root")
        updated = pending.join(next_hops, "ancestor", "left").select(
            "message_id",
            "parent_id",
            coalesce("further", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("more", lit(0))).alias("depth"),
            coalesce("at_root", lit(True)).alias("rooted"),
        )
        steps.append(materialize(updated))
        resolved = resolved.union(steps[-1].where("rooted"))
        pending = steps[-1].where("NOT rooted")
    resolved = materialize(resolved.drop("rooted"))
    discard(*steps)
    return resolved


def _with_positions(messages: DataFrame) -> DataFrame:
    """Add each message's thread `position`. Range partitioning spreads huge threads over tasks."""
    sort_keys = ["conversation_id", "depth", "sent", "message_id"]
    ordered = materialize(
        messages.select(*sort_keys, "parent_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "slot": monotonically_increasing_id()}
        )
    )
    run_keys = ["conversation_id", "range"]
    runs = ordered.groupBy(*run_keys).agg(
        count("*").alias("size"), F.min("slot").alias("first")
    )
    running_window = Window.partitionBy("conversation_id").orderBy("range")
    preceding_rows = F.sum("size").over(running_window) - col("size")
    offsets = runs.select(*run_keys, (preceding_rows - col("first")).alias("offset"))
    return ordered.join(offsets, run_keys).withColumn(
        "position", col("slot") + col("offset")
    )


def _parse_message(data: bytes, min_sentence_words: int) -> dict:
    unquoted = []
    passages = {}
    parsed_lines = _parse_quote_levels(data.decode(errors="replace"))
    words_by_level = defaultdict(list)
    for level, lines in groupby(parsed_lines, lambda line: line[0]):
        block = "\n".join(text for _, text in lines)
        words_by_level[level] += re.findall(r"\w+", block.casefold()) if level else []
        if level == 0 and block.strip():
            unquoted.append(block.strip("\n").rstrip())
        for words in _normalised_passages(block, min_sentence_words):
            passages[level, _hash_words(words)] = len(words)
    contexts = _hash_contexts(words_by_level)
    passage_rows = [(*key, n, contexts.get(key[0], [0])) for key, n in passages.items()]
    return {"content": "\n\n".join(unquoted), "passages": passage_rows}


def _hash_contexts(words_by_level: dict[int, list[str]]) -> dict[int, list[int]]:
    """Hash each level's nested quotes, least specific first: none, the next level, all levels."""
    contexts = {}
    for level in sorted(
        (level for level in words_by_level if words_by_level[level]), reverse=True
    ):
        digest = _hash_words(words_by_level[level])
        nested = (
            [_hash_words([str(digest), str(contexts[level][-1])])]
            if level in contexts
            else []
        )
        contexts[level - 1] = [0, digest, *nested]
    return contexts


def _hash_words(words: list[str]) -> int:
    return xxh64_intdigest(" ".join(words).encode()) - (1 << 63)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and text, dropping attribution lines before a deeper quote."""
    lines, next_level = [], 0
    for line in reversed(re.split(r"\r?\n", text)):
        prefix = _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if not (next_level > level and _ATTRIBUTION.fullmatch(content.strip())):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return lines[::-1]


def _normalised_passages(block: str, min_sentence_words: int) -> Iterator[list[str]]:
    sentences = [
        re.findall(r"\w+", sentence)
        for sentence in _SENTENCE_END.split(block.casefold())
    ]
    yield from (words for words in sentences if len(words) >= min_sentence_words)
    if all_words := [word for words in sentences for word in words]:
        yield all_words
