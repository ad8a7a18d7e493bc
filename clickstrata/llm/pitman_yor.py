"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

The model uses the Chinese restaurant process (CRP) representation. Each context word has its own
CRP, whose customers are the tokens that follow it. Each table counts as one customer in a shared
parent CRP, whose base distribution is uniform over the vocabulary plus one unknown word. Table
counts are sampled by blocked Gibbs sweeps with the parent probabilities held fixed, and a token's
probability is the mean of its predictive probabilities over the sweeps after burn-in.

Nothing is pruned or broadcast. Texts are partitioned into blocks, bigrams into bigram shards and
words into word shards, all of bounded size. Bigrams are partitioned by the hash of both words and
pre-aggregated per block, so neither frequent contexts nor frequent bigrams cause skew.
Blocks and shards store and exchange these kinds of messages:

    block            word hashes; tokens as indices into them; each text's length, split and id
    named            block to shard: distinct bigrams or words, with their training counts
    asked            shard state: the row index of each bigram or word that a block requested
    dishes           bigram shard state: customer counts and table count sums of repeated bigrams
    singles, tables  bigram shard to word shard: each word's table counts as context and as target
    words            word shard state: word counts, singleton bigram table counts, retained samples
    rates            word shard to bigram shard: per-word statistics for the next sweep
    of_pairs         bigram shard to block: final customer counts and table count sums
    of_words         word shard to block: final word counts and samples
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from clickstrata.llm import parcels
from clickstrata.llm.arrays import lengths_to_offsets, combine_hashes
from clickstrata.llm.columns import fold
from clickstrata.llm.parcels import (
    Inbox,
    ShardMessage,
    Post,
    filter_by_kind,
    map_messages,
    map_shards,
    concat_by_sender,
    align_replies,
    sum_statistics,
)
from clickstrata.llm.seating import (
    STRENGTH_GRID,
    sample_rate_factors,
    sample_table_counts,
    strength_log_likelihoods,
)
from clickstrata.llm.words import hash_words, utf8_chunks
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize, stepwise

# Hash of the end-of-text token, which is also the context of a text's first token.
_END_TOKEN = np.uint64(0)

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"

ADD_ONE_SCORES_SQL = r"""
WITH folded AS (
    SELECT row_number() OVER () AS row, doc_id, text,
        -- CRC-32 of the id's digits, a bit at a time.
        xor(4294967295, list_reduce(
            [4294967295] || flatten(
                [[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
        )) % 7 AS fold
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row, doc_id, coalesce(fold = 2, false) AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: discard `burn_in` sweeps, then average the next `samples` sweeps.

    The parent CRP has a fixed discount and strength. Each block or shard holds about
    `shard_tokens` tokens and sends at most `fan_out` messages of each kind. More
    `counting_passes` use less disk but take longer. Sampling is deterministic for a given `seed`.
    """

    burn_in: int = 2
    samples: int = 3
    parent_discount: float = 0.75
    parent_strength: float = 1.0
    shard_tokens: int = 1_500_000
    fan_out: int = 512
    counting_passes: int = 2
    seed: int = 0


@dataclass(frozen=True)
class _ShardLayout:
    """Shard count and message routing for the bigram and word shards."""

    count: int
    post: Post

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each word or bigram hash."""
        return (hashes % np.uint64(self.count)).astype(np.min_scalar_type(self.count))


@dataclass(frozen=True)
class _ChainState:
    """Global sampler state. `parents` holds the parent's customer and table totals per sweep."""

    sampling: SamplingConfig
    shards: _ShardLayout
    train_tokens: int
    vocabulary: int
    discount: float
    strength: float = 1.0
    parents: list[tuple[float, float]] = field(default_factory=list)

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return an RNG for `stream_key` in the current sweep, reproducible across task retries."""
        return np.random.default_rng(
            [self.sampling.seed, len(self.parents), *stream_key]
        )

    def parent_probability(
        self, customers: np.ndarray, tables: np.ndarray, sweep: int
    ) -> np.ndarray:
        """Return the parent's predictive probability for words with these counts after `sweep`."""
        discount = self.sampling.parent_discount
        strength = self.sampling.parent_strength
        total_customers, total_tables = self.parents[sweep]
        base_mass = (strength + discount * total_tables) / (self.vocabulary + 1)
        return (customers - discount * tables + base_mass) / (
            strength + total_customers
        )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=fold(7) == 2
    )


def score_documents(
    docs: DataFrame, held_out: Column, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Train on the rows of `docs` that are not `held_out`, and score every row.

    Tokens are the words, with A-Z lowercased, plus an end-of-text token. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus-wide
    `train_tokens`, `base_score` (log10 probability under an add-one unigram model), `score` (log10
    probability under this model) and `perplexity`.

    The context discount is estimated from the numbers of bigrams seen once and twice, and the
    context strength is fitted during burn-in. Null text is treated as empty and has only the
    end-of-text token; a null `held_out` is treated as false. Duplicate rows and rows with a null
    id are counted and scored like any other. With no training data, every score is 0. Other
    columns are ignored.
    """
    if (
        min(config.burn_in, config.samples, config.counting_passes, config.fan_out - 1)
        < 1
    ):
        raise ValueError(
            "sweeps and passes must be 1 or more, and the fan-out 2 or more"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    with stepwise(docs.sparkSession):
        raw_blocks = texts.mapInArrow(
            partial(_blocks, config.shard_tokens), parcels.MESSAGE_SCHEMA
        )
        blocks = materialize(
            raw_blocks.withColumn("shard", monotonically_increasing_id())
        )
        blocks, id_bound = _renumber_blocks(blocks)
        chain, replies = _run_sampler(blocks, id_bound, config)
    scores = parcels.apply_per_shard(
        partial(_score_block, chain), _SCORE_SCHEMA, blocks, replies
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(chain.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _renumber_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Compact Spark's sparse block ids. Return the blocks and an exclusive upper bound on ids."""
    partition_id = shiftright("shard", 33)
    row_idx = col("shard") % (1 << 33)
    n_partitions, max_rows = (
        1 + (x or 0) for x in blocks.agg(F.max(partition_id), F.max(row_idx)).first()
    )
    return (
        blocks.withColumn("shard", partition_id + n_partitions * row_idx),
        n_partitions * max_rows,
    )


def _run_sampler(
    blocks: DataFrame, id_bound: int, config: SamplingConfig
) -> tuple[_ChainState, DataFrame]:
    """Run the Gibbs sampler. Return its final state and each block's word and bigram statistics."""
    total_tokens, train_tokens = sum_statistics(blocks, 2)
    n_shards = max(1, math.ceil(total_tokens / config.shard_tokens))
    shards = _ShardLayout(n_shards, Post.among(max(n_shards, id_bound), config.fan_out))
    route = shards.post.delivered

    # Bigrams dominate the shuffle volume. Counting them for a subset of the shards in each pass
    # bounds disk usage.
    batches = []
    for pass_idx in range(min(config.counting_passes, n_shards)):
        requests = map_messages(
            partial(_emit_bigrams, shards, pass_idx, config.counting_passes), blocks
        )
        batches.append(
            _materialize_step(partial(_count_bigrams, shards), route(requests))
        )
    bigrams = reduce(DataFrame.unionByName, batches)
    requests = map_messages(partial(_emit_words, shards), blocks)
    words = _materialize_step(
        _count_words, route(requests.union(filter_by_kind(bigrams, "singles")))
    )
    n_once, n_twice = sum_statistics(filter_by_kind(bigrams, "dishes"), 2)
    (vocab_size,) = sum_statistics(filter_by_kind(words, "words"), 1)
    discount = min(max((n_once + 1) / (n_once + 2 * n_twice + 2), 0.05), 0.95)
    chain = _ChainState(config, shards, int(train_tokens), int(vocab_size), discount)

    def advance_state(state: DataFrame, step: partial, *inputs: DataFrame) -> DataFrame:
        next_state = _materialize_step(step, *inputs)
        if state is not bigrams and state is not words:
            discard(state)
        return next_state

    contexts, parent = bigrams, words
    for sweep in range(config.burn_in + config.samples + 1):
        if sweep:
            inputs = filter_by_kind(contexts, "dishes"), route(
                filter_by_kind(parent, "rates")
            )
            contexts = advance_state(
                contexts, partial(_resample_contexts, chain), *inputs
            )
        inputs = filter_by_kind(parent, "words"), route(
            filter_by_kind(contexts, "tables")
        )
        parent = advance_state(parent, partial(_resample_parent, chain), *inputs)
        customers, tables, *log_likelihoods = sum_statistics(
            filter_by_kind(parent, "words"), 2 + len(STRENGTH_GRID)
        )
        chain = replace(chain, parents=[*chain.parents, (customers, tables)])
        if sweep < config.burn_in:
            chain = replace(
                chain, strength=float(STRENGTH_GRID[np.argmax(log_likelihoods)])
            )

    bigram_stats = map_shards(
        partial(_send_bigram_stats, shards.post),
        filter_by_kind(contexts, "dishes"),
        filter_by_kind(bigrams, "asked"),
    )
    word_stats = map_shards(
        partial(_send_word_stats, shards.post),
        filter_by_kind(parent, "words"),
        filter_by_kind(words, "asked"),
    )
    replies = materialize(route(bigram_stats.union(word_stats)))
    discard(*batches, words, contexts, parent)
    return chain, replies


def _materialize_step(
    step: Callable[[int, Inbox], Iterator[ShardMessage]], *inputs: DataFrame
) -> DataFrame:
    return materialize(map_shards(step, *inputs), by="kind", rebalance=False)


def _blocks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack whole texts into blocks, each with its own dictionary of word hashes."""

    def build_block(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, lengths, held_out, ids, id_is_null = map(np.concatenate, zip(*parts))
        words, tokens = np.unique(hashes, return_inverse=True)
        # Assign small indices to frequent words for better compression.
        order = np.argsort(-np.bincount(tokens), kind="stable")
        tokens = np.argsort(order).astype(np.int32)[tokens]
        arrays = words[order], tokens, lengths, held_out, ids, id_is_null
        stats = len(tokens), lengths[~held_out].sum()
        return parcels.to_batches([ShardMessage("block", 0, arrays, stats)])

    parts, n_buffered = [], 0
    for batch in batches:
        metadata = [
            batch["held_out"],
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        ]
        metadata = [
            column.to_numpy(zero_copy_only=False, writable=True) for column in metadata
        ]
        for chunk in utf8_chunks(batch["text"]):
            words = hash_words(chunk)
            hashes = np.insert(words.hashes, words.bounds[1:], _END_TOKEN)
            parts.append(
                (
                    hashes,
                    np.diff(words.bounds) + 1,
                    *(column[: len(chunk)] for column in metadata),
                )
            )
            metadata = [column[len(chunk) :] for column in metadata]
            n_buffered += len(hashes)
            if n_buffered >= size:
                yield from build_block(parts)
                parts, n_buffered = [], 0
    if n_buffered:
        yield from build_block(parts)


def _extract_bigrams(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a block's distinct bigrams (context, target, hash) and each token's bigram index."""
    keys = np.roll(tokens, 1).astype(np.int64) << 32 | tokens
    keys, bigram_idx = np.unique(keys, return_inverse=True)
    contexts = (keys >> 32).astype(np.int32)
    targets = keys.astype(np.int32)
    return (
        contexts,
        targets,
        combine_hashes(words[contexts], words[targets]),
        bigram_idx,
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _emit_bigrams(
    shards: _ShardLayout, turn: int, turns: int, block: ShardMessage
) -> Iterator[ShardMessage]:
    words, tokens, lengths, held_out, *_ = block.arrays
    contexts, targets, hashes, bigram_idx = _extract_bigrams(words, tokens)
    counts = _sum_by_index(
        bigram_idx, np.repeat(~held_out, lengths), len(hashes)
    ).astype(np.int32)
    shard_ids = shards.of(hashes)
    in_pass = np.flatnonzero(shard_ids % turns == turn)
    columns = words[contexts[in_pass]], words[targets[in_pass]], counts[in_pass]
    return shards.post.send("named", block.shard, shard_ids[in_pass], *columns)


def _emit_words(shards: _ShardLayout, block: ShardMessage) -> Iterator[ShardMessage]:
    words, tokens, lengths, held_out, *_ = block.arrays
    counts = _sum_by_index(tokens, np.repeat(~held_out, lengths), len(words)).astype(
        np.int32
    )
    return shards.post.send("named", block.shard, shards.of(words), words, counts)


def _emit_table_counts(
    kind: str, shard: int, shards: _ShardLayout, *arrays: np.ndarray
) -> Iterator[ShardMessage]:
    """Send each word's table counts, as context and as target, to its word shard."""
    words, contexts, targets, tables = arrays
    context_tables, target_tables = (
        _sum_by_index(idx, tables, len(words)) for idx in (contexts, targets)
    )
    return shards.post.send(
        kind, shard, shards.of(words), words, context_tables, target_tables
    )


def _count_bigrams(
    shards: _ShardLayout, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    """Count a shard's bigrams. Singletons always have one table, so only the rest are stored."""
    senders, *word_hashes, counts = concat_by_sender(inbox.pop("named"))
    words, word_idx = np.unique(word_hashes, return_inverse=True)
    keys, bigram_idx = np.unique(word_idx[0] << 32 | word_idx[1], return_inverse=True)
    customers = _sum_by_index(bigram_idx, counts, len(keys))
    is_singleton = customers == 1
    is_repeated = customers > 1
    # Rows 0 and 1 of the final lookup are shared by all unseen and singleton bigrams, respectively.
    rows = np.where(is_repeated, 1 + np.cumsum(is_repeated), customers).astype(np.int32)
    yield ShardMessage("asked", shard, (senders, rows[bigram_idx]))

    def select_and_reindex(mask: np.ndarray) -> tuple[np.ndarray, ...]:
        pairs = np.stack([keys[mask] >> 32, keys[mask]]).astype(np.int32)
        used = np.bincount(pairs.ravel(), minlength=len(words)) > 0
        return words[used], *(np.cumsum(used, dtype=np.int32) - 1)[pairs]

    yield from _emit_table_counts(
        "singles",
        shard,
        shards,
        *select_and_reindex(is_singleton),
        customers[is_singleton],
    )
    repeated_bigrams = select_and_reindex(is_repeated)
    # Table counts grow as a power of customer counts, so this starts the chain near convergence.
    tables = np.ceil(customers[is_repeated] ** 0.75).astype(np.int64)
    arrays = *repeated_bigrams, customers[is_repeated], np.zeros_like(tables)
    yield ShardMessage(
        "dishes", shard, arrays, (is_singleton.sum(), (customers == 2).sum())
    )
    yield from _emit_table_counts("tables", shard, shards, *repeated_bigrams, tables)


def _count_words(shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
    senders, word_hashes, counts = concat_by_sender(inbox["named"])
    words, word_idx = np.unique(word_hashes, return_inverse=True)
    counts = _sum_by_index(word_idx, counts, len(words))
    yield ShardMessage("asked", shard, (senders, word_idx.astype(np.int32)))
    *_, singleton_tables = _aggregate_table_counts(words, inbox["singles"])
    yield ShardMessage(
        "words", shard, (words, counts, *singleton_tables), [(counts > 0).sum()]
    )


def _aggregate_table_counts(
    words: np.ndarray, messages: list[ShardMessage]
) -> tuple[np.ndarray, ...]:
    """Return each entry's sender and word index, and per-word context and target table totals."""
    senders, word_hashes, *tables = (
        concat_by_sender(messages) if messages else np.empty((4, 0), np.uint32)
    )
    word_idx = np.searchsorted(words, word_hashes)
    return (
        senders,
        word_idx,
        np.stack([_sum_by_index(word_idx, column, len(words)) for column in tables]),
    )


def _resample_parent(
    chain: _ChainState, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    """Resample the parent CRP (one customer per context table) and send the contexts new rates."""
    config = chain.sampling
    rng = chain.random(1, shard)
    words, counts, *state = inbox["words"][0].arrays
    senders, word_idx, repeated_tables = _aggregate_table_counts(words, inbox["tables"])
    context_tables, customers = repeated_tables + state[:2]
    total_tables = chain.parents[-1][1] if chain.parents else chain.vocabulary
    rate = sample_rate_factors(
        total_tables, config.parent_discount, config.parent_strength, chain.random()
    )
    rates = np.full(len(words), rate / (chain.vocabulary + 1))
    tables = sample_table_counts(customers, rates, config.parent_discount, rng)
    if len(chain.parents) > config.burn_in:
        state += [context_tables, customers, tables]
    stats = (
        customers.sum(),
        tables.sum(),
        *strength_log_likelihoods(counts, context_tables, chain.discount),
    )
    yield ShardMessage("words", shard, (words, counts, *state), stats)

    rate_factors = sample_rate_factors(
        context_tables, chain.discount, chain.strength, rng
    ).astype(np.float32)
    columns = (column[word_idx] for column in (rate_factors, customers, tables))
    yield from chain.shards.post.send("rates", shard, senders, *columns)


def _resample_contexts(
    chain: _ChainState, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    words, contexts, targets, customers, table_sums = inbox["dishes"][0].arrays
    if len(words):
        rate_factors, *parent_counts = align_replies(
            chain.shards.of(words), inbox["rates"]
        )
        rates = (
            rate_factors[contexts]
            * chain.parent_probability(*parent_counts, sweep=-1)[targets]
        )
        tables = sample_table_counts(
            customers, rates, chain.discount, chain.random(2, shard)
        )
        if len(chain.parents) > chain.sampling.burn_in:
            table_sums = table_sums + tables
        yield from _emit_table_counts(
            "tables", shard, chain.shards, words, contexts, targets, tables
        )
    yield ShardMessage(
        "dishes", shard, (words, contexts, targets, customers, table_sums)
    )


def _send_bigram_stats(post: Post, shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
    senders, rows = inbox["asked"][0].arrays
    columns = (
        np.append([0, 1], column)[rows] for column in inbox["dishes"][0].arrays[3:]
    )
    return post.send("of_pairs", shard, senders, *columns)


def _send_word_stats(post: Post, shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
    senders, rows = inbox["asked"][0].arrays
    _, counts, _, _, *samples = inbox["words"][0].arrays
    return post.send(
        "of_words", shard, senders, *(column[rows] for column in (counts, *samples))
    )


def _score_block(chain: _ChainState, _: int, inbox: Inbox) -> pa.Table:
    words, tokens, lengths, held_out, ids, id_is_null = inbox["block"][0].arrays
    contexts, targets, hashes, bigram_idx = _extract_bigrams(words, tokens)
    customers, table_sums = align_replies(
        chain.shards.of(hashes), inbox.pop("of_pairs")
    )
    counts, *samples = align_replies(chain.shards.of(words), inbox.pop("of_words"))

    n_samples = chain.sampling.samples
    mass = customers - chain.discount * np.where(
        customers > 1, table_sums / n_samples, customers
    )
    for i in range(n_samples):
        context_tables, *parent_counts = samples[3 * i : 3 * i + 3]
        backoff = (chain.strength + chain.discount * context_tables) / n_samples
        mass += (
            backoff[contexts]
            * chain.parent_probability(*parent_counts, i - n_samples)[targets]
        )
    model_log_probs = np.log10(mass / (chain.strength + counts)[contexts])
    base_log_probs = np.log10(
        (counts + 1) / (chain.train_tokens + chain.vocabulary + 1)
    )

    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=id_is_null),
            "held_out": held_out,
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64),
            "base_score": np.add.reduceat(base_log_probs[tokens], starts),
            "score": np.add.reduceat(model_log_probs[bigram_idx], starts),
        }
    )
