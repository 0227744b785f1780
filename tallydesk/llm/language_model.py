"""Score texts with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose dishes are its
bigrams and whose customers are their occurrences. All restaurants back off to a shared unigram restaurant (the root),
whose base distribution is uniform over the vocabulary plus one unknown word. The n-gram counts are never pruned,
broadcast or collected:

- Texts are stored in *blocks*. Each block sends its distinct words and bigrams once to hash-partitioned shards.
- *Word shards* hold the restaurant totals and the root. *Pair shards* hold the bigrams, so a frequent word's
  restaurant is spread across all of them. A bigram that occurs once always has one table and needs no state.
- Each Gibbs sweep exchanges statistics between pair shards and word shards (see `seating`).
- The shards then respond to each block's word and bigram lookups, and the block aggregates scores per text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallydesk.functions.frames import union_by_name
from tallydesk.llm.parcels import (
    apply_by_address,
    task_base_address,
    map_messages,
    restore_request_order,
    pack_self_message,
    message_schema,
    pack_messages,
    unpack_senders,
    unpack,
)
from tallydesk.llm.seating import (
    STRENGTH_GRID,
    estimate_discount,
    sample_table_counts,
    compute_strength_log_likelihoods,
)
from tallydesk.llm.shuffles import materialize_and_release_shuffles
from tallydesk.llm.words import (
    lengths_to_offsets,
    combine_hashes,
    coalesce_batches,
    slice_batches,
    split_words,
)

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN = 0
_ROOT_STRENGTH = 1.0
_SCORE_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


class _ModelParams(NamedTuple):
    """Scalar model parameters shared by all shards."""

    seed: int
    shards: int
    train_tokens: int
    vocabulary: int
    discount: float
    root_discount: float
    sweep: int = 0
    strength: float = 1.0
    root_customers: int = 0
    root_tables: int = 0

    def random(self, *stream_ids: int) -> np.random.Generator:
        """Return a deterministically seeded generator so that task retries draw the same values."""
        return np.random.default_rng([self.seed, self.sweep, *stream_ids])

    def root_chance(self, weights: np.ndarray) -> np.ndarray:
        """Return word probabilities under the root distribution, given their root table weights."""
        new_table_weight = (_ROOT_STRENGTH + self.root_discount * self.root_tables) / (
            self.vocabulary + 1
        )
        return (weights + new_table_weight) / (_ROOT_STRENGTH + self.root_customers)


def score_texts(
    docs: DataFrame,
    train_on: Column,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 18 * 2**20,
    tokens_per_shard: int = 2_000_000,
) -> DataFrame:
    """Train on the rows where `train_on` is true, then score the full text of every row.

    Each text is tokenized into words, with A-Z lower-cased, plus an end-of-text token; a null or empty text has only
    that token. Returns `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `unigram_score` (a baseline log10 probability from unigram counts with add-one-half smoothing), `score` (the
    model's log10 probability) and `perplexity`. Token probabilities are averaged over `samples` Gibbs sweeps after
    `burn_in` initial sweeps.

    Discounts are estimated from the counts of counts, and the strength from the seating state during burn-in. Rows with
    null or duplicate ids are treated like any other. Without training rows, all scores are 0. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(train_on, lit(False)).alias("trained_on"),
    )
    blocks = _materialize_large_rows(_build_blocks(texts, block_bytes))
    num_shards = _collect_totals(blocks, 1)[0] // tokens_per_shard + 1
    word_shards = _count_words(blocks, num_shards)
    pair_shards = _count_pairs(blocks, num_shards)
    train_tokens, vocab_size, *counts_of_counts = _collect_totals(word_shards, 4)
    model = _ModelParams(
        seed,
        num_shards,
        train_tokens,
        vocab_size,
        estimate_discount(*_collect_totals(pair_shards, 2)),
        estimate_discount(*counts_of_counts),
    )

    models, seatings, restaurants = zip(
        *list(_run_gibbs_sweeps(model, word_shards, pair_shards, burn_in, samples))[
            -samples:
        ]
    )
    word_responses = apply_by_address(
        partial(_lookup_word_stats, models),
        message_schema("count", "backoff", "parent"),
        asked=word_shards.select("address", "sender", "count", "asker", "asked"),
        samples=_union_samples(restaurants),
    )
    pair_responses = apply_by_address(
        partial(_lookup_pair_counts, model.discount),
        message_schema("weight"),
        asked=pair_shards.select("address", "sender", "customers", "asker", "asked"),
        samples=_union_samples(
            [seating.select("address", "tables") for seating in seatings]
        ),
    )
    scores = apply_by_address(
        partial(_score_block, models[-1]),
        _SCORE_SCHEMA,
        block=blocks.drop("count"),
        words=word_responses,
        pairs=pair_responses,
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _build_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Build one row per block with its distinct words, their training counts and its dictionary-encoded tokens."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, batch in enumerate(
            coalesce_batches(batches, block_bytes), task_base_address()
        ):
            tokenized = [split_words(chunk["text"]) for chunk in slice_batches([batch])]
            lengths = np.concatenate([np.diff(offsets) for _, offsets in tokenized]) + 1
            token_hashes = np.concatenate(
                [
                    np.insert(hashes, offsets[1:], _END_TOKEN)
                    for hashes, offsets in tokenized
                ]
            )
            tokens, words = _dictionary_encode(token_hashes)
            count = np.bincount(
                tokens[np.repeat(batch["trained_on"], lengths)], minlength=len(words)
            )
            block = pack_self_message(
                address,
                tokens=tokens,
                word=words,
                count=count.astype(np.int32),
                lengths=lengths,
            )
            for name in ("doc_id", "trained_on"):
                block = block.append_column(
                    name, pa.ListArray.from_arrays([0, len(batch)], batch[name])
                )
            yield from _with_totals(block, [len(tokens)]).to_batches()

    array_fields = "doc_id array<long>, trained_on array<boolean>, totals array<long>"
    return texts.mapInArrow(
        tokenize,
        f"{message_schema('tokens', 'word', 'count', 'lengths')}, {array_fields}",
    )


def _count_words(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Build the word shards, holding sorted words, their counts and the words requested by each block."""

    def build_requests(address: int, block: pa.RecordBatch) -> pa.Table:
        words = unpack(block, "word", np.uint64)
        return pack_messages(
            words % num_shards,
            address,
            word=words,
            count=unpack(block, "count", np.int32),
        )

    def aggregate_counts(address: int, asked: pa.Table) -> pa.Table:
        words, word_indices = _unique_with_inverse(unpack(asked, "word", np.uint64))
        count = _sum_by_group(
            word_indices, unpack(asked, "count", np.int32), len(words)
        )
        shard = pack_self_message(
            address,
            word=words,
            count=count,
            asker=unpack_senders(asked, "word"),
            asked=word_indices,
        )
        return _with_totals(
            shard,
            [count.sum(), (count > 0).sum(), (count == 1).sum(), (count == 2).sum()],
        )

    requests = map_messages(
        build_requests,
        message_schema("word", "count"),
        blocks.select("address", "word", "count"),
    )
    schema = message_schema("word", "count", "asker", "asked") + ", totals array<long>"
    return _materialize_large_rows(
        apply_by_address(aggregate_counts, schema, asked=requests)
    )


def _count_pairs(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Build the pair shards, holding bigrams seen more than once in training and the bigrams requested by each block.

    `context` and `follower` are indices into the shard's own word list. In the `asked` column, 0 denotes an unseen
    bigram, 1 denotes a bigram seen once, and stored bigrams are numbered from 2.
    """

    def build_requests(address: int, block: pa.RecordBatch) -> pa.Table:
        words = unpack(block, "word", np.uint64)
        context, follower, pair_indices, addresses = _pairs(block, num_shards)
        train_mask = np.repeat(block["trained_on"][0].values, unpack(block, "lengths"))
        count = np.bincount(pair_indices[train_mask], minlength=len(context)).astype(
            np.int32
        )
        return pack_messages(
            addresses,
            address,
            context=words[context],
            follower=words[follower],
            count=count,
        )

    def aggregate_counts(address: int, asked: pa.Table) -> pa.Table:
        context = unpack(asked, "context", np.uint64)
        follower = unpack(asked, "follower", np.uint64)
        _, first_indices, pair_indices = np.unique(
            combine_hashes(context, follower), return_index=True, return_inverse=True
        )
        customers = _sum_by_group(
            pair_indices, unpack(asked, "count", np.int32), len(first_indices)
        )
        is_repeated = customers > 1
        pair_codes = np.where(
            is_repeated, np.cumsum(is_repeated) + 1, customers
        ).astype(np.int32)
        words, word_indices = np.unique(
            [context[first_indices[is_repeated]], follower[first_indices[is_repeated]]],
            return_inverse=True,
        )
        context, follower = word_indices.astype(np.int32).reshape(2, is_repeated.sum())
        pair_columns = {
            "word": words,
            "context": context,
            "follower": follower,
            "customers": customers[is_repeated],
        }
        shard = pack_self_message(
            address,
            **pair_columns,
            asker=unpack_senders(asked, "context"),
            asked=pair_codes[pair_indices],
        )
        return _with_totals(shard, [(customers == 1).sum(), (customers == 2).sum()])

    requests = map_messages(
        build_requests,
        message_schema("context", "follower", "count"),
        blocks.drop("count", "doc_id"),
    )
    schema = (
        message_schema("word", "context", "follower", "customers", "asker", "asked")
        + ", totals array<long>"
    )
    return _materialize_large_rows(
        apply_by_address(aggregate_counts, schema, asked=requests)
    )


def _pairs(block: pa.Table | pa.RecordBatch, num_shards: int) -> tuple[np.ndarray, ...]:
    """Return a block's distinct bigrams (context, follower), each token's bigram index and each bigram's shard."""
    words = unpack(block, "word", np.uint64)
    tokens = unpack(block, "tokens", np.int32)
    pairs, pair_indices = _unique_with_inverse(
        np.roll(tokens, 1).astype(np.int64) << 32 | tokens
    )
    context = (pairs >> 32).astype(np.int32)
    follower = pairs.astype(np.int32)
    return (
        context,
        follower,
        pair_indices,
        combine_hashes(words[context], words[follower]) % num_shards,
    )


def _run_gibbs_sweeps(
    model: _ModelParams,
    word_shards: DataFrame,
    pair_shards: DataFrame,
    burn_in: int,
    samples: int,
) -> Iterator[tuple[_ModelParams, DataFrame, DataFrame]]:
    """Yield the model parameters, bigram seating and restaurant state per sweep. The initial seating is heuristic."""
    pair_counts = pair_shards.drop("asker", "asked", "totals")
    routing_table = _build_routing_table(model, word_shards, pair_counts)
    seating_schema = message_schema(
        "tables", "word_shard", "spared_as_context", "spared_as_follower"
    )
    restaurant_schema = (
        message_schema("tables", "root_customers", "root_tables")
        + ", totals array<long>"
    )
    model = model._replace(root_tables=model.vocabulary)
    seating = _materialize_large_rows(
        map_messages(partial(_seat_by_power_law, model), seating_schema, pair_counts)
    )
    for sweep in range(burn_in + samples):
        seating_counts = map_messages(
            _send_seating_counts, message_schema("spared"), seating.drop("tables")
        )
        updated = apply_by_address(
            partial(_update_restaurants, model),
            restaurant_schema,
            counts=routing_table,
            reports=seating_counts,
        )
        restaurants = _materialize_large_rows(updated)
        root_customers, root_tables, *log_likelihoods = _collect_totals(
            restaurants, 2 + len(STRENGTH_GRID)
        )
        strength = (
            float(STRENGTH_GRID[np.argmax(log_likelihoods)])
            if sweep <= burn_in
            else model.strength
        )
        model = model._replace(
            sweep=sweep + 1,
            strength=strength,
            root_customers=root_customers,
            root_tables=root_tables,
        )
        yield model, seating, restaurants
        if model.sweep < burn_in + samples:
            factors = apply_by_address(
                partial(_sample_new_table_factors, model),
                message_schema("offer"),
                counts=routing_table,
                state=restaurants,
            )
            seating = _materialize_large_rows(
                apply_by_address(
                    partial(_resample_seating, model),
                    seating_schema,
                    menu=pair_counts,
                    offers=factors,
                )
            )


def _build_routing_table(
    model: _ModelParams, word_shards: DataFrame, menu: DataFrame
) -> DataFrame:
    """Store word counts with an index of the words each pair shard uses, so that sweeps need not shuffle words."""

    def build_requests(address: int, shard: pa.RecordBatch) -> pa.Table:
        words = unpack(shard, "word", np.uint64)
        return pack_messages(words % model.shards, address, word=words)

    def index_requests(address: int, shard: pa.Table, asked: pa.Table) -> pa.Table:
        word_indices = np.searchsorted(
            unpack(shard, "word", np.uint64), unpack(asked, "word", np.uint64)
        )
        return pack_self_message(
            address,
            count=unpack(shard, "count"),
            asker=unpack_senders(asked, "word"),
            asked=word_indices.astype(np.int32),
        )

    requests = map_messages(
        build_requests, message_schema("word"), menu.select("address", "word")
    )
    word_counts = word_shards.select("address", "sender", "word", "count")
    return _materialize_large_rows(
        apply_by_address(
            index_requests,
            message_schema("count", "asker", "asked"),
            shard=word_counts,
            asked=requests,
        )
    )


def _seat_by_power_law(
    model: _ModelParams, address: int, menu: pa.RecordBatch
) -> pa.Table:
    return _build_seating_state(
        model,
        address,
        menu,
        np.rint(unpack(menu, "customers") ** model.discount).astype(np.int64),
    )


def _resample_seating(
    model: _ModelParams, address: int, menu: pa.Table, offers: pa.Table
) -> pa.Table:
    words = unpack(menu, "word", np.uint64)
    factors = restore_request_order(
        words % model.shards, unpack(offers, "offer", np.float32).reshape(-1, 2)
    ).astype(float)
    new_table_weights = (
        factors[unpack(menu, "context", np.int32), 0]
        * factors[unpack(menu, "follower", np.int32), 1]
    )
    tables = sample_table_counts(
        unpack(menu, "customers"),
        new_table_weights,
        model.discount,
        model.random(1, address),
    )
    return _build_seating_state(model, address, menu, tables)


def _build_seating_state(
    model: _ModelParams,
    address: int,
    menu: pa.Table | pa.RecordBatch,
    tables: np.ndarray,
) -> pa.Table:
    """Build a pair shard's seating state: its table counts and the per-word sums of customers minus tables."""
    words = unpack(menu, "word", np.uint64)
    excess_customers = unpack(menu, "customers") - tables
    sums = {
        f"spared_as_{role}": _sum_by_group(
            unpack(menu, role, np.int32), excess_customers, len(words)
        )
        for role in ("context", "follower")
    }
    return pack_self_message(
        address,
        tables=tables,
        word_shard=(words % model.shards).astype(np.int32),
        **sums,
    )


def _send_seating_counts(address: int, seating: pa.RecordBatch) -> pa.Table:
    excess_customers = np.stack(
        [unpack(seating, "spared_as_context"), unpack(seating, "spared_as_follower")],
        axis=1,
    )
    return pack_messages(
        unpack(seating, "word_shard", np.int32), address, spared=excess_customers
    )


def _update_restaurants(
    model: _ModelParams, address: int, counts: pa.Table, reports: pa.Table
) -> pa.Table:
    """Count each restaurant's tables, propagate them to the root as customers and sample the root's table counts.

    Every token is the context of exactly one token, so a word's count is also its restaurant's customer count.
    """
    count = unpack(counts, "count")
    excess_customers = unpack(reports, "spared").reshape(-1, 2)
    word_indices = unpack(counts, "asked", np.int32)
    tables, root_customers = (
        count - _sum_by_group(word_indices, column, len(count))
        for column in excess_customers.T
    )
    auxiliary = model.random(2).gamma(
        _ROOT_STRENGTH / model.root_discount + model.root_tables
    )
    new_table_weights = np.full(
        len(count), model.root_discount * auxiliary / (model.vocabulary + 1)
    )
    root_tables = sample_table_counts(
        root_customers, new_table_weights, model.root_discount, model.random(3, address)
    )
    shard = pack_self_message(
        address, tables=tables, root_customers=root_customers, root_tables=root_tables
    )
    return _with_totals(
        shard,
        [
            root_customers.sum(),
            root_tables.sum(),
            *compute_strength_log_likelihoods(count, tables, model.discount),
        ],
    )


def _sample_new_table_factors(
    model: _ModelParams, address: int, counts: pa.Table, state: pa.Table
) -> pa.Table:
    """Sample each word's two factors of the new-table weight: one as a context and one as a follower."""
    rng = model.random(4, address)
    context_factors = model.discount * rng.gamma(
        model.strength / model.discount + unpack(state, "tables")
    )
    follower_factors = model.root_chance(rng.gamma(_root_weights(model, state)))
    factors = np.maximum(
        np.stack([context_factors, follower_factors], 1, dtype=np.float32),
        np.finfo(np.float32).tiny,
    )
    return pack_messages(
        unpack(counts, "asker"),
        address,
        offer=factors[unpack(counts, "asked", np.int32)],
    )


def _root_weights(model: _ModelParams, restaurants: pa.Table) -> np.ndarray:
    return unpack(restaurants, "root_customers") - model.root_discount * unpack(
        restaurants, "root_tables"
    )


def _lookup_word_stats(
    models: tuple[_ModelParams, ...], address: int, asked: pa.Table, samples: pa.Table
) -> pa.Table:
    """Return each requested word's count, along with its backoff weight and root probability for every sample."""
    states = [(model, samples.slice(i, 1)) for i, model in enumerate(models)]
    backoff = [
        model.strength + model.discount * unpack(state, "tables")
        for model, state in states
    ]
    root_probs = [
        model.root_chance(_root_weights(model, state)) for model, state in states
    ]
    word_indices = unpack(asked, "asked", np.int32)
    backoff, root_probs = (
        np.stack(columns, 1, dtype=np.float32)[word_indices]
        for columns in (backoff, root_probs)
    )
    return pack_messages(
        unpack(asked, "asker"),
        address,
        count=unpack(asked, "count")[word_indices],
        backoff=backoff,
        parent=root_probs,
    )


def _lookup_pair_counts(
    discount: float, address: int, asked: pa.Table, samples: pa.Table
) -> pa.Table:
    """Return each requested bigram's count minus `discount` times its mean table count."""
    customers = unpack(asked, "customers")
    mean_tables = (
        unpack(samples, "tables").reshape(len(samples), len(customers)).mean(axis=0)
    )
    weights = np.r_[0, 1 - discount, customers - discount * mean_tables].astype(
        np.float32
    )
    return pack_messages(
        unpack(asked, "asker"),
        address,
        weight=weights[unpack(asked, "asked", np.int32)],
    )


def _score_block(
    model: _ModelParams, _: int, block: pa.Table, words: pa.Table, pairs: pa.Table
) -> pa.Table:
    context, follower, pair_indices, pair_addresses = _pairs(block, model.shards)
    word_addresses = unpack(block, "word", np.uint64) % model.shards
    count = restore_request_order(word_addresses, unpack(words, "count"))
    backoff, root_probs = (
        restore_request_order(
            word_addresses,
            unpack(words, name, np.float32).reshape(len(word_addresses), -1),
        )
        for name in ("backoff", "parent")
    )
    weight = restore_request_order(pair_addresses, unpack(pairs, "weight", np.float32))
    bigram_probs = (weight + (backoff[context] * root_probs[follower]).mean(axis=1)) / (
        model.strength + count[context]
    )
    unigram_probs = (count + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary + 1))
    lengths = unpack(block, "lengths")

    def sum_per_text(pair_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            pair_values[pair_indices], lengths_to_offsets(lengths)[:-1]
        )

    return pa.table(
        {
            **{name: block[name][0].values for name in ("doc_id", "trained_on")},
            "n_tokens": lengths,
            "n_known": sum_per_text(np.minimum(count, 1)[follower]),
            "train_tokens": np.full(len(lengths), model.train_tokens),
            "unigram_score": sum_per_text(np.log10(unigram_probs)[follower]),
            "score": sum_per_text(np.log10(np.minimum(bigram_probs, 1))),
        }
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their inverse indices, using half the memory of `np.unique`."""
    order = np.argsort(values)
    values = values[order]
    is_new = np.r_[True, values[1:] != values[:-1]]
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32)
    return values[is_new], ranks - 1


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def _union_samples(samples) -> DataFrame:
    """Union the shards of several sweeps, setting `sender` to the sample index so that they arrive in order."""
    return union_by_name(
        sample.withColumn("sender", lit(i).cast("long"))
        for i, sample in enumerate(samples)
    )


def _with_totals(row: pa.Table, totals: list) -> pa.Table:
    return row.append_column(
        "totals", pa.array([[round(float(total)) for total in totals]])
    )


def _collect_totals(df: DataFrame, num_totals: int) -> list[int]:
    return list(
        df.selectExpr(
            *[f"coalesce(sum(totals[{i}]), 0)" for i in range(num_totals)]
        ).first()
    )


def _materialize_large_rows(df: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows with few records per file to keep read batches small."""
    return materialize_and_release_shuffles(df, compression="zstd", maxRecordsPerFile=2)
