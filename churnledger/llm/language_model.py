"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

N-grams are counted from the highest order down, with one shuffle per order. Each order is sharded
by a hash of the full n-gram and pre-aggregated before the shuffle, so frequent words and contexts
do not cause skew. Each shard writes its n-grams, then emits suffix continuation counts and prefix
context statistics for the next lower order. Scoring needs no shuffle: workers memory-map the
stored hash arrays.

Texts are tokenized into words, with A-Z lowercased, followed by one end token.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnledger.llm.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    run_sums,
    find_runs,
    segment_sums,
    stable_argsort,
)
from churnledger.llm.blocks import Shard, ShardPartitioner, read_columns
from churnledger.llm.hash_arrays import (
    SHARDS_PER_VOLUME,
    HashTable,
    merge_volume,
    hash_columns,
    write_shard,
)
from churnledger.llm.shared_files import distribute, get_executor_path
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    settle,
    select_texts,
)
from churnledger.llm.words import WordSpans
from churnledger.sources.folders import Folder
from churnledger.sources.workspace import new_folder_path, resolve_output_folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"
_END_HASH = 0
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)
# The vocabulary is stored as its own order, with an id and a count for each word.
_VOCABULARY_ORDER = 0
# An n-gram's count, plus its context statistics: the total count of its continuations and the
# number of them with counts of 1, 2 and 3+. The highest order stores only the n-gram's count.
_NUM_STATISTICS = 5
_COUNTS, _TALLIES = range(2)
_SHARD_STATS_COLUMNS = (
    "order",
    "shard",
    "total",
    "ones",
    "twos",
    "threes",
    "fours",
    "more",
)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram model. Lists are indexed by order, with the vocabulary as order 0."""

    path: str
    run: str
    order: int
    shards: int
    volumes: Sequence[Sequence[int]] = ()
    discounts: Sequence[Sequence[float]] = ()
    tokens: int = 0
    vocabulary: int = 0
    empty_context: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that `fit` saved at `path`."""
        folder = Folder(spark, path)
        return cls(
            **json.loads(folder.read_text(_METADATA_FILE))
            | {"path": folder.full_path()}
        )

    def score(self, docs: DataFrame, unigram_smoothing: float = 0.1) -> DataFrame:
        """Compute the probability of each text, with one output row per row of `docs`.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `log10_probability`,
        `perplexity`, and a baseline `unigram_log10_probability` that adds `unigram_smoothing` to
        every count. An empty or null text is scored as just the end token. All out-of-vocabulary
        words map to a single additional vocabulary entry.
        """
        self.distribute(docs.sparkSession)
        schema = (
            "doc_id long, n_tokens long, n_known long, "
            "unigram_log10_probability double, log10_probability double"
        )
        scores = map_batches(
            select_texts(docs), _score, schema, model=self, added=unigram_smoothing
        )
        mean_log_probability = F.col("log10_probability") / F.col("n_tokens")
        return scores.withColumn("perplexity", F.pow(10.0, -mean_log_probability))

    def folder(self, order: int) -> str:
        """Return an order's folder, named uniquely so that executors can hold multiple models."""
        return f"{self.path}/{order}-{self.run}"

    def distribute(self, spark: SparkSession) -> None:
        """Copy the arrays to each executor, unless they are in a mounted folder."""
        for order, volumes in enumerate(self.volumes):
            if volumes:
                distribute(spark, self.folder(order))

    def table(self, order: int) -> HashTable:
        """Open an order's hash table from within a task."""
        folder = get_executor_path(self.folder(order))
        return HashTable(folder, self.shards, self.volumes[order], self.width(order))

    def width(self, order: int) -> int:
        """Return the number of values stored per n-gram of the given order."""
        return {_VOCABULARY_ORDER: 2, self.order: 1}.get(order, _NUM_STATISTICS)


def fit(docs: DataFrame, order: int = 3, path: str | None = None) -> LanguageModel:
    """Count all n-grams in `docs` without pruning and save the model to a new shared folder.

    Duplicate rows are counted. A model fit on no documents gives every token probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = select_texts(docs)
    path = resolve_output_folder(spark, path)
    if Folder(spark, path).has(_METADATA_FILE):
        raise FileExistsError(f"{path} holds a model already")
    shards = ShardPartitioner.for_texts(texts)
    model = LanguageModel(path, uuid.uuid4().hex, order, shards.count)
    staging_folder = Folder(spark, new_folder_path(spark, "shards"))
    shard_options = {"shards": shards, "drafts": staging_folder.full_path()}

    blocks = shards.scatter(texts, _count_words)
    vocab_stats = _build_tables(
        shards.gather(blocks, _write_vocabulary_shard, **shard_options),
        shards,
        model,
        staging_folder,
    )
    model = _with_metadata(model, vocab_stats)
    model.distribute(spark)

    blocks = shards.scatter(texts, _count_ngrams, model=model)
    for length in range(order, 0, -1):
        order_options = {"length": length, "width": model.width(length)}
        blocks = shards.gather(
            blocks, _write_ngram_shard, **order_options, **shard_options
        )
    model = _with_metadata(
        model, vocab_stats | _build_tables(blocks, shards, model, staging_folder)
    )
    Folder(spark, path).create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts of 1 to 4."""
    n = [0, *counts_of_counts]
    if all(counts_of_counts):
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts = [
            count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _build_tables(
    stats_blocks: DataFrame,
    shards: ShardPartitioner,
    model: LanguageModel,
    drafts: Folder,
) -> dict[int, Row]:
    """Trigger the shard writes, merge the shards into volumes, and return statistics per order."""
    schema = ", ".join(f"`{name}` long" for name in _SHARD_STATS_COLUMNS)
    shard_stats = settle(
        map_batches(settle(stats_blocks), _decode_shard_stats, schema, shards=shards)
    )
    shard_stats = shard_stats.withColumn(
        "volume", F.floor(F.col("shard") / SHARDS_PER_VOLUME)
    )
    volumes = shard_stats.groupBy("order", "volume").agg(
        F.collect_list("shard").alias("shards")
    )
    num_partitions = (model.order + 1) * (model.shards // SHARDS_PER_VOLUME + 1)
    partition_id = (F.col("volume") * (model.order + 1) + F.col("order")).cast("int")
    partitioned = volumes.repartitionById(num_partitions, partition_id)
    merged = map_batches(
        partitioned,
        _merge_volumes,
        "volume long",
        model=model,
        drafts=drafts.full_path(),
    )
    merged.write.format("noop").mode("append").save()
    drafts.remove()

    sums = F.array(*[F.sum(name) for name in _SHARD_STATS_COLUMNS[2:]]).alias("sums")
    order_stats = shard_stats.groupBy("order").agg(
        sums, F.collect_set("volume").alias("volumes")
    )
    return {row.order: row for row in order_stats.collect()}


def _merge_volumes(batches: Batches, model: LanguageModel, drafts: str) -> Batches:
    for batch in batches:
        for order, volume, shards in zip(*batch.to_pydict().values()):
            merge_volume(f"{drafts}/{order}", model.folder(order), volume, shards)
        yield batch.select(["volume"])


def _with_metadata(
    model: LanguageModel, stats_by_order: Mapping[int, Row]
) -> LanguageModel:
    empty_stats = Row(sums=[0] * len(_SHARD_STATS_COLUMNS[2:]), volumes=[])
    stats = [
        stats_by_order.get(length, empty_stats) for length in range(model.order + 1)
    ]
    (tokens, *counts_of_counts), (total, ones, twos, *three_plus) = (
        stats[_VOCABULARY_ORDER].sums,
        stats[1].sums,
    )
    return replace(
        model,
        volumes=[sorted(row.volumes) for row in stats],
        discounts=[estimate_discounts(row.sums[1:5]) for row in stats],
        tokens=tokens,
        vocabulary=sum(counts_of_counts),
        empty_context=[total, ones, twos, sum(three_plus)],
    )


def _summarize_shard(
    order: int, shard: int, counts: np.ndarray, shards: ShardPartitioner
) -> pa.RecordBatch:
    """Build a single record of summary statistics for a written shard."""
    stats = [
        order,
        shard,
        counts.sum(),
        *np.bincount(counts.clip(max=5), minlength=6)[1:],
    ]
    return shards.deal(_TALLIES, np.array([shard]), np.array(stats)[:, None])


def _decode_shard_stats(batches: Batches, shards: ShardPartitioner) -> Batches:
    for parts in shards.open(batches):
        columns = read_columns(parts.to_pylist(), len(_SHARD_STATS_COLUMNS))
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], list(_SHARD_STATS_COLUMNS)
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the number of tokens in each text."""
    words = WordSpans(texts, lower=True)
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), words.counts + 1


def _lookup_ids_and_counts(
    vocabulary: HashTable, hashes: np.ndarray
) -> list[np.ndarray]:
    codes, unique_hashes = pd.factorize(hashes)
    return [column.take(codes) for column in vocabulary.lookup(unique_hashes).T]


def _pad_ids(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order - 1` start tokens to each text. Return the padded ids and token positions."""
    shifts = (order - 1) * np.arange(1, len(lengths) + 1)
    positions = np.arange(len(ids)) + np.repeat(shifts, lengths)
    padded = np.full(len(ids) + shifts[-1], _START_ID)
    padded[positions] = ids
    return padded, positions


def _group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and the start of each run of equal hashes."""
    sort_indices = stable_argsort(hashes)
    return sort_indices, find_runs(hashes.take(sort_indices))[0]


def _count_words(batches: Batches, shards: ShardPartitioner) -> Batches:
    for chunk in iter_chunks(batches):
        hashes, counts = np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
        yield shards.deal(_COUNTS, hashes, [hashes, counts], ordered=1)


def _write_vocabulary_shard(
    shard: Shard, shards: ShardPartitioner, drafts: str
) -> Batches:
    """Write a vocabulary shard, giving frequent words small ids for better compression."""
    hashes, counts = shard.columns(_COUNTS, 2)
    sort_indices, starts = _group_hashes(hashes := hashes.view(np.uint64))
    hashes = hashes[sort_indices[starts]]
    counts = np.add.reduceat(counts[sort_indices], starts)
    ids = np.empty_like(counts)
    ids[np.argsort(-counts, kind="stable")] = (
        np.arange(len(ids)) * shards.count + shard.number
    )
    rows = np.stack([ids + _FIRST_WORD_ID, counts])
    write_shard(
        f"{drafts}/{_VOCABULARY_ORDER}", shard.number, hashes, rows, whole_hashes=True
    )
    yield _summarize_shard(_VOCABULARY_ORDER, shard.number, counts, shards)


def _count_ngrams(
    batches: Batches, shards: ShardPartitioner, model: LanguageModel
) -> Batches:
    vocabulary = model.table(_VOCABULARY_ORDER)
    for chunk in iter_chunks(batches):
        hashes, lengths = _hash_tokens(chunk["text"])
        ids, positions = _pad_ids(
            _lookup_ids_and_counts(vocabulary, hashes)[0], lengths, model.order
        )
        ids = downcast_unsigned(ids)
        ngrams = [ids.take(positions - lag) for lag in reversed(range(model.order))]
        yield _emit_ngrams(ngrams, [np.ones(len(positions), bool)], shards)


def _emit_ngrams(
    ngrams: Sequence[np.ndarray],
    statistics: Sequence[np.ndarray],
    shards: ShardPartitioner,
) -> pa.RecordBatch:
    """Pre-aggregate the statistics by n-gram and partition the sums by n-gram hash."""
    hashes = hash_columns(ngrams)
    sort_indices, starts = _group_hashes(hashes)
    unique_rows = sort_indices.take(starts)
    by_first_word = stable_argsort(ngrams[0].take(unique_rows))
    unique_rows = unique_rows.take(by_first_word)
    sums = (
        downcast_unsigned(run_sums(column.take(sort_indices), starts))
        for column in statistics
    )
    columns = [
        *(ids.take(unique_rows) for ids in ngrams),
        *(s.take(by_first_word) for s in sums),
    ]
    return shards.deal(_COUNTS, hashes.take(unique_rows), columns, ordered=1)


def _aggregate_ngrams(
    shard: Shard, length: int, width: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the sorted hashes, word ids and summed statistics of a shard's distinct n-grams."""
    columns = shard.narrow_columns(_COUNTS, length + width)
    hashes = hash_columns(columns[:length])
    sort_indices, starts = _group_hashes(hashes)
    unique_rows = sort_indices.take(starts)
    duplicates = np.delete(np.arange(len(sort_indices)), starts)
    group_ids = duplicates - np.arange(len(duplicates)) - 1
    duplicate_rows = sort_indices.take(duplicates)
    ngrams = [ids.take(unique_rows) for ids in columns[:length]]
    # On a hash collision, keep the minimum word ids so the result is independent of input order.
    for min_ids, ids in zip(ngrams, columns):
        np.minimum.at(min_ids, group_ids, ids.take(duplicate_rows))
    sums = [
        downcast_unsigned(run_sums(column.take(sort_indices), starts))
        for column in columns[length:]
    ]
    return hashes.take(unique_rows), ngrams, np.stack(sums)


def _write_ngram_shard(
    shard: Shard, length: int, width: int, shards: ShardPartitioner, drafts: str
) -> Batches:
    yield shards.forward(shard, _TALLIES, len(_SHARD_STATS_COLUMNS))
    hashes, ngrams, statistics = _aggregate_ngrams(shard, length, width)
    if not len(hashes):
        return
    write_shard(f"{drafts}/{length}", shard.number, hashes, statistics)
    yield _summarize_shard(length, shard.number, statistics[0].astype(np.int64), shards)
    if length > 1:
        # N-grams made up of start tokens occur only as contexts, never as continuations.
        observed = np.flatnonzero(statistics[0])
        ngrams, counts = [ids.take(observed) for ids in ngrams], statistics[0].take(
            observed
        )
        yield _emit_ngrams(ngrams[1:], [counts > 0], shards)
        context_stats = [
            np.zeros(len(counts), bool),
            counts,
            counts == 1,
            counts == 2,
            counts > 2,
        ]
        yield _emit_ngrams(ngrams[:-1], context_stats, shards)


def _score(batches: Batches, model: LanguageModel, added: float) -> Batches:
    vocabulary, *tables = map(model.table, range(model.order + 1))
    for chunk in iter_chunks(batches):
        hashes, lengths = _hash_tokens(chunk["text"])
        ids, counts = _lookup_ids_and_counts(vocabulary, hashes)
        unigram_probability = (counts + added) / (
            model.tokens + added * (model.vocabulary + 1)
        )
        probability = _interpolate_probabilities(
            model, tables, *_pad_ids(ids, lengths, model.order)
        )
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": segment_sums(counts > 0, offsets),
                "unigram_log10_probability": segment_sums(
                    np.log10(unigram_probability), offsets, float
                ),
                "log10_probability": segment_sums(
                    np.log10(probability), offsets, float
                ),
            }
        )


def _interpolate_probabilities(
    model: LanguageModel,
    tables: Sequence[HashTable],
    ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Interpolate token probabilities from the uniform distribution up to the highest order."""
    probability = np.full(len(positions), 1 / (model.vocabulary + 1))
    total = np.full(len(positions), model.empty_context[0])
    backoff_mass = np.dot(model.empty_context[1:], model.discounts[1])
    for length, table in enumerate(tables, start=1):
        stop = len(ids) - length + 1
        ngrams = [ids[i : stop + i] for i in range(length)]
        ngram_indices = positions - length + 1
        context_indices = ngram_indices - 1
        if length == 1:
            # Unigrams repeat often enough that deduplicating before the lookup is faster.
            codes, ngrams[0] = pd.factorize(ids)
            ngram_indices = codes[ngram_indices]
            context_indices = codes[context_indices]
        statistics = table.lookup(hash_columns(ngrams)).T
        counts = statistics[0][ngram_indices]
        discounted = counts - np.array([0, *model.discounts[length]]).take(
            counts, mode="clip"
        )
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        if length < model.order:
            total = statistics[1][context_indices]
            backoff_mass = sum(
                map(np.multiply, statistics[2:], model.discounts[length + 1])
            )[context_indices]
    return probability
