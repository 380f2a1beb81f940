"""Bigram language model of a corpus, held as compact tries and applied to every document.

Words are dealt to shards by hash. A shard keeps its words and, below each, the words seen
before it, as two Elias-Fano levels with quantised smoothed log-probabilities, and scores
all occurrences of its words; the parts of a document's score are then added up. Frequent
words are spread by the word before them, and frequent pairs by document, with counts made
beforehand, so no shard grows with the input.

Smoothing is Dirichlet's: p(w|v) = (c(v,w) + M p(w)) / (c(v) + M). As every token is once a
word and once a context, the logarithm of a text's probability is a sum over its tokens w,
after v, of log(c(v,w) + M p(w)) - log(c(w) + M), which needs counts of one shard only.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from itertools import count as count_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored
from cardwatch.llm.words import WordHasher, mix

#: Weight M of the smoothing, tokens per shard, and the share of all tokens from which a word or pair is frequent, as it is from a tenth of a shard.
WEIGHT, SHARD_TOKENS, FREQUENT = 500.0, 1_000_000, 1e-3
#: The end of a text, also the context of the next text's first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Documents of a block; their numbers, with a bit for those in training, fill 16 bits.
BLOCK_DOCS = 1 << 15
#: Log-probabilities are kept in steps of this size, from LOWEST up.
STEP, LOWEST = 2.0 ** -11, -20.0


def on_disk(values: np.ndarray) -> np.ndarray:
    """The array as a memory map of a file without a name, which goes with the task."""
    if not values.size:
        return values
    file = tempfile.TemporaryFile()
    values.tofile(file)
    return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """An ascending sequence of integers below ``universe``: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int) -> None:
        self.size = len(values)
        self._shift = np.uint64(max(0, (universe // max(1, self.size)).bit_length() - 1))
        values = values.astype(np.uint64)
        low = values & ((np.uint64(1) << self._shift) - np.uint64(1))
        self._low = on_disk(low.astype(np.min_scalar_type((1 << int(self._shift)) - 1)))
        high = (values >> self._shift).astype(np.int64)
        bits = np.zeros(-(-(self.size + (universe >> int(self._shift)) + 2) // 64) * 64, bool)
        bits[high + np.arange(self.size)] = True
        self._bits = on_disk(np.packbits(bits))
        ones = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))))
        self._ones, self._zeros = ones, np.arange(len(ones)) * 64 - ones

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """Places of the rank-th (from 0) ones or zeros."""
        before, places = self._ones if one else self._zeros, np.empty(len(rank), np.int64)
        for i in range(0, len(rank), 1 << 16):
            part = rank[i:i + (1 << 16)]
            word = np.searchsorted(before, part, "right") - 1
            bits = np.unpackbits(self._bits.reshape(-1, 8)[word], axis=1)
            seen = np.cumsum(bits if one else 1 - bits, axis=1, dtype=np.uint8)
            places[i:i + len(part)] = word * 64 + (seen <= (part - before[word])[:, None]).sum(axis=1)
        return places

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        high = (self._select(index, True) - index).astype(np.uint64)
        return high << self._shift | self._low[index].astype(np.uint64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not less than each value; the size if there is none."""
        high = (values >> self._shift).astype(np.int64)
        low = values & ((np.uint64(1) << self._shift) - np.uint64(1))
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        end = self._select(high, False) - high
        while True:
            wide = start < end
            if not wide.any():
                return start
            middle = (start + end) // 2
            less = wide & (self._low[np.minimum(middle, self.size - 1)] < low)
            start, end = np.where(less, middle + 1, start), np.where(wide & ~less, middle, end)


class Trie:
    """Words, and below each the words seen before it, with the log-probability parts of both."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, word_counts: np.ndarray, total: float) -> None:
        """``words`` and ``contexts`` are the occurrences in training; ``word_counts`` gives each word's count in the whole corpus."""
        order = np.lexsort((contexts, words))
        words, contexts, word_counts = words[order], contexts[order], word_counts[order]
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.zeros(0, int)
        new = np.concatenate(([True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1]))) if len(words) else first
        pairs = np.flatnonzero(new)
        self.words, self.counts, self._total = words[first], word_counts[first], total
        starts = np.searchsorted(pairs, np.append(first, len(words)))
        self._starts = EliasFano(starts, len(pairs) + 1)
        owner = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(starts)) if len(first) else np.zeros(0, np.uint64)
        self._contexts = EliasFano(owner << np.uint64(32) | contexts[pairs], max(1, len(first)) << 32)
        seen = np.diff(np.append(pairs, len(words)))
        chance = np.log10(seen + WEIGHT * (self.counts[owner.astype(np.int64)] + 1) / total)
        self._chances = on_disk(np.round((chance - LOWEST) / STEP).astype(np.uint16))

    def score(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence's word count in training and its part of the text's log10 probability."""
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        counts = np.where(self.words[at] == words, self.counts[at], 0) if len(self.words) else np.zeros(len(words))
        parts = np.log10(WEIGHT * (counts + 1) / self._total)
        known = np.flatnonzero(counts > 0)
        if len(known):
            key = at[known].astype(np.uint64) << np.uint64(32) | contexts[known]
            place = self._contexts.successor(key)
            inside = place < self._starts.get(at[known] + 1).astype(np.int64)
            known, key, place = known[inside], key[inside], place[inside]
            same = self._contexts.get(place) == key
            parts[known[same]] = self._chances[place[same]] * STEP + LOWEST
        return counts, parts - np.log10(counts + WEIGHT)


def _tokens(hasher: WordHasher, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (doc ids, token hashes, number of each token's document in the block)."""
    ids = np.array(batch.column(0).to_pylist(), object)
    for row, words, offsets in hasher.blocks(batch.column(1)):
        lengths = np.diff(offsets)
        for part in range(0, len(lengths), BLOCK_DOCS):
            some = lengths[part:part + BLOCK_DOCS]
            begin, finish = offsets[part], offsets[part + len(some)]
            docs = np.repeat(np.arange(len(some)), some + 1)
            tokens = np.full(len(docs), END, np.uint64)
            tokens[np.arange(finish - begin) + np.repeat(np.arange(len(some)), some)] = words[begin:finish]
            yield ids[row + part:row + part + len(some)], tokens, docs


def _trains(ids: np.ndarray, folds: int, held_out: int) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % folds != held_out for i in ids], bool)


def _deal_out(tokens: np.ndarray, before: np.ndarray, salt: np.ndarray, common: np.ndarray, hot: np.ndarray, shards: int) -> np.ndarray:
    """Each token's shard: by word, for those in ``common`` by pair, and for pairs in ``hot`` by ``salt`` too."""
    keys = mix(tokens + np.where(np.isin(tokens, common), before, np.uint64(0)))
    if len(hot):
        keys = np.where(np.isin(keys, hot), mix(keys + salt), keys)
    return (keys % np.uint64(shards)).astype(np.int64)


def _counted(keys: np.ndarray, trains: np.ndarray) -> pa.RecordBatch:
    """How often each key occurs in training and at all."""
    found, places = np.unique(keys, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(places[trains], minlength=len(found)).astype(np.int64)),
                                       pa.array(np.bincount(places, minlength=len(found)).astype(np.int64))], ["key", "count", "all"])


def _before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate(([END], tokens[:-1])) >> np.uint64(32)


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every text by a model of those whose crc32(id) mod ``folds`` is not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one counts of
    single tokens) and ``score``. Null texts are empty. Rows that repeat an id are one
    document with all their tokens.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for ids, tokens, rows in _tokens(hasher, batch):
                yield _counted(tokens, _trains(ids, folds, held_out)[rows])

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("key").agg(F.sum("count").alias("count"), F.sum("all").alias("all"))

    def most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = sorted((r[0] % (1 << 64), r[1]) for r in counts.where(F.col("all") >= least).select("key", "count").collect())
        return np.array([f[0] for f in found], np.uint64), np.array([f[1] for f in found], np.uint64)

    kinds = "key long, count long, all long"
    words = stored(summed(docs.mapInArrow(count, kinds)))
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.coalesce(F.sum("all"), F.lit(0))).first()
    tokens_seen, vocabulary = int(totals[0]), int(totals[1])
    total = float(tokens_seen + vocabulary + 1)
    least = min(FREQUENT * totals[2], SHARD_TOKENS / 10)
    common, common_counts = most_frequent(words)
    shards = max(1, -(-int(totals[2]) // SHARD_TOKENS))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for ids, tokens, rows in _tokens(hasher, batch):
                some = np.isin(tokens, common)
                yield _counted(mix(tokens + _before(tokens))[some], _trains(ids, folds, held_out)[rows][some])

    hot, hot_counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if shards > 1:
        hot, hot_counts = most_frequent(summed(docs.mapInArrow(count_pairs, kinds)))

    def is_common(values: np.ndarray) -> np.ndarray:
        return np.isin(values, common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, blocks = WordHasher(), count_from(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for ids, tokens, rows in _tokens(hasher, batch):
                before, block = _before(tokens), next(blocks)
                salt = np.array([zlib.crc32(str(i).encode()) for i in ids], np.uint64)[rows] + (np.arange(len(tokens), dtype=np.uint64) >> np.uint64(16))
                shard = _deal_out(tokens, before, salt, common, hot, shards)
                order = np.lexsort((tokens, shard))
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                places = (rows | _trains(ids, folds, held_out)[rows] * BLOCK_DOCS).astype(np.uint16)
                out: list[tuple] = []
                for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        part = order[a:b]
                        found, sizes = np.unique(tokens[part], return_counts=True)
                        own = (None, None) if out else (list(ids), np.bincount(rows, minlength=len(ids)))
                        out.append((number, block, *own, found.tobytes(), sizes.astype(np.uint32).tobytes(),
                                    before[part].astype(np.uint32).tobytes(), places[part].tobytes()))
                kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 4]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     ["shard", "block", "ids", "lengths", "words", "sizes", "contexts", "places"])

    def score(table: pa.Table) -> pa.Table:
        words, contexts, rows = [], [], []
        for i, (found, sizes, before, places) in enumerate(zip(*(table.column(c).to_pylist() for c in range(4, 8)))):
            words.append(np.repeat(np.frombuffer(found, np.uint64), np.frombuffer(sizes, np.uint32)))
            contexts.append(np.frombuffer(before, np.uint32).astype(np.uint64))
            rows.append(np.frombuffer(places, np.uint16).astype(np.int64) + i * 2 * BLOCK_DOCS)
        words, contexts, rows = map(np.concatenate, (words, contexts, rows))
        trains = rows & BLOCK_DOCS > 0
        seen, counts = np.unique(words[trains], return_counts=True)
        usual = ~is_common(seen)
        counts = np.where(usual, counts, common_counts[np.minimum(np.searchsorted(common, seen), max(0, len(common) - 1))]
                          if len(common) else counts)
        spread = counts[np.searchsorted(seen, words[trains])]
        counts, parts = Trie(words[trains], contexts[trains], spread, total).score(words, contexts)
        if len(common):  # a frequent word may have no training occurrence in this shard
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            missed = (counts == 0) & (common[at] == words)
            counts[missed] = common_counts[at[missed]]
            parts[missed] = np.log10(WEIGHT * (counts[missed] + 1) / total) - np.log10(counts[missed] + WEIGHT)
        if len(hot):  # this shard has only some occurrences of a frequent pair
            keys = mix(words + contexts)
            at = np.minimum(np.searchsorted(hot, keys), len(hot) - 1)
            spread = (hot[at] == keys) & is_common(words)
            parts[spread] = np.log10(hot_counts[at[spread]] + WEIGHT * (counts[spread] + 1) / total) - np.log10(counts[spread] + WEIGHT)
        found, rows = np.unique(rows, return_inverse=True)
        cuts = np.searchsorted(found, np.arange(len(table) + 1) * 2 * BLOCK_DOCS)

        def per_row(values: np.ndarray) -> pa.Array:
            return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

        add = lambda values, kind: per_row(np.bincount(rows, values, len(found)).astype(kind))
        return pa.table([*table.select(["block", "ids", "lengths"]).columns, per_row((found % BLOCK_DOCS).astype(np.uint16)),
                         add(counts > 0, np.uint32), add(np.log10(counts + 1), np.float64), add(parts, np.float32)],
                        ["block", "ids", "lengths", "places", "known", "base", "part"])

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of a block with the sums of their parts from all shards."""
        ids, lengths = (pc.list_flatten(table.column(i)).to_numpy(zero_copy_only=False) for i in (1, 2))
        sums = np.zeros((3, len(ids)))
        for places, *parts in zip(*(table.column(i).to_pylist() for i in range(3, 7))):
            sums[:, np.frombuffer(places, np.uint16)] += [np.frombuffer(part, kind) for part, kind in zip(parts, (np.uint32, np.float64, np.float32))]
        return pa.table({"doc_id": pc.list_flatten(table.column(1)), "n": lengths, "known": sums[0].astype(np.int64), "base": sums[1], "part": sums[2]})

    scored = (docs.mapInArrow(deal, "shard long, block long, ids array<long>, lengths array<long>, words binary, sizes binary, "
                                    "contexts binary, places binary")
              .groupBy("shard").applyInArrow(score, "block long, ids array<long>, lengths array<long>, places binary, "
                                                    "known binary, base binary, part binary")
              .groupBy("block").applyInArrow(add_up, "doc_id long, n long, known long, base double, part double")
              .groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                                     F.sum("base").alias("base"), F.sum("part").alias("score")))
    return scored.select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held_out).alias("held_out"),
        "n_tokens", "n_known", F.lit(tokens_seen).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"), "score")
