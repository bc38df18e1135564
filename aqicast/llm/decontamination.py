"""Benchmark passages in documents, found within a bound on their edit distance.

The search has three steps. A document window can be within the bound of an item only if most of its
word pairs occur in the benchmark, which a bitmap and a running count tell for every window. On
those windows a CGK random walk turns edit distance into Hamming distance: each walk copies words
and moves on or stays as a random function of the word decides, so that sequences with an edit between
them fall into step again. Samples of walk positions are the keys of a repeated LSH. The pairs it
finds are then verified by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqicast.llm.words import blocks, mix, split_words, text_bytes

EDITS = 0.2
MIN_ITEM_WORDS = 8
REPETITIONS = 16
SAMPLES = 2
BLOCK_BYTES = 4 << 20
_BITMAP_BITS = 22
_NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
_LEAKS = "doc_id long, item_id long, edits int, item_words int"


def _words(texts: list[str]):
    """Lower-cased words without ASCII punctuation."""
    return split_words([(text or "").lower().encode("utf-8", "replace") for text in texts], _NOT_WORD)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


@dataclass
class _LengthClass:
    """Items of similar length, with the keys of their walks: one sorted table per repetition."""

    window: int
    least_pairs: int
    samples: np.ndarray
    keys: list[np.ndarray]
    owners: list[np.ndarray]


class BenchmarkIndex:
    """Search structure over the items of one benchmark block; it is broadcast to the tasks."""

    def __init__(self, item_ids: list[int], texts: list[str], edits: float = EDITS, seed: int = 5):
        words = _words(texts)
        hashes, first = words.hashes(), words.first
        long_enough = np.flatnonzero(words.counts >= MIN_ITEM_WORDS)
        self.item_ids = [item_ids[i] for i in long_enough]
        self.items = [hashes[first[i] : first[i + 1]] for i in long_enough]
        self.edits = [int(edits * len(item)) for item in self.items]
        self.pairs = np.zeros(1 << _BITMAP_BITS, bool)
        for item in self.items:
            self.pairs[_pairs(item)] = True
        rng = np.random.default_rng(seed)
        self.steps = rng.integers(1, 1 << 63, (REPETITIONS, 64), dtype=np.uint64) | np.uint64(1)
        by_class: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            by_class.setdefault(int(np.log(len(item)) / np.log(1.25)), []).append(i)
        self.classes = [self._length_class(np.array(members), rng) for _, members in sorted(by_class.items())]

    def _length_class(self, members: np.ndarray, rng: np.random.Generator) -> _LengthClass:
        shortest = min(len(self.items[i]) for i in members)
        window = max(len(self.items[i]) + self.edits[i] for i in members)
        least = max(1, min(len(self.items[i]) - 1 - 2 * self.edits[i] for i in members))
        samples = np.sort(np.stack([rng.choice(shortest, SAMPLES, replace=False) for _ in range(REPETITIONS)]), axis=1)
        laid_out = np.concatenate([np.append(self.items[i], np.zeros(window, np.uint64)) for i in members])
        starts = np.cumsum([0] + [len(self.items[i]) + window for i in members[:-1]])
        out = _LengthClass(window, least, samples, [], [])
        for repetition in range(REPETITIONS):
            keys = self._walk(laid_out, starts, samples[repetition], repetition)
            order = np.argsort(keys, kind="stable")
            out.keys.append(keys[order])
            out.owners.append(members[order])
        return out

    def _walk(self, words: np.ndarray, starts: np.ndarray, samples: np.ndarray, repetition: int) -> np.ndarray:
        """Key of the words that the random walk from each start copies at the sampled steps."""
        at, key = starts.copy(), np.zeros(len(starts), np.uint64)
        for step in range(int(samples[-1]) + 1):
            here = words[np.minimum(at, len(words) - 1)]
            if step in samples:
                key = mix(key * np.uint64(3) + here)
            at += (here * self.steps[repetition, step % 64] >> np.uint64(63)).astype(np.int64)
        return key

    def leaks(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """(text, item, edits) for every item within its bound of a stretch of a text."""
        words = _words(texts)
        hashes, owner = words.hashes(), words.texts
        if len(hashes) < 2 or not self.items:
            return []
        known = np.concatenate([[0], np.cumsum(self.pairs[_pairs(hashes)] & (owner[1:] == owner[:-1]))])
        found: dict[tuple[int, int], int] = {}
        for group in self.classes:
            ends = np.minimum(np.arange(len(hashes)) + group.window - 1, len(hashes) - 1)
            starts = np.flatnonzero(known[ends] - known >= group.least_pairs)
            if not len(starts):
                continue
            hits = []
            for repetition in range(REPETITIONS):
                keys = self._walk(hashes, starts, group.samples[repetition], repetition)
                table = group.keys[repetition]
                low, high = np.searchsorted(table, keys), np.searchsorted(table, keys, side="right")
                count = high - low
                place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                hits.append(np.stack([group.owners[repetition][place], np.repeat(starts, count)]))
            candidates = np.unique(np.concatenate(hits, axis=1), axis=1)
            if not candidates.shape[1]:
                continue
            items, places = candidates
            new = np.concatenate([[True], (np.diff(items) != 0) | (np.diff(places) > group.window) | (np.diff(owner[places]) != 0)])
            for begin, end in zip(np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1, strict=True):
                item, text = int(items[begin]), int(owner[places[begin]])
                margin = self.edits[item] + 1
                stretch = hashes[
                    max(places[begin] - margin, words.first[text]) : min(places[end] + group.window + margin, words.first[text + 1])
                ]
                edits = best_edits(self.items[item], stretch)
                if edits <= self.edits[item]:
                    found[text, item] = min(edits, found.get((text, item), edits))
        return [(text, item, edits) for (text, item), edits in sorted(found.items())]


def best_edits(item: np.ndarray, stretch: np.ndarray) -> int:
    """Smallest edit distance (insert, delete, replace a word) between the item and any part of the stretch."""
    places = np.arange(len(stretch) + 1)
    row = np.zeros(len(stretch) + 1, np.int64)
    for word in item:
        best = row + 1
        np.minimum(best[1:], row[:-1] + (stretch != word), out=best[1:])
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items inside documents: doc_id, item_id, edits, item_words; one row per such pair.

    Words are compared in lower case and without punctuation. An item of n words (at least
    ``MIN_ITEM_WORDS``; shorter ones would match ordinary text) may differ by ``edits * n`` inserted, deleted or
    replaced words. Null and empty texts match nothing. The benchmark is the query set: it is split by a hash of
    item_id into as many blocks of about ``BLOCK_BYTES`` as its measured size needs, and each block is
    broadcast and searched over all documents.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("long"), F.col("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    out = None
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).distinct().collect()
        rows.sort()
        index = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows], edits))
        leaks = texts.mapInArrow(_search(index), _LEAKS)
        out = leaks if out is None else out.unionByName(leaks)
    return out


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = index.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in blocks(text_bytes(batch.column(1))):
                leaks = searched.leaks(texts[part])
                ids = batch.column(0)[part].to_pylist()
                columns = (
                    pa.array([ids[t] for t, _, _ in leaks], pa.int64()),
                    pa.array([searched.item_ids[i] for _, i, _ in leaks], pa.int64()),
                    pa.array([e for _, _, e in leaks], pa.int32()),
                    pa.array([len(searched.items[i]) for _, i, _ in leaks], pa.int32()),
                )
                yield pa.RecordBatch.from_arrays(list(columns), names=["doc_id", "item_id", "edits", "item_words"])

    return run


def drop_leaked(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = find_leaks(documents, benchmark, edits).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return documents.join(leaked, documents["doc_id"] == F.col("_leaked_id"), "left_anti")
