"""Removal of word windows that already occur earlier in the corpus.

Every window of ``window`` consecutive words is hashed (Rabin-Karp). A window is repeated if the
same word sequence also starts earlier: in a document with a smaller id, or earlier in the same
document. All words that repeated windows cover are removed; overlapping windows merge into maximal
intervals.

One row per window would make the shuffle several times the corpus. Consecutive windows are
therefore shipped together: each window has an anchor, the smallest hash of its ``window - 8``-word
parts, and neighbouring windows mostly share it. Equal windows have equal anchors, so they meet in
one group whatever surrounds them. Each task first settles the repeats inside its own block of
documents and ships only first occurrences: a passage found in very many documents costs one row
per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqicast.llm.words import blocks, group_starts, mix, split_words, text_bytes, window_hashes

WINDOW = 20
_PARTS = 9
_BLOCK_BYTES = 1 << 22
_RUNS = "anchor long, doc_id long, start int, stop int, windows binary"
_NO_WINDOWS = b""


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span, out = 1, values
    while span < size:
        step = min(span, size - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)


_RUN_SCHEMA = pa.schema(
    [("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("windows", pa.binary())]
)
_INTERVAL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _window_runs(window: int):
    """Map side: runs of first occurrences with their anchors, and the windows settled in the block."""

    def block_runs(ids: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(ids, kind="stable")
        ids, words = ids[order], split_words([texts[i] for i in order])
        hashes, doc = words.hashes(), words.texts
        whole = window_hashes(hashes, window)
        if not len(whole):
            return
        parts = min(_PARTS, window)
        anchors = _sliding_minimum(window_hashes(hashes, window - parts + 1), parts)
        at = np.flatnonzero(doc[: len(whole)] == doc[window - 1 :])  # windows within one document
        if not len(at):
            return
        whole, anchors, doc = whole[at], anchors[at], doc[at]
        place = at - words.first[doc]
        by_hash = np.argsort(whole, kind="stable")
        first = np.zeros(len(at), bool)
        first[by_hash[group_starts(whole[by_hash])]] = True

        def runs(chosen: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            breaks = np.diff(at[chosen], prepend=-2) != 1
            for key in keys:
                breaks[1:] |= key[chosen][1:] != key[chosen][:-1]
            begin = np.flatnonzero(breaks)
            return begin, np.append(begin[1:], len(chosen))

        repeated = np.flatnonzero(~first)
        if len(repeated):
            begin, end = runs(repeated, doc)
            begin, end = repeated[begin], repeated[end - 1]
            spread = mix((ids[doc[begin]] ^ (place[begin] << 40)).astype(np.uint64)).view(np.int64)
            yield _batch(_RUN_SCHEMA, spread, ids[doc[begin]], place[begin], place[end] + window, [_NO_WINDOWS] * len(begin))
        kept = np.flatnonzero(first)
        begin, end = runs(kept, doc, anchors)
        packed = mix(whole[kept]).astype(np.uint32).tobytes()
        at_run = kept[begin]
        yield _batch(
            _RUN_SCHEMA,
            anchors[at_run].view(np.int64),
            ids[doc[at_run]],
            place[at_run],
            place[kept[end - 1]] + window,
            [packed[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), text_bytes(batch.column(1))
            for part in blocks(texts, _BLOCK_BYTES):
                yield from block_runs(ids[part], texts[part])

    return run


def _later_occurrences(window: int):
    """Reduce side, over rows sorted by anchor, document and start: intervals of repeated windows.

    Between batches it keeps the distinct windows of the last anchor only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_anchor, seen = None, np.empty(0, np.uint32)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc, start, stop = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            packed = batch.column(4)
            counts = (stop - start - window + 1).astype(np.int64)
            sizes = np.diff(np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset)) // 4
            settled = sizes == 0
            if settled.any():
                yield _batch(_INTERVAL_SCHEMA, doc[settled], start[settled], stop[settled])
            same = np.concatenate([[anchor[0] == last_anchor], anchor[1:] == anchor[:-1]])
            shared = same | np.append(same[1:], True)  # the last row's group may go on in the next batch
            rows = np.flatnonzero(shared & ~settled)
            if not len(rows):
                last_anchor, seen = anchor[-1], np.empty(0, np.uint32)
                continue
            data = np.frombuffer(b"".join(packed.take(pa.array(rows)).to_pylist()), np.uint32)
            row = np.repeat(rows, counts[rows])
            offset = np.arange(len(data)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
            group = np.cumsum(~same)[row]
            if anchor[0] == last_anchor:
                data, group = np.concatenate([seen, data]), np.concatenate([np.zeros(len(seen), np.int64), group])
                row, offset = (np.concatenate([np.full(len(seen), -1), x]) for x in (row, offset))
            key = (group.astype(np.uint64) << np.uint64(32)) | data
            order = np.argsort(key, kind="stable")
            later = np.ones(len(key), bool)
            later[order[group_starts(key[order])]] = False
            hit = np.flatnonzero(later & (row >= 0))
            if len(hit):
                begin = np.flatnonzero((np.diff(row[hit], prepend=-2) != 0) | (np.diff(offset[hit], prepend=-2) != 1))
                end = np.append(begin[1:], len(hit)) - 1
                at = row[hit[begin]]
                yield _batch(_INTERVAL_SCHEMA, doc[at], start[at] + offset[hit[begin]], start[at] + offset[hit[end]] + window)
            of_last = group == np.cumsum(~same)[-1]
            last_anchor, seen = anchor[-1], np.unique(data[of_last])

    return run


def repeated_intervals(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word intervals (doc_id, start, stop) covered by windows that also start earlier; they may overlap."""
    runs = documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_window_runs(window), _RUNS)
    return (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_later_occurrences(window), "doc_id long, start int, stop int")
    )


def _without_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, intervals = text_bytes(batch.column(1)), batch.column(2).to_pylist()
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(texts, intervals, strict=True):
            words = text.split()  # bytes.split() takes exactly the six ASCII white space characters
            n_words.append(len(words))
            if spans:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in spans], 1)
                np.add.at(edges, [s["stop"] for s in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_substrings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words covered by repeated windows of ``window`` words.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns doc_id, n_words,
    n_removed and kept_text (kept words joined by one space). A null text has no words; a text of
    fewer than ``window`` words is kept whole; of equal texts the one with the smallest id stays.
    """
    intervals = repeated_intervals(documents, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("intervals")
    )
    return (
        documents.select(F.col("doc_id").cast("long"), F.col("text"))
        .join(intervals, "doc_id", "left")
        .mapInArrow(_without_intervals, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def removal_digest(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the counts of :func:`remove_repeated_substrings` and the SHA-256 of the kept text."""
    return remove_repeated_substrings(documents, window).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
