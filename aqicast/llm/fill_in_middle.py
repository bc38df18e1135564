"""Fill-in-the-middle training texts: a document's middle moves behind its suffix, with markers between.

Texts are cut at units: a word with the white space before it, or the white space that ends the text. Finding
the k-th unit of a long text takes an index over blocks of fixed size: a Fenwick tree holds the units and the
code points of each block, a descent by powers of two finds the block that holds the cut, and only that
block is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqicast.llm.words import WHITESPACE, blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
BLOCK_BYTES = 4096
_BLANK = np.isin(np.arange(256), list(WHITESPACE))
_COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class UnitIndex:
    """Units and code points of one non-empty UTF-8 text, by blocks of ``block`` bytes."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self._data, self._block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        units = np.add.reduceat(self._unit_ends(0, len(text)), starts, dtype=np.int64)
        chars = np.add.reduceat(self._first_bytes(0, len(text)), starts, dtype=np.int64)
        self.units = int(units.sum())
        self._tree = [(0, 0), *zip(units.tolist(), chars.tolist(), strict=True)]
        for node in range(1, len(self._tree)):  # the nodes before it have added theirs already
            above = node + (node & -node)
            if above < len(self._tree):
                self._tree[above] = tuple(a + b for a, b in zip(self._tree[above], self._tree[node], strict=True))

    def _unit_ends(self, start: int, stop: int) -> np.ndarray:
        """Is each byte the last one of a unit?"""
        blank = _BLANK[self._data[start : stop + 1]]
        at_end = stop >= len(self._data)
        following = np.append(blank[1:], True) if at_end else blank[1:]
        ends = ~blank[: stop - start] & following
        if at_end:
            ends[-1] = True
        return ends

    def _first_bytes(self, start: int, stop: int) -> np.ndarray:
        """Does each byte begin a code point?"""
        return (self._data[start:stop] & 0xC0) != 0x80

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``unit``-th unit, counted from 1; 0 gives the start."""
        if not unit:
            return 0, 0
        node = chars = 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step := step >> 1:
            if node + step < len(self._tree) and self._tree[node + step][0] < unit:
                node += step
                unit, chars = unit - self._tree[node][0], chars + self._tree[node][1]
        start = node * self._block
        stop = min(start + self._block, len(self._data))
        end = start + int(np.flatnonzero(self._unit_ends(start, stop))[unit - 1]) + 1
        return end, chars + int(self._first_bytes(start, end).sum())


def _transform(doc_id: int | None, text: bytes, seed: int, rate: int, spm_rate: int) -> tuple:
    index = UnitIndex(text) if text else None
    n = index.units if index else 0
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    prefix, suffix, middle = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not index or chosen % 100 >= rate or any(marker in text for marker in (prefix, suffix, middle)):
        return doc_id, n, "plain", None, None, text
    (start, before), (stop, until) = (index.end_of(cut) for cut in sorted((first % (n + 1), second % (n + 1))))
    head, body, tail = text[:start], text[start:stop], text[stop:]
    if order % 100 < spm_rate:
        form, parts = "spm", [suffix, tail, prefix, head, middle, body]
    else:
        form, parts = "psm", [prefix, head, suffix, tail, middle, body]
    return doc_id, n, form, before, until - before, b"".join(parts)


def fill_in_middle(documents: DataFrame, seed: int = SEED, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Per document: doc_id, n (its units), form, prefix_chars, middle_chars and the output text.

    ``rate`` percent of the documents are transformed, ``spm_rate`` percent of those with the suffix first
    (form ``spm``, else ``psm``). The draws hash the seed and the doc_id, so reruns and any partitioning give
    the same texts. Null texts are empty. Empty texts and texts that hold a marker stay ``plain``, with null
    lengths. A null doc_id draws as an empty one; repeated rows are transformed alike.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
        + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), text_bytes(batch.column(1))
            for part in blocks(texts):
                rows = [_transform(i, t, seed, rate, spm_rate) for i, t in zip(ids[part], texts[part], strict=True)]
                *columns, output = zip(*rows, strict=True)
                arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=False)]
                arrays.append(pa.array(output, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, _COLUMNS)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output in the given form."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    first, second, third = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, third, second)).when(form == "spm", F.concat(second, third, first)).otherwise(output)
