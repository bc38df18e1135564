"""Token sequences for training, packed by binary decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two in n, with as many
pieces of the longest allowed length as fit. Pieces of equal length form a bucket, from which batches
are drawn: no sequence holds two documents, and none needs padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqicast.llm.words import blocks, text_bytes

MAX_LENGTH = 2048
END_ID = 1
_CACHED_WORDS = 300_000
_ENCODED_BYTES = 1 << 22  # of text at once: larger blocks repeat fewer words, smaller ones take less memory
# Words of visible ASCII characters and Latin letters, and the units that the merge table sees of them.
_PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_UNITS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
# Byte-level vocabularies write each byte as a visible character: itself, or the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder(dict):
    """Token ids of whole texts, by distinct words, for a byte-level BPE that lower-cases and drops white space.

    Such a tokenizer never joins characters across white space, so a text's ids are those of its
    words in order. Words are cut at ASCII white space, and each distinct word of a block of texts is looked up
    once. Words of plain characters are split into the units of the merge table, each merged once; all others pass
    through the whole tokenizer. When more than ``_CACHED_WORDS`` words are known, they become the older ones,
    of which only those that occur again before the next such change are kept.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._merges = self._tokenizer.model
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        lower = word.lower()  # ASCII letters; the others follow below
        if lower.isalpha():
            return self[lower] if lower != word else self._merged(lower.decode())
        if lower[:-1].isalpha() and not lower[-1:].isdigit():  # a word and its punctuation mark
            return self[lower[:-1]] + self[lower[-1:]]
        text = word.decode()
        units = _UNITS.findall(text.lower()) if _PLAIN.fullmatch(text) and "<|" not in text else []
        if len(units) > 1:
            return b"".join([self[unit.encode()] for unit in units])
        if units:
            return self._merged(units[0].encode().decode("latin-1").translate(_BYTE_SYMBOLS))
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, unit: str) -> bytes:
        return array("I", [token.id for token in self._merges.tokenize(unit)]).tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self) > _CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        # Plain ASCII is lower-cased at once; elsewhere that could change how marks combine with letters.
        lowered = [text.lower() if text.isascii() and b"<|" not in text else text for text in texts]
        split = pc.ascii_split_whitespace(pa.array(lowered, pa.string()))
        words = split.flatten().dictionary_encode()
        known = pa.array([self[word] for word in words.dictionary.cast(pa.binary()).to_pylist()], pa.large_binary())
        # Taking every word's ids in order lays them out as one array.
        _, offsets, ids = known.take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(ids or b"", np.uint32, ends[-1]), ends[1:-1])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process and vocabulary file."""
    return WordEncoder(path)


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Full pieces first, then the powers of two in the remainder, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("ids", pa.list_(pa.int32())),
    ]
)


def pack(
    documents: DataFrame, tokenizer_file: str, longest: int = MAX_LENGTH, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, ids_crc32, ids, bucket, sequence_id, offset.

    Every document ends with ``end_id``; a null text is empty and yields that id alone. ``longest``
    is a power of two. ``bucket`` is the binary logarithm of the length; rows of one bucket stack into
    batches without padding. The file names a ``tokenizers`` vocabulary that drops white space and is
    present on every executor. ``with_ids=False`` leaves ``ids`` null where only the layout is wanted.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), text_bytes(batch.column(1))
            for part in blocks(texts, _ENCODED_BYTES):
                rows: list[list] = [[] for _ in _PIECES]
                for doc_id, ids in zip(doc_ids[part], encoder.encode(texts[part]), strict=True):
                    ids, start = np.append(ids, np.uint32(end_id)).astype("<u4"), 0
                    for length in piece_lengths(len(ids), longest):
                        piece = ids[start : start + length]
                        values = (doc_id, start, length, len(ids), zlib.crc32(piece.tobytes()), piece.view(np.int32) if with_ids else None)
                        for column, value in zip(rows, values, strict=True):
                            column.append(value)
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _PIECES, strict=True)], schema=_PIECES)

    pieces = documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids array<int>"
    )
    return pieces.withColumns(
        {
            "bucket": F.log2("length").cast("int"),
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
        }
    )
