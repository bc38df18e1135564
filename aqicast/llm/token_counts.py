"""Token counts that follow edits without encoding a text again.

A text is cut into segments at places where the tokenizer always starts a new unit, and a binary tree over
the segments keeps sums of lengths and token counts. An edit finds its segments by descending the tree,
encodes them anew with enough context to reach safe cuts again, and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARS = 256
# Pre-token pattern of the vocabulary: contractions, words, numbers and marks with a leading space, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One space between two visible characters always opens a pre-token.
_CUT = re.compile(r"(?<=[!-~À-ɏ])(?= [!-~À-ɏ])")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """One encoder per process and rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class SegmentTree:
    """Segments of a text under binary sums of characters and tokens.

    Node i has the children 2i and 2i + 1; leaves start at ``width``. A leaf that edits have grown stays one
    leaf: its text is cut again only when it is counted.
    """

    def __init__(self, text: str, encoder: tiktoken.Encoding):
        self.encoder = encoder
        self.leaves = cut_segments(text) or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.encoded_chars = 0
        for i, leaf in enumerate(self.leaves):
            self._count(i, leaf)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)
        self.encoded_chars = 0

    def _count(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self.chars[self.width + leaf] = len(text)
        self.tokens[self.width + leaf] = len(self.encoder.encode_ordinary(text))
        self.encoded_chars += len(text)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, position: int) -> tuple[int, int]:
        """Leaf that holds a character position, and where the leaf starts; the end belongs to the last leaf with text."""
        if not self.chars[1]:
            return 0, 0
        position = min(position, self.chars[1] - 1)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end`` and count what that touches."""
        first, origin = self.find(start)
        last, last_origin = self.find(max(start, end - 1))
        tail = self.leaves[last][max(0, end - last_origin) :]
        text = self.leaves[first][: start - origin] + new + tail
        # Context: take in neighbours until both borders are safe cuts again.
        low, high = first, last
        while low > 0 and not self._safe(self.leaves[low - 1][-1:], text[:2]):
            low -= 1
            text = self.leaves[low] + text
        while high + 1 < len(self.leaves) and not self._safe(text[-1:], self.leaves[high + 1][:2]):
            high += 1
            text += self.leaves[high]
        self._count(low, text)
        for leaf in range(low + 1, high + 1):
            self._count(leaf, "")
        nodes = {(self.width + leaf) // 2 for leaf in range(low, high + 1)}
        while nodes and 0 not in nodes:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes}

    @staticmethod
    def _safe(before: str, after: str) -> bool:
        """May a segment end with the character ``before`` if the next one starts with the two of ``after``?"""
        return len(before) == 1 and _CUT.search(before + after) is not None


def cut_segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Pieces of at least ``size`` characters that start at safe cuts; their token counts add up to the text's."""
    cuts, position = [0], size
    while found := _CUT.search(text, position):
        cuts.append(found.start())
        position = found.start() + size
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True) if b > a]


def count_after_edits(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: doc_id, tokens before and after its edits, and the characters encoded for the edits.

    ``edits`` is a column of (start, end, text) structs, with positions in code points of the original text, end
    exclusive. They are applied from the last to the first; of overlapping edits the earlier one is cut short.
    A null text is empty, null edits are none, and a null replacement deletes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file)
        for batch in batches:
            before, after, encoded = [], [], []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                tree = SegmentTree(text.as_py() or "", encoder)
                before.append(tree.total)
                limit = tree.chars[1]
                for edit in sorted(filter(None, edits.as_py() or []), key=lambda e: (e["start"], e["end"]), reverse=True):
                    start = min(max(edit["start"], 0), limit)
                    tree.replace(start, max(start, min(edit["end"], limit)), edit["text"] or "")
                    limit = start
                after.append(tree.total)
                encoded.append(tree.encoded_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in (before, after, encoded))],
                names=["doc_id", "n_tokens", "n_tokens_after", "n_chars_encoded"],
            )

    chosen = documents.select(F.col("doc_id").cast("long"), "text", F.col("edits"))
    return chosen.mapInArrow(count, "doc_id long, n_tokens long, n_tokens_after long, n_chars_encoded long")
