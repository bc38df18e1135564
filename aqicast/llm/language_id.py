"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of lower-cased texts per language in Spark; the table of log probabilities
has a fixed size (``BUCKETS`` rows, one column per language) and goes to the executors as a broadcast
variable. A text is scored as the product of its sparse n-gram counts with that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_BLOCK_CHARS = 1 << 20
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts, the index of its text, and whether each text has a letter.

    Runs of characters that are not letters count as one space, so digits, marks and layout say
    nothing about the language. N-grams don't reach into the next text.
    """
    chars = np.frombuffer((" ".join(texts) + " ").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t.lower()) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    letter = ((chars >= 97) & (chars <= 122)) | ((chars >= 0xC0) & _is_letter(chars))
    keep = letter | np.concatenate([[True], letter[:-1]])
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    chars, owner = np.where(letter, chars, np.uint32(32))[keep], owner[keep]
    found, owners = [], []
    for order in ORDERS:
        count = len(chars) - order + 1
        if count <= 0:
            continue
        value = np.full(count, order, np.uint32)
        for step in range(order):
            value = (value ^ chars[step : step + count]) * _MULTIPLIERS[step]
            value ^= value >> np.uint32(15)
        inside = owner[:count] == owner[order - 1 :]
        found.append((value % np.uint32(BUCKETS))[inside])
        owners.append(owner[:count][inside])
    return np.concatenate(found), np.concatenate(owners), has_letter


def _is_letter(chars: np.ndarray) -> np.ndarray:
    """Unicode letters, looked up once per distinct character."""
    distinct, back = np.unique(chars, return_inverse=True)
    return np.array([chr(c).isalpha() for c in distinct], bool)[back]


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    start, block, size = 0, [], 0
    for i, text in enumerate(texts):
        if block and size + len(text or "") > _BLOCK_CHARS:
            yield start, block
            start, block, size = i, [], 0
        block.append(text or "")
        size += len(text or "")
    if block:
        yield start, block


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and log P(n-gram bucket | language) with the log priors."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text (ties: the first by name) and a score from 0 to 1.

        The score is the posterior probability with evidence averaged over a text's n-grams and
        weighted as if it had at most 100, so that long texts don't all score 1. Null texts, texts
        without a letter and models without languages give ``und`` and 0.
        """
        names, scores = [], []
        for _, block in _blocks(texts):
            buckets, owner, has_letter = _ngrams(block)
            size = np.bincount(owner, minlength=len(block))
            if not self.languages:
                names += [UNKNOWN] * len(block)
                scores.append(np.zeros(len(block)))
                continue
            evidence = np.stack(
                [np.bincount(owner, self.log_likelihood[buckets, k], len(block)) for k in range(len(self.languages))], axis=1
            )
            best = np.argmax(evidence + self.log_prior, axis=1)
            softened = evidence * (np.minimum(size, 100) / np.maximum(size, 1))[:, None] + self.log_prior
            share = np.exp(softened - softened.max(axis=1, keepdims=True))
            score = share[np.arange(len(block)), best] / share.sum(axis=1)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
            scores.append(np.where(has_letter, score, 0.0))
        return names, np.concatenate(scores) if scores else np.empty(0)


def fit(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` with a text and a lang.

    Each task sums n-gram counts per language, and Spark adds up these fixed-size vectors by language
    and slice. What reaches the driver has the size of the model.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts_of[lang] = texts_of.get(lang, 0) + len(own)
                for _, block in _blocks(own):
                    total += np.bincount(_ngrams(block)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * slices),
                    pa.array(range(slices), pa.int32()),
                    pa.array([texts_of[lang]] * slices, pa.int64()),
                    pa.array(total.reshape(slices, -1).tolist(), pa.list_(pa.int64())),
                ],
                names=["lang", "slice", "texts", "counts"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], list] = {}
        for batch in batches:
            for lang, part, texts, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault((lang, part), [0, np.zeros(len(counts), np.int64)])
                total[0] += texts
                total[1] += counts
        if totals:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in totals]),
                    pa.array([k[1] for k in totals], pa.int32()),
                    pa.array([t[0] for t in totals.values()], pa.int64()),
                    pa.array([t[1].tolist() for t in totals.values()], pa.list_(pa.int64())),
                ],
                names=["lang", "slice", "texts", "counts"],
            )

    schema = "lang string, slice int, texts long, counts array<bigint>"
    rows = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), F.col("text"))
        .mapInArrow(count, schema)
        .repartition("lang", "slice")
        .mapInArrow(add, schema)
        .collect()
    )
    languages = tuple(sorted({r["lang"] for r in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    counts, texts = np.full((BUCKETS, len(languages)), smoothing), np.zeros(len(languages))
    width = BUCKETS // slices
    for r in rows:
        k = languages.index(r["lang"])
        counts[r["slice"] * width : (r["slice"] + 1) * width, k] += r["counts"]
        texts[k] = r["texts"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(texts / texts.sum()))


def identify(documents: DataFrame, model: LanguageModel, *carried: Column) -> DataFrame:
    """Per document: doc_id, any ``carried`` columns, lang_pred and score. Reads only the text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    chosen = documents.select(F.col("doc_id"), *carried, F.col("text").alias("_text"))
    names = chosen.columns[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = shared.value.predict(batch.column(len(names)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*names, "lang_pred", "score"],
            )

    schema = chosen.drop("_text").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return chosen.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training: CRC-32 of the id's text, modulo 4, is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
