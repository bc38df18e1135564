"""Quality rules learned as an ordered decision list over text statistics.

Sequential covering: each rule is a conjunction of thresholds, grown greedily by information gain on
two thirds of the labelled rows still uncovered and pruned on the rest. The list of rules becomes one
Spark conditional expression, so it reads as text, and scoring a document is a chain of comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqicast.llm.words import blocks, mix, span_hashes, split_words, text_bytes, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_bars", "n_marks")
_SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
SAMPLE_ROWS = 20_000


def _byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_TABLES = {
    "n_symbols": _byte_set(_SYMBOLS),
    "n_upper": _byte_set(bytes(range(65, 91))),
    "n_letters": _byte_set(bytes(range(65, 91)) + bytes(range(97, 123))),
    "n_bars": _byte_set(b"|"),
    "n_marks": _byte_set(b"!?"),
}


def _repeats(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row whether the same key occurs earlier in its group, and whether it occurs elsewhere at all."""
    keys = mix(keys ^ mix(groups.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    anywhere[order[1:][same]] = True
    anywhere[order[:-1][same]] = True
    return earlier, anywhere


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS`` for each text.

    ``n_dup_lines``: lines with a word that equal an earlier line of the text. ``n_repeat_words``:
    words inside 3-word windows that occur twice or more in the text.
    """
    words = split_words(texts)
    n = len(texts)
    data, starts, ends = words.data, words.starts, words.ends

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, words.text_starts[:-1], dtype=np.int64)

    out = {"n_words": words.counts.astype(np.int64)}
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts], inside[ends] = 1, -1
    out["word_chars"] = per_text(np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & ((data & 0xC0) != 0x80))
    out |= {name: per_text(table[data]) for name, table in _TABLES.items()}

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text_of_line = np.searchsorted(words.text_starts, line_starts, side="right") - 1
    earlier, _ = _repeats(span_hashes(data, line_starts, line_ends), text_of_line)
    out["n_dup_lines"] = np.bincount(text_of_line[earlier], minlength=n).astype(np.int64)

    text_of_word = words.texts
    triples = window_hashes(words.hashes(), 3)
    at = np.flatnonzero(text_of_word[: len(triples)] == text_of_word[2:]) if len(triples) else np.empty(0, np.int64)
    _, repeated = _repeats(triples[at], text_of_word[at])
    covered = np.zeros(len(text_of_word), bool)
    for step in range(3):
        covered[at[repeated] + step] = True
    out["n_repeat_words"] = np.bincount(text_of_word[covered], minlength=n).astype(np.int64)
    return out


def with_text_counts(documents: DataFrame, column: str = "text_counts") -> DataFrame:
    """Add a struct column with the statistics of the whole ``text``; a null text counts as empty."""
    position = documents.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(position))
            parts = [text_counts(texts[part]) for part in blocks(texts)]
            counts = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(counts, names=list(COUNTS))], names=[*batch.schema.names, column]
            )

    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    return documents.mapInArrow(count, documents.withColumn(column, F.lit(None).cast(kind)).schema)


def _features(counts: Column) -> dict[str, Column]:
    """Scale-free statistics that the rules compare with thresholds; all defined for empty texts."""
    words, letters = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["n_letters"], F.lit(1))
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "bars_per_word": counts["n_bars"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "duplicate_lines_per_word": counts["n_dup_lines"] / words,
        "repeated_word_share": counts["n_repeat_words"] / words,
        "upper_share": counts["n_upper"] / letters,
        "mean_word_length": counts["word_chars"] / words,  # last: it differs by language, and ties go to the first
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(feature, above, threshold)`` tests that marks a document as low quality."""

    tests: tuple[tuple[str, bool, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {value:.4g}" for name, above, value in self.tests)

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(rows.values()))), bool)
        for name, above, value in self.tests:
            out &= (rows[name] > value) == above
        return out

    def condition(self, features: dict[str, Column]) -> Column:
        out = F.lit(True)
        for name, above, value in self.tests:
            out = out & ((features[name] > value) if above else (features[name] <= value))
        return out


def _best_test(rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, tuple[str, bool, float] | None]:
    """The threshold with the highest gain: covered bad rows times the rise in the log share of bad rows."""
    best: tuple[float, tuple[str, bool, float] | None] = (1e-9, None)
    base = np.log2(bad.mean())
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        ranked, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        if not len(cuts):
            continue
        below, size = hits[cuts], cuts + 1
        for above, covered, count in ((False, below, size), (True, hits[-1] - below, len(values) - size)):
            gain = covered * (np.log2(np.maximum(covered, 1e-9) / count) - base)
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                best = (float(gain[i]), (name, above, float((ranked[cuts[i]] + ranked[cuts[i] + 1]) / 2)))
    return best


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = rule.covers(rows)
    hits = int((covered & bad).sum())
    return (2 * hits - int(covered.sum())) / max(int(covered.sum()), 1)


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_rows: int = 3, seed: int = 7
) -> list[Rule]:
    """Sequential covering: learn one rule, set aside the rows it covers, go on while rules stay precise.

    A rule is kept if at least ``min_precision`` of the rows it covers, and ``min_rows`` of them, are
    bad. Without bad rows, or if nothing separates them, the list is empty and everything is kept.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    fold = np.random.default_rng(seed).random(len(bad)) < 2 / 3

    def take(mask: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[mask] for name, values in rows.items()}

    while (grow := left & fold & bad).any():
        tests: tuple[tuple[str, bool, float], ...] = ()
        inside = left & fold
        while bad[inside].any() and not bad[inside].all():
            _, test = _best_test(take(inside), bad[inside])
            if test is None:
                break
            tests += (test,)
            inside &= Rule((test,)).covers(rows)
        if not tests:
            break
        held = left & ~fold
        choices = [Rule(tests[: i + 1]) for i in range(len(tests))]
        rule = max(choices, key=lambda r: (_worth(r, take(held), bad[held]), -len(r.tests)))
        covered = rule.covers(rows) & left
        if (covered & bad).sum() < min_rows or (covered & bad).sum() < min_precision * covered.sum() or not (covered & grow).any():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn the list from at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows with another value or null don't count; a
    document labelled both ways counts as good). Only the sample's statistics reach the driver.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counted = with_text_counts(labelled)
    features = _features(F.col("text_counts"))
    table = counted.select("doc_id", "good", *[c.alias(n) for n, c in features.items()]).toPandas().sort_values("doc_id")
    if table.empty:
        return []
    return learn_rules({n: table[n].to_numpy(float) for n in features}, table["good"].to_numpy() == 0)


def keep_expression(rules: list[Rule], counts: Column) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds, else true."""
    features, verdict = _features(counts), F
    for rule in rules:
        verdict = verdict.when(rule.condition(features), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed(counts: Column) -> Column:
    """Texts of under 50 words, or of which over half the words lie in repeated 3-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``. Takes doc_id and text; a null text is empty."""
    counts = F.col("text_counts")
    return with_text_counts(documents.select("doc_id", "text")).select(
        "doc_id",
        *[counts[c].alias(c) for c in COUNTS[:5]],
        base_failed(counts).alias("base_failed"),
        (~base_failed(counts) & keep_expression(rules, counts)).alias("kept"),
    )


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base limits and the rules, with all their columns."""
    name = "_quality_counts"
    while name in documents.columns:
        name = "_" + name
    counts = F.col(name)
    kept = with_text_counts(documents, name).where(~base_failed(counts) & keep_expression(rules, counts))
    return kept.drop(name)
