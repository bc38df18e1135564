"""Secrets in texts: known key formats, and strings too random to be words, by Spark functions alone.

Spans count code points and exclude their end. Matches and the text between them come from two regular-
expression functions; their lengths add up to the positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 20
# (kind, pattern, group that must have a length, that length); the order breaks ties between spans.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
# Character classes of a whole candidate, with the entropy in bits that a window of 20 must reach. Random
# strings stay above these limits in almost every window; words, numbers and paths stay below. Long identifiers
# reach the entropy of keys without mixed digits and cases, but they seldom switch between kinds of characters as often.
CLASSES = (
    (r"^[0-9]+$", None),
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/=_-]+$", 3.6),
    (r"^(?=(?:.*?[0-9][a-z]){2})[a-z0-9+/=_-]+$", 3.4),
    (r"^(?=(?:.*?(?:[A-Z][0-9]|[0-9][A-Z])){2})[A-Z0-9+/=_-]+$", 3.4),
    (r"^(?=(?:.*?(?:[A-Z]{2}[a-z]|[A-Z][a-z][A-Z])){2})[A-Za-z+/=_-]+$", 3.4),
)
# Placeholders and public identifiers that look random but open nothing.
ALLOWED = (
    r"(?i)example|sample|placeholder|dummy|changeme|your[_-]",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
MASK = "[SECRET]"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Positions of the non-overlapping matches whose ``group`` has at least ``least`` characters."""
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"),
        F.split(text, pattern, -1).alias("before"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["before"])
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(F.length(match["part"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN)
    )


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_stretch(value: Column, least: Column) -> Column:
    """First and last position of the windows of ``value`` whose Shannon entropy reaches ``least``, or null.

    The sum over c * log2(c) changes only by the character that enters the window and the one that
    leaves, so each step needs two counts.
    """

    def step(state: Column, i: Column) -> Column:
        window = F.substring(value, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        new, old = F.substring(value, i, F.lit(1)), F.substring(value, i - WINDOW, F.lit(1))

        def count(char: Column) -> Column:
            return F.length(window) - F.length(F.replace(window, char, F.lit("")))

        leaving = i > WINDOW
        gone = F.when(leaving, _weight(count(old) - 1) - _weight(count(old))).otherwise(F.lit(0.0))
        had = count(new) - F.when(leaving & (old == new), 1).otherwise(0)
        total = state["total"] + gone + _weight(had + 1) - _weight(had)
        high = (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= least)
        return F.struct(
            total.alias("total"),
            F.when(high & state["first"].isNull(), i - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(high, i).otherwise(state["last"]).alias("last"),
        )

    none = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), none, step)


def _random_spans(text: Column, known: Column) -> Column:
    """Random-looking strings outside the ``known`` spans (in order of start) and not on the allow-list."""

    def inspect(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(value.rlike(pattern), F.lit(bits).cast("double")).otherwise(least)
        for pattern in ALLOWED:
            least = F.when(value.rlike(pattern), F.lit(None).cast("double")).otherwise(least)
        stretch = F.when(least.isNotNull(), random_stretch(value, least))
        return F.struct(
            (span["start"] + stretch["first"]).alias("start"),
            F.lit(len(FORMATS)).alias("rank"),
            (span["start"] + stretch["last"]).alias("end"),
            F.lit("entropy").alias("kind"),
        )

    def outside(span: Column) -> Column:
        """The parts of a candidate before, between and after the known spans, if they fill a window."""
        inner = F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        ends = F.array_append(inner, span.withField("start", span["end"]))
        start = F.struct(span["start"].alias("at"), F.array().cast(SPAN).alias("parts"))

        def cut(state: Column, k: Column) -> Column:
            part = F.struct(state["at"].alias("start"), span["rank"].alias("rank"), k["start"].alias("end"), span["kind"].alias("kind"))
            parts = F.when(k["start"] - state["at"] >= WINDOW, F.array_append(state["parts"], part)).otherwise(state["parts"])
            return F.struct(F.greatest(state["at"], k["end"]).alias("at"), parts.alias("parts"))

        return F.aggregate(ends, start, cut, lambda state: state["parts"])

    candidates = F.flatten(F.transform(_spans(text, "entropy", len(FORMATS), CANDIDATE, 0, WINDOW), outside))
    return F.filter(F.transform(candidates, inspect), lambda s: s["start"].isNotNull())


def with_secret_spans(documents: DataFrame, base: str = "base_spans", spans: str = "secret_spans") -> DataFrame:
    """Add two array columns of (start, rank, end, kind): the known formats, and those with the random strings.

    Both are in order of start, then kind. A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumn(base, F.array_sort(F.concat(*[_spans(text, k, i, *rest) for i, (k, *rest) in enumerate(FORMATS)])))
    return found.withColumn(spans, F.array_sort(F.concat(base, _random_spans(text, F.col(base)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, matches per known format, their digest, and all spans as ``kind:start:end`` text."""
    base = F.col("base_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_secret_spans(documents.select("doc_id", "text")).select(
        "doc_id",
        *[count(kind) for kind, *_ in FORMATS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mask; a column ``n_chars`` follows the new text.

    All rows and columns stay. Overlapping spans become one mask; null texts stay null.
    """
    base, spans = "_base_spans", "_secret_spans"
    while {base, spans} & set(documents.columns):
        base, spans = "_" + base, "_" + spans
    text = F.col("text")

    def copy(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mask = F.when((span["start"] >= state["at"]) | (state["at"] == 0), F.lit(MASK)).otherwise(F.lit(""))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["parts"], F.concat(gap, mask)).alias("parts")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        F.col(spans), start, copy, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    out = with_secret_spans(documents, base, spans).withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*documents.columns)


def masking_edits(documents: DataFrame, also: str | None = None, column: str = "edits") -> DataFrame:
    """Add the edits (start, end, text) that mask each secret in ``text``, and each match of the pattern ``also``."""
    found, spans = with_secret_spans(documents), F.col("secret_spans")
    if also:
        spans = F.concat(spans, _spans(F.coalesce("text", F.lit("")), "other", len(FORMATS) + 1, also, 0, 0))
    edits = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(MASK).alias("text")))
    return found.withColumn(column, edits).drop("base_spans", "secret_spans")
