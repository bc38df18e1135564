"""Removal of lines that many documents share, such as licence headers, menus and notices.

Lines compare by a key: white space stripped at both ends, A-Z in lower case. Hashes of the keys are
range-partitioned by key and document and sorted by position, so one very common line spreads over many
partitions; there the first occurrence in each document streams past and counts once. What goes back to the
documents is not text but a compressed bitmap per document: 64 lines a word, words without a dropped line
left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqicast.llm.group_join import join_groups
from aqicast.session import checkpoint_dir

MIN_DOCUMENTS = 10
MIN_CHARS = 1
_STRIPPED = " \t\n\v\f\r"


def text_lines(text: Column) -> Column:
    """Lines of a text, cut at line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What must be equal for two lines to count as the same."""
    stripped = F.btrim(line, F.lit(_STRIPPED))
    is_ascii = F.octet_length(stripped) == F.length(stripped)
    return F.when(is_ascii, F.lower(stripped)).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False
) -> DataFrame:
    """Per document that loses lines: ``kept``, a map from line number / 64 to a word with a bit for each kept line.

    A line goes if its key has at least ``min_chars`` characters and occurs in at least ``min_documents``
    documents. ``keep_first`` spares the occurrence with the smallest doc_id and position. Words whose lines
    all stay, and documents that lose nothing, have no entry. Rows with the same doc_id count as one document
    and must be copies; documents without a doc_id count as one and lose nothing.
    """
    lines = documents.select(F.col("doc_id"), F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    keyed = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    checkpoint_dir(documents.sparkSession)
    occurrences = keyed.select("doc_id", "position", F.unhex(F.md5("line")).alias("line")).checkpoint()
    in_order = occurrences.repartitionByRange("line", "doc_id").sortWithinPartitions("line", "doc_id", "position")
    in_document = Window.partitionBy("line", "doc_id").orderBy("position")
    firsts = in_order.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    common = (
        firsts.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "position")).alias("first"))
        .where(F.col("n") >= min_documents)
        .checkpoint()
    )
    dropped = join_groups(occurrences, common, ["line"], occurrences.count())
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "position") != F.col("first"))
    words = dropped.groupBy("doc_id", F.expr("position div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")
    )
    return words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("kept")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and kept_text, the lines whose bit is set, joined by line feeds."""

    def is_kept(_: Column, position: Column) -> Column:
        word = F.try_element_at(F.col("kept"), F.floor(position / 64).cast("int"))
        return F.coalesce(F.getbit(word, position % 64), F.lit(1)) == 1

    lines = text_lines(F.col("text"))
    rows = documents.select("doc_id", "text").join(bitmaps, "doc_id", "left")
    kept = F.when(F.col("kept").isNull(), lines).otherwise(F.filter(lines, is_kept))
    return rows.select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("lines")).select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("lines")).alias("n_dropped"),
        F.array_join("lines", "\n").alias("kept_text"),
    )


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False
) -> DataFrame:
    """Documents without their common lines; see :func:`keep_bitmaps` and :func:`apply_bitmaps`."""
    return apply_bitmaps(documents, keep_bitmaps(documents, min_documents, min_chars, keep_first))
