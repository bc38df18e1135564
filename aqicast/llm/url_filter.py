"""Block lists with a history: each capture is judged by the entries that held when it was fetched.

A list is a log of dated changes. For each pattern, the time from one change to the next is an interval with
one state, so an as-of join is an equality on the pattern and one interval test. A capture meets the
patterns of its host, of the domains above it, and of its path's folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """List changes (pattern, category, listed, changed_at) as intervals: pattern, category, valid_from, valid_to.

    ``listed`` says whether the change adds or removes the pattern. An interval holds its start and not its end;
    the last one is open (valid_to null). Of several changes of a pattern at one time, a removal wins, then the
    first category by name. Changes without a pattern or time are ignored; patterns ignore case.
    """
    dated = (
        changes.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy(F.lower(F.trim("pattern")).alias("pattern"), F.col("changed_at").cast("timestamp").alias("valid_from"))
        .agg(F.min(F.struct(F.coalesce("listed", F.lit(False)).alias("listed"), F.col("category"))).alias("state"))
    )
    following = Window.partitionBy("pattern").orderBy("valid_from")
    return (
        dated.withColumn("valid_to", F.lead("valid_from").over(following))
        .where("state.listed")
        .select("pattern", F.col("state.category").alias("category"), "valid_from", "valid_to")
    )


def url_patterns(url: Column) -> Column:
    """Patterns that can match a URL, distinct: its host and the domains above it, and host with each path folder.

    Scheme, user, port, query and fragment don't count. A URL without a host has none.
    """
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    place = F.regexp_extract(bare, r"^([^?#]*)", 1)
    host = F.regexp_extract(place, r"^(?:[^/@]*@)?([^/:@]+)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    steps = F.filter(F.split(F.regexp_extract(place, r"^[^/]*/(.*)$", 1), "/"), lambda step: step != "")
    folders = F.transform(
        F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")),
    )
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, folders))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per capture (page_id, url, fetched_at): is it blocked, and by which entry: blocked, pattern, category.

    The longest matching pattern names the category. One row per input row: page_id is unique. Captures without
    a URL or time match nothing. The larger side is never sent whole: Spark broadcasts the intervals only
    under its size limit, and else splits the partitions of frequent hosts.
    """
    seen = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    hits = (
        seen.select("page_id", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
        .join(validity_intervals(changes), "pattern")
        .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
        .groupBy("page_id")
        .agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "category")).alias("hit"))
    )
    return seen.join(hits, "page_id", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.pattern").alias("pattern"),
        F.col("hit.category").alias("category"),
    )
