"""Join of rows with facts about their groups, where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more than one part in this many of all rows join by broadcast: there are fewer of them than parts.
SHARES = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int, shares: int = SHARES) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and ``n``, at most the key's number of rows.

    ``total`` is the number of rows. Groups that hold more than a ``shares``-th of them join by broadcast, so their
    rows stay where they are; only the others are shuffled. Adaptive execution can't split a large group here, as
    ``groups`` comes from an aggregation by the same keys.
    """
    is_large = F.col("n") > total // shares
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large, keys, "left_anti").join(groups.where(~is_large), keys)
    return rows.join(large, keys).unionByName(others).drop("n")
