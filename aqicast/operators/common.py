"""Small building blocks shared by the jobs: checked broadcast, exact means, runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqicast.session import checkpoint_dir

# Largest row count a lookup table may have to be shipped whole to every task.
# Above it the join is left to the planner (sort-merge with adaptive skew handling).
BROADCAST_MAX_ROWS = 200_000

# Rows with keys of their own that a task may have to hold while it groups them.
ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for large
    tables; a table that grows past the bound falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def over_all_partitions(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Rows dealt by the keys over all shuffle partitions, which adaptive execution leaves as they are.

    With their number given in ``rows``, there are as many more partitions as it takes for none to
    get much more than :data:`ROWS_PER_TASK`.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_PER_TASK)), *keys)


def exact_mean(c: Column | str, scale: int = 12) -> Column:
    """Mean whose value does not depend on row order or partitioning.

    The sum is taken in exact decimal arithmetic and rounded to double once, then
    divided by the count of non-null values. Plain ``avg`` over doubles can differ
    in the last bits between layouts, which may move an AQI across a rounding tie.
    A group with a value or total too large for the decimal type (or NaN) falls
    back to the double mean instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact_values = col.try_cast(f"decimal(38,{scale})")
    total = F.try_sum(exact_values)
    representable = total.isNotNull() & (F.count(exact_values) == F.count(col))
    return F.when(representable, total.cast("double") / F.count(col)).otherwise(F.sum(col) / F.count(col))


def run_lengths(df: DataFrame, keys: list[str], date_col: str, out: str = "gap_length") -> DataFrame:
    """Add ``out``: the number of consecutive dates in the run containing each row.

    Rows must be unique per (keys, date). Consecutive dates share
    ``date - row_number``; the run length is the size of that group. Both windows
    are partitioned by ``keys``, so one shuffle serves both.
    """
    order = Window.partitionBy(*keys).orderBy(date_col)
    run = F.date_sub(F.col(date_col), F.row_number().over(order))
    with_run = df.withColumn("_run", run)
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_run"))
    return with_run.withColumn(out, size.cast("int")).drop("_run")


def number_rows(df: DataFrame, order_cols: list[str], start_after: Column | int, out: str) -> DataFrame:
    """Add ``out``: dense numbers ``start_after + 1, + 2, ...`` following ``order_cols``.

    Numbering is global but never gathers the rows in one task: rows are range
    partitioned on the order, each partition counts its rows, and a running sum
    over the (few) partition counts gives each partition its offset. The tagged
    partitions are checkpointed first, so the counting pass and the numbering
    pass see the same rows in the same places.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out, (base.cast("long") + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_pos", "_offset")


def counted_before(rows: DataFrame, group: str, value: str, counted: str, out: str) -> DataFrame:
    """Add ``out``: how many rows with a true ``counted`` come up to each row, by ``value`` within its group.

    Uncounted rows come before counted ones of the same value, so theirs is the number of smaller ones. As in
    :func:`number_rows` no group is gathered in one task: partitions of the ordered rows count for themselves
    and add what the partitions before them hold.
    """
    order = [group, value, counted]
    checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_part", group).orderBy(value, counted).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part", group).agg(F.count_if(counted).alias("_n"))
    offsets = totals.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = placed.withColumn("_inside", F.count_if(counted).over(inside)).join(F.broadcast(offsets), ["_part", group])
    return numbered.withColumn(out, F.col("_before") + F.col("_inside")).drop("_part", "_inside", "_before")
