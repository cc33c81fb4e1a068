"""Global ranks and running totals without funnelling rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row to a
single partition. These helpers instead range-partition the rows, number
them inside each partition, and add the totals of all earlier partitions,
which form a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardioframe.operators.joins import attach_stats
from cardioframe.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Numbers rows 1..n in ``order``, which must be a total order.

    The sorted, numbered rows are checkpointed to the shared checkpoint
    folder so that counting them and reading them see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_mid", "_offset")


def running_totals(df: DataFrame, group: list[str], order: Column, values: list[str]) -> DataFrame:
    """Adds ``before_<value>``, the sum over all earlier rows of the group, and ``all_<value>``, the group's sum.

    ``order`` must tell the rows of a group apart. Rows are dealt into ranges of (group, order)
    at sampled bounds, so a group holding most rows, or rows whose order lies close together,
    still spread over tasks. Sums run inside each range; what earlier ranges of the group add
    comes from a table with at most one row for each range and group. The range stays in
    ``_range``: rows of a group in one range are neighbours.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Stored once, so that every later step sees the same ranges.
    dealt = df.repartitionByRange(ranges, *group, order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select(
        *group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values],
        *[F.sum(v).over(Window.partitionBy(*group)).alias(f"all_{v}") for v in values],
    )
    inside = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumns({f"before_{v}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    joined = attach_stats(summed, offsets, [*group, "_range"])
    return joined.withColumns({f"before_{v}": F.col(f"before_{v}") + F.col(f"_offset_{v}") for v in values}).drop(*[f"_offset_{v}" for v in values])


def exact_quantiles(counts: DataFrame, group: list[str], probabilities: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles of each group, one column for each named probability.

    ``counts`` has one row (group, value, n) for each distinct value. Running counts tell
    which values stand at the wanted places, so no task holds all values of a group.
    """
    placed = running_totals(counts, group, F.col("value"), ["n"])

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("before_n") <= place) & (place < F.col("before_n") + F.col("n")), F.col("value")))

    found = []
    for name, p in probabilities.items():
        place = F.lit(p) * (F.col("all_n") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"), F.first(place - F.floor(place)).alias(f"_share_{name}")]
    ends = placed.groupBy(*group).agg(*found)
    return ends.select(*group, *[
        ((1 - F.col(f"_share_{n}")) * F.col(f"_low_{n}") + F.col(f"_share_{n}") * F.col(f"_high_{n}")).alias(n) for n in probabilities
    ])
