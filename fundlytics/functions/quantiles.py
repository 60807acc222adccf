"""Exact quantiles of very large groups without holding a group in one task.

``percentile`` keeps all distinct values of a group in one aggregation
buffer.  ``exact_quantiles`` instead

1. collapses the values to (value, count) pairs (partial aggregation, so
   repeated values cost nothing),
2. range-partitions the pairs by (group, value), so partition ids follow value
   order, and materialises that layout,
3. prefix-sums the per-partition counts (one row per partition),
4. orders values only inside the partitions that hold a target rank.

No step holds more than one range partition, and a value repeated a billion
times is still one row.  Interpolation between order statistics is linear, as
in ``percentile``: position q * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.functions.lineage import cut_lineage


def value_layout(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """(keys, value, _c, _pid): distinct values with counts, range-partitioned and materialised."""
    keys = list(keys)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return cut_lineage(pairs.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()))


def weighted_moments(layout: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """count, mean, sample std, min and max per group from a value layout (two-pass variance)."""
    keys = list(keys)
    v, c = F.col(value), F.col("_c")
    first = layout.groupBy(*keys).agg(
        F.sum(c).alias("count"), (F.sum(c * v) / F.sum(c)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    second = layout.join(first.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss")
    )
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return first.join(second, keys).select(*keys, "count", "mean", std.alias("std"), "min", "max")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """One row per group: ``keys`` plus ``q<i>`` for each requested quantile."""
    return layout_quantiles(value_layout(df, keys, value, partitions), keys, value, quantiles)


def layout_quantiles(ranged: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float]) -> DataFrame:
    """Exact quantiles per group from a value layout (see ``value_layout``)."""
    keys = list(keys)
    per_part = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_pc"))
    order = Window.partitionBy(*keys).orderBy("_pid")
    per_part = per_part.select(
        *keys,
        "_pid",
        "_pc",
        F.coalesce(F.sum("_pc").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    sizes = per_part.select(*keys, "_n").distinct()
    targets = sizes.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(q) * (F.col("_n") - 1)).alias("pos")) for i, q in enumerate(quantiles)])
        ).alias("t"),
    ).select(*keys, "t.i", "t.pos")
    ranks = targets.select(
        *keys,
        "i",
        "pos",
        F.explode(F.array(F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint"))).alias("_r"),
    ).distinct()
    located = ranks.join(per_part, keys).where(
        (F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_pc"))
    )
    wanted = located.select(*keys, "_pid").distinct()
    inside = ranged.join(wanted, keys + ["_pid"], "left_semi")
    local = Window.partitionBy(*keys, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = inside.select(*keys, "_pid", value, "_c", F.sum("_c").over(local).alias("_cum"))
    picked = located.join(cum, keys + ["_pid"]).where(
        (F.col("_r") >= F.col("_before") + F.col("_cum") - F.col("_c")) & (F.col("_r") < F.col("_before") + F.col("_cum"))
    )
    at_rank = picked.select(*keys, "i", "pos", "_r", F.col(value).alias("_v"))
    lo = at_rank.where(F.col("_r") == F.floor("pos")).select(*keys, "i", "pos", F.col("_v").alias("_lo"))
    hi = at_rank.where(F.col("_r") == F.ceil("pos")).select(*keys, "i", F.col("_v").alias("_hi"))
    frac = F.col("pos") - F.floor("pos")
    interpolated = lo.join(hi, keys + ["i"]).select(
        *keys, "i", F.when(frac == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("_q")
    )
    wide = interpolated.groupBy(*keys).pivot("i", list(range(len(quantiles)))).agg(F.first("_q"))
    return wide.select(*keys, *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))])
