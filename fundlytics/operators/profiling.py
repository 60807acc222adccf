"""Data profiles and exploratory summaries of the cleaned tables.

Profiles are computed in long form: each table is unpivoted to
(column_name, value) rows inside one scan and aggregated per column, so one
pass over a table yields the profile of all of its columns.  Column lists
come from the schema (metadata), never from the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from fundlytics.config import PIVOT_INDICES
from fundlytics.functions import nan_to_null, round_half_even, safe_div
from fundlytics.functions.lineage import cut_lineage
from fundlytics.functions.quantiles import layout_quantiles, value_layout, weighted_moments

NUMERIC_TYPES = (DoubleType, FloatType, IntegerType, LongType)
CORRELATION_COLUMNS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "aum_crore",
    "expense_ratio_pct",
    "morningstar_rating",
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("amfi_code",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _column_list(spark: SparkSession, tables: Mapping[str, DataFrame], pick) -> DataFrame:
    rows = [(t, c) for t, df in tables.items() for c in pick(df)]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    return _union_all(frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values (NULL or NaN) per column, only where above zero."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
        frames.append(
            counts.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.column_name", "e.null_count"
            )
        )
    return _union_all(frames).where(F.col("null_count") > 0)


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that repeat an earlier identical row (NULL equals NULL), per table."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        frames.append(
            groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
                F.lit(name).alias("table_name"), "duplicate_rows"
            )
        )
    return _union_all(frames)


def possible_repeats(df: DataFrame) -> DataFrame:
    """The rows of a stored table whose hash occurs more than once, so all rows that repeat another.

    The table is read twice, but only hashes are shuffled.  They are stored
    first: when few repeat, Spark then broadcasts them to the rows.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return hashed.join(cut_lineage(repeated), "_hash", "left_semi").select(*df.columns)


def _numeric_long(name: str, df: DataFrame) -> DataFrame | None:
    cols = numeric_columns(df)
    if not cols:
        return None
    entries = [
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in cols
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(name).alias("table_name"), "e.column_name", "e.v"
    )


def numeric_summary(tables: Mapping[str, DataFrame], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column (amfi_code excluded).

    ``exact=True`` selects exact quartiles with a distributed rank selection
    (no column is ever held by one task).  ``exact=False`` uses
    ``percentile_approx`` sketches with rank error about ``1/accuracy``.
    """
    frames = [f for f in (_numeric_long(n, df) for n, df in tables.items()) if f is not None]
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    long = _union_all(frames)
    moments = [
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ]
    if exact:
        layout = value_layout(long, keys, "v")
        stats = weighted_moments(layout, keys, "v").join(
            layout_quantiles(layout, keys, "v", (0.25, 0.5, 0.75)), keys, "left"
        )
    else:
        approx = F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        stats = long.groupBy(*keys).agg(*moments, approx.alias("q")).select(
            *keys, "count", "mean", "std", "min", "max",
            *[F.col("q")[i].alias(f"q{i}") for i in range(3)],
        )
    cols = _column_list(spark, tables, numeric_columns)
    return cols.join(stats, keys, "left").select(
        "table_name",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def categorical_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its frequency per text column."""
    frames = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
        frames.append(
            df.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.column_name", "e.value"
            )
        )
    spark = next(iter(tables.values())).sparkSession
    counts = (
        _union_all(frames)
        .where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    stats = counts.groupBy("table_name", "column_name").agg(
        F.sum("c").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("value").alias("top"), F.col("c").alias("freq")), F.struct(-F.col("c"), F.col("value"))).alias(
            "best"
        ),
    )
    cols = _column_list(spark, tables, string_columns)
    return cols.join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.top").alias("top"),
        F.col("best.freq").alias("freq"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each listed column, most frequent first."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.column_name", "e.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("column_name", F.col("count").desc(), "value")
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max; the last bin includes the maximum.

    Bin k covers [lo + (k-1)w, lo + kw).  The first guess floor((x-lo)/w)+1 is
    corrected by comparing against the neighbouring edges, so values on an
    edge land exactly where the edge definition puts them.  All values equal
    give one bin.  Bounds come from a one-row scalar subquery.
    """
    vals = df.select(nan_to_null(column).alias("x")).where(F.col("x").isNotNull())
    b = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    w = (hi - lo) / F.lit(float(bins))

    def edge(k):
        return F.when(k >= bins, hi).otherwise(lo + k * w)

    guess = F.least(F.greatest(F.floor(safe_div(F.col("x") - lo, w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    g = F.col("g")
    step_down = (g > 1) & (F.col("x") < edge(g - 1))
    step_up = (g < bins) & (F.col("x") >= edge(g))
    exact = F.when(hi == lo, 1).when(step_down, g - 1).when(step_up, g + 1).otherwise(g)
    binned = vals.select("x", guess.alias("g"))
    binned = binned.select(exact.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = vals.agg(F.count("x").alias("n")).where(F.col("n") > 0)
    all_bins = frame.select(
        F.explode(F.when(hi == lo, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin")
    )
    k = F.col("bin")
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            k.cast("int").alias("bin"),
            F.when(hi == lo, lo).otherwise(lo + (k - 1) * w).alias("bin_low"),
            F.when(hi == lo, hi).otherwise(edge(k)).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def density_curve(df: DataFrame, column: str, bins: int, points: int = 200, name: str | None = None) -> DataFrame:
    """Gaussian kernel density on the histogram count scale, at ``points`` grid points.

    Bandwidth h = sd * n^(-1/5); the grid runs from min to max.  The data is
    first reduced to (value, multiplicity) pairs; each distinct value then
    adds its kernel to the ``points`` grid sums, a fixed fan-out per value.
    """
    vals = df.select(nan_to_null(column).alias("x")).where(F.col("x").isNotNull())
    s = vals.agg(
        F.struct(
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.count("x").alias("n"),
            F.stddev_samp("x").alias("sd"),
        ).alias("s")
    ).scalar()
    lo, hi, n, sd = s.getField("lo"), s.getField("hi"), s.getField("n"), s.getField("sd")
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("m")).where((n >= 2) & (sd > 0))
    step = (hi - lo) / F.lit(float(points - 1))
    grid = distinct.select("x", "m", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    gx = lo + (F.col("point") - 1) * step
    z = (gx - F.col("x")) / h
    kernel = F.col("m") * F.exp(-z * z / 2) / (h * F.lit(math.sqrt(2 * math.pi)))
    dens = grid.groupBy("point").agg(F.sum(kernel).alias("d"))
    return dens.select(
        F.lit(name or column).alias("column_name"),
        F.col("point").cast("int").alias("point"),
        (lo + (F.col("point") - 1) * step).alias("x"),
        (F.col("d") * (hi - lo) / F.lit(float(bins))).alias("density_count"),
    )


def top_five_year_returns(perf: DataFrame, n: int = 10) -> DataFrame:
    """Highest supplied five-year returns, NULLs last, ties by fund code."""
    return (
        perf.orderBy(F.col("return_5yr_pct").desc_nulls_last(), F.col("amfi_code").asc())
        .limit(n)
        .select("amfi_code", "scheme_name", "category", "return_5yr_pct")
    )


def risk_return_points(perf: DataFrame) -> DataFrame:
    """Rows with both volatility and five-year return, for a scatter."""
    return perf.where(F.col("std_dev_ann_pct").isNotNull() & F.col("return_5yr_pct").isNotNull()).select(
        "amfi_code", "std_dev_ann_pct", "return_5yr_pct", "sharpe_ratio", "aum_crore"
    )


def average_nav_trend(nav: DataFrame) -> DataFrame:
    """Mean of the non-null NAVs of all funds per date."""
    return nav.groupBy("date").agg(F.avg("nav").alias("avg_nav")).orderBy("date")


def monthly_sip_trend(sip: DataFrame) -> DataFrame:
    """SIP inflow per month in time order."""
    return sip.select("month", "sip_inflow_crore").orderBy("month")


def category_net_inflows(inflows: DataFrame) -> DataFrame:
    """Total net inflow per non-null category (0 when all values are NULL)."""
    return (
        inflows.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum("net_inflow_crore"), F.lit(0.0)).alias("total_net_inflow_crore"))
        .orderBy(F.col("total_net_inflow_crore").desc(), "category")
    )


def transaction_type_share(tx: DataFrame) -> DataFrame:
    """Count and percent share (1 dp) of rows per non-null transaction type."""
    typed = tx.where(F.col("transaction_type").isNotNull())
    counts = typed.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("count"))
    # the total runs over the aggregated rows (one per type), not over the transactions again
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "transaction_type", "count", round_half_even(F.col("count") * 100.0 / total, 1).alias("share_pct")
    ).orderBy(F.col("count").desc(), "transaction_type")


def benchmark_pivot(bench: DataFrame, indices: Sequence[str] = PIVOT_INDICES) -> DataFrame:
    """Date x index table of closes; gaps are left NULL."""
    wide = (
        bench.where(F.col("index_name").isin(list(indices)))
        .groupBy("date")
        .pivot("index_name", list(indices))
        .agg(F.avg("close_value"))
    )
    return wide.select("date", *[F.col(i).alias(i.lower()) for i in indices]).orderBy("date")


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each row is unpivoted into one (pair, x, y) row per unordered column pair,
    and one grouped aggregation computes the co-moment sums of every pair.
    NULL when fewer than two rows or a side has zero variance.
    """
    cols = list(columns)
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("y"), F.col(b).alias("x"))
        for a, b in pairs
    ]
    long = vals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    moments = long.groupBy("col_a", "col_b").agg(
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_count("y", "x").alias("n"),
    )
    r = F.when(F.col("n") >= 2, safe_div(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    # least/greatest skip NULLs, so clamp only defined values
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    upper = moments.select("col_a", "col_b", r.alias("corr"))
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"
    )
    return upper.unionByName(lower)


def eda_summary(master: DataFrame, perf: DataFrame) -> DataFrame:
    """One-row summary of the fund universe and the supplied metrics."""
    p = perf.agg(
        F.struct(
            F.avg("expense_ratio_pct").alias("avg_expense_ratio_pct"),
            F.avg("sharpe_ratio").alias("avg_sharpe_ratio"),
            F.avg("beta").alias("avg_beta"),
            F.avg("alpha").alias("avg_alpha"),
            F.max("return_5yr_pct").alias("max_return_5yr_pct"),
            F.min("return_5yr_pct").alias("min_return_5yr_pct"),
        )
    ).scalar()
    m = master.agg(
        F.count(F.lit(1)).alias("total_funds"),
        F.count_distinct("fund_house").alias("fund_houses"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("sub_category").alias("sub_categories"),
    )
    return m.select(
        "total_funds",
        "fund_houses",
        "categories",
        "sub_categories",
        *[
            p.getField(c).alias(c)
            for c in (
                "avg_expense_ratio_pct",
                "avg_sharpe_ratio",
                "avg_beta",
                "avg_alpha",
                "max_return_5yr_pct",
                "min_return_5yr_pct",
            )
        ],
    )
