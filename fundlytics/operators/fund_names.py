"""Finding the fund that a misspelt or outdated name belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.functions import WHITE_SPACE, strip_ws

# Names match if at most one character in EDITS_PER differs.
EDITS_PER = 5


def plain_name(c: Column | str) -> Column:
    """A name in lower case with single spaces; null if nothing is left."""
    name = F.regexp_replace(F.lower(strip_ws(c)), f"[{WHITE_SPACE}]+", " ")
    return F.when(name != "", name)


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right, similarity): every two of the distinct names in column ``name`` that are similar enough.

    Similarity is 1 minus the edit distance over the longer name's length; 0.8
    is enough.  Fund names share most of their words, so an index of their
    parts rules out few; each two names are compared once, evenly dealt over
    the tasks, and a comparison stops where the names differ too much.
    """
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = right.select(F.col("name").alias("right"), F.pmod(F.xxhash64("name"), F.lit(parts)).cast("int").alias("part"))
    copies = left.select(F.col("name").alias("left"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    longer, shorter = F.greatest(F.length("left"), F.length("right")), F.least(F.length("left"), F.length("right"))
    most = F.floor(longer / EDITS_PER).cast("int")
    return (
        dealt.repartition(parts, "part")
        .join(copies.repartition(parts, "part"), "part")
        .where(longer - shorter <= most)
        # -1 stands for more edits than allowed.
        .withColumn("edits", F.call_function("levenshtein", F.col("left"), F.col("right"), most))
        .where("edits >= 0")
        .select("left", "right", (1 - F.col("edits") / longer).alias("similarity"))
    )


def unknown_fund_matches(performance: DataFrame, master: DataFrame) -> DataFrame:
    """The master funds whose names come closest to those of performance rows with an unknown code.

    One row per unknown code and name and best match, ties included; a fund
    without a match has one row without ``amfi_code`` and ``similarity``.
    Rows without a name are left out.
    """
    unknown = (
        performance.join(master.select("amfi_code"), "amfi_code", "left_anti")
        .select(F.col("amfi_code").alias("unknown_amfi_code"), plain_name("scheme_name").alias("unknown_name"))
        .where("unknown_name IS NOT NULL")
        .distinct()
    )
    funds = master.select("amfi_code", plain_name("scheme_name").alias("name")).where("name IS NOT NULL")
    wanted, names = unknown.select(F.col("unknown_name").alias("name")).distinct(), funds.select("name").distinct()
    # Nothing comes closer than the same name, so only names that no fund has are compared.
    same = wanted.join(names, "name", "left_semi").select(F.col("name").alias("left"), F.col("name").alias("right"), F.lit(1.0).alias("similarity"))
    pairs = similar_names(wanted.join(names, "name", "left_anti"), names).unionByName(same)
    best = (
        pairs.withColumn("best", F.max("similarity").over(Window.partitionBy("left")))
        .where("similarity = best")
        .select(F.col("left").alias("unknown_name"), F.col("right").alias("name"), "similarity")
    )
    matches = best.join(funds, "name").drop("name")
    return unknown.join(matches, "unknown_name", "left").select("unknown_amfi_code", "unknown_name", "amfi_code", "similarity")
