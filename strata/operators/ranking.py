"""Global ranking without a single-partition window.

``percent_rank() OVER (ORDER BY v DESC)`` has no partition clause, so Spark
moves every row to one task.  Here the same numbers are computed in
parallel and exactly:

1. Rows are counted per distinct value, so a value shared by many rows (a hot
   value) becomes one row before anything is sorted.
2. Distinct values are cut into value ranges at approximate quantiles.  Equal
   values always land in the same range and NULL gets a range of its own,
   last.  The boundaries only affect balance, never the result.
3. The ranges are counted; their few totals are prefix-summed on the driver
   into offsets, one number per range.
4. Inside each range a window sums the counts of the larger values.  The rank
   of a value is its range offset plus that sum plus one.
5. The rows get their rank by an equi-join on the value.  The value side has
   one row per value, so AQE can split a skewed partition of the row side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_expr(value: Column, bounds: list[float]) -> Column:
    """Index of the descending value range holding ``value`` (NULL last).

    ``bounds`` are ascending; range ``i`` (0 = largest values) holds values
    with exactly ``len(bounds) - i`` boundaries strictly below them.
    """
    b = len(bounds)
    v = value.cast("double")

    def below(lo: int, hi: int) -> Column:
        # number of bounds[lo:hi] strictly below v, by binary search
        if lo >= hi:
            return F.lit(0)
        if hi - lo == 1:
            return F.when(v > F.lit(bounds[lo]), 1).otherwise(0)
        mid = (lo + hi) // 2
        return F.when(
            v > F.lit(bounds[mid]), F.lit(mid - lo + 1) + below(mid + 1, hi)
        ).otherwise(below(lo, mid))

    return F.when(value.isNull(), F.lit(b + 1)).otherwise(F.lit(b) - below(0, b))


def global_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    percent_col: str = "percent_rank",
    buckets: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Add SQL ``rank()`` and ``percent_rank()`` over ``value`` descending, NULL last.

    Ties share the lowest rank; the percent rank is ``(rank - 1) / (n - 1)``,
    0 for a single row.  Exactly the window functions' result, computed in
    parallel.  ``df`` should be cheap to read more than once (a scan or a
    written table).  With ``scratch`` the per-value counts are written there
    once, so the quantile pass, the range totals and the ranking read them
    instead of aggregating ``df`` three times.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(1, buckets)

    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    if scratch is not None:
        counts.write.mode("errorifexists").parquet(scratch)
        counts = spark.read.parquet(scratch)
    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        q = counts.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
        raw = q.approxQuantile("_v", probs, 1.0 / (4 * buckets))
        bounds = sorted({x for x in raw if x is not None and not math.isnan(x)})
    counts = counts.withColumn("_bucket", _bucket_expr(F.col(value), bounds))

    per_bucket = {
        r["_bucket"]: r["_n"]
        for r in counts.groupBy("_bucket").agg(F.sum("_cnt").alias("_n")).collect()
    }
    n_buckets = len(bounds) + 2
    offsets, running = [], 0
    for i in range(n_buckets):
        offsets.append(running)
        running += int(per_bucket.get(i, 0))
    total = running

    w = Window.partitionBy("_bucket").orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_bucket") + 1)
    ranked_values = counts.select(
        F.col(value).alias("_rv"),
        (offset + F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("long").alias(rank_col),
    )
    out = df.join(ranked_values, df[value].eqNullSafe(ranked_values["_rv"]), "inner").drop("_rv")
    if total <= 1:
        pct = F.lit(0.0)
    else:
        pct = (F.col(rank_col) - 1).cast("double") / F.lit(float(total - 1))
    return out.withColumn(percent_col, pct)


def label_top_fraction(
    percent: str | Column,
    fraction: float = 0.10,
    top_label: str = "Top 10%",
    other_label: str = "Standard",
) -> Column:
    """``top_label`` when the percent rank is at most ``fraction``."""
    p = F.col(percent) if isinstance(percent, str) else percent
    return F.when(p <= F.lit(fraction), F.lit(top_label)).otherwise(F.lit(other_label))
