"""Even slices of a table by ranges of a key, however skewed or gappy the key is.

Databases read a table in parallel by ranges of one column.  Ranges of equal
width are uneven as soon as the keys are; here the ranges come from the number
of rows per key.  Rows are laid end to end in key order and cut into equal
shares; a key belongs to the share where it begins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import write_scratch


@dataclass(frozen=True)
class Slice:
    """The rows whose key lies between ``first`` and ``last``; NULL keys come before all others."""

    first: str | None
    last: str | None
    rows: int
    text: bool  # keys are written in quotes

    def condition(self, column: str) -> str:
        """The slice as SQL that databases and Spark read alike."""
        def value(key: str) -> str:
            return "'" + key.replace("'", "''") + "'" if self.text else key

        if self.last is None:
            return f"{column} IS NULL"
        if self.first is None:
            return f"{column} IS NULL OR {column} <= {value(self.last)}"
        return f"{column} >= {value(self.first)} AND {column} <= {value(self.last)}"


def even_slices(keys: DataFrame, most: int, scratch: str) -> list[Slice]:
    """At most ``most`` slices, in key order, of the one column of ``keys``.

    No two share a key value.  A slice of several values holds at most
    ``2 / most`` of the rows; only a single value may hold more.  Rows are
    counted per key and added up range by range, so no task sees all keys.
    """
    name = keys.columns[0]
    text = keys.schema[name].dataType.typeName() not in ("byte", "short", "integer", "long", "decimal", "float", "double")
    counted = keys.groupBy(F.col(name).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that each range keeps its number.
    ranges = write_scratch(counted.repartitionByRange("key").withColumn("range", F.spark_partition_id()), scratch)
    sums = ranges.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    total, before, starts = sum(r.n for r in sums), 0, []
    if not total:
        return []
    for r in sums:
        starts += [F.lit(r["range"]), F.lit(before)]
        before += r.n
    so_far = F.sum("n").over(Window.partitionBy("range").orderBy("key")) - F.col("n") + F.create_map(*starts)[F.col("range")]
    shares = ranges.withColumn("so_far", so_far).withColumn("share", F.expr(f"cast(so_far * {most} div {total} as int)"))
    # A value that reaches beyond the next share leaves that one empty, so it can be a slice of its own.
    alone = F.expr(f"(so_far + n) * {most} > (share + 2) * {total}")
    found = shares.withColumn("alone", alone).groupBy("share", "alone").agg(
        F.min("key").cast("string").alias("first"), F.max("key").cast("string").alias("last"),
        F.bool_or(F.col("key").isNull()).alias("null"), F.sum("n").alias("n"),
    )
    return [Slice(None if r.null else r.first, r.last, r.n, text) for r in found.orderBy("share", "alone").collect()]
