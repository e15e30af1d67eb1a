"""Split loads whose source sent other rows after the load was already complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOAD = ["ServerKey", "LoadDate"]
FILE_COLUMNS = ["FileNumber", "FileCount", "ArrivedAt"]


def completed_at(rows: DataFrame) -> DataFrame:
    """(ServerKey, LoadDate, complete_at): when each load first had all of its files."""
    arrivals = rows.groupBy(*LOAD, "FileNumber", "ArrivedAt").agg(F.max("FileCount").alias("FileCount"))
    so_far = Window.partitionBy(*LOAD).orderBy("ArrivedAt")  # rows of equal time count together
    known = arrivals.select(*LOAD, "ArrivedAt", F.max("FileCount").over(so_far).alias("files"), F.collect_set("FileNumber").over(so_far).alias("arrived"))
    whole = known.where("size(array_except(sequence(1, files), arrived)) = 0")
    return whole.groupBy(*LOAD).agg(F.min("ArrivedAt").alias("complete_at"))


def restated_loads(rows: DataFrame) -> DataFrame:
    """Loads that changed after they were complete, and how many of their orders did.

    Of a file that came several times its newest copy counts.  An order is
    changed when its set of distinct rows is; repeated rows, files sent again
    unchanged and orders that move to another file are no change.
    """
    rows = rows.join(completed_at(rows), LOAD)
    file = Window.partitionBy(*LOAD, "FileNumber")
    early = F.col("ArrivedAt") <= F.col("complete_at")
    arrivals = rows.select(*LOAD, "FileNumber", "ArrivedAt", "complete_at").distinct()
    newest = arrivals.select(
        *LOAD, "FileNumber", "ArrivedAt",
        F.col("ArrivedAt").eqNullSafe(F.max(F.when(early, F.col("ArrivedAt"))).over(file)).alias("before"),
        (F.col("ArrivedAt") == F.max("ArrivedAt").over(file)).alias("after"),
    )
    counting = rows.join(newest.where("before or after"), [*LOAD, "FileNumber", "ArrivedAt"])
    content = [c for c in counting.columns if c not in (*FILE_COLUMNS, "before", "after")]
    distinct = counting.groupBy(*content).agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    orders = distinct.groupBy(*LOAD, "complete_at", "OrderKey").agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after"), F.bool_or(F.col("before") != F.col("after")).alias("differs")
    )
    found = orders.where("differs").groupBy(*LOAD, "complete_at").agg(
        F.count_if(~F.col("before")).alias("orders_added"),
        F.count_if(~F.col("after")).alias("orders_removed"),
        F.count_if(F.col("before") & F.col("after")).alias("orders_changed"),
    )
    return found


def restated_order_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order loads that a server corrected after they could be applied."""
    return restated_loads(spark.read.parquet(f"{source_dir}/order_files.parquet"))
