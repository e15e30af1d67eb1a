"""Type 2 history of loads that arrive split over many files, late or again.

Each server has a history of its own.  Whenever a load becomes complete, is sent
again with other rows or stops being complete, the server's history is written
anew from that load's date on: from the versions that stood before it and the
rows of the complete loads since.  The newest load in time costs one load; one
that comes late costs those that follow it.  Earlier versions are not touched.

Beside the folders of :class:`SplitLoads` there are

* ``versions/batch=<n>``: the versions that batch ``n`` left standing or closed;
* ``rewritten/batch=<n>``: per server, the date from which it did so.  This makes
  the batch's versions visible and hides older ones that end on that date or
  later, open ones included.

A batch that is repeated after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.streaming.split_loads import FILE_COLUMNS, LOAD, SplitLoads

_REWRITTEN = "ServerKey bigint, since date, batch bigint"


def _start(day: str) -> Column:
    """The start of a date in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def chain_versions(standing: DataFrame, rows: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """Versions after applying ``loads`` in date order on top of those ``standing``.

    ``standing`` has ServerKey, ``key``, a struct ``row`` and ``valid_from``;
    ``rows`` has ServerKey, LoadDate, ``key`` and ``row``, and ``loads`` lists the
    loads to apply.  A changed row opens a new version and an order absent from
    a load is closed by it.  Rows without a key are left out; an order with
    different rows in one load keeps the version that it had.
    """
    in_order = Window.partitionBy("ServerKey").orderBy("LoadDate")
    steps = loads.select(*LOAD, F.row_number().over(in_order).alias("step"), F.lead("LoadDate").over(in_order).alias("next_load"))
    one = F.when(F.min("row").eqNullSafe(F.max("row")), F.min("row"))
    seen = rows.where(F.col(key).isNotNull()).groupBy(*LOAD, key).agg(one.alias("row")).join(steps, LOAD)
    seen = seen.select("ServerKey", key, "row", _start("LoadDate").alias("valid_from"), "step", "next_load")
    first = loads.groupBy("ServerKey").agg(F.min("LoadDate").alias("next_load"))
    before = standing.join(first, "ServerKey", "left").select("ServerKey", key, "row", "valid_from", F.lit(0).alias("step"), "next_load")

    by_key = Window.partitionBy("ServerKey", key).orderBy("step")
    apart = F.when(F.col("step") == F.lag("step").over(by_key) + 1, 0).otherwise(1)
    seen = seen.unionByName(before).withColumn("apart", apart).withColumn("streak", F.sum("apart").over(by_key))
    # Within a streak every load has the order; the load after it closes the last version.
    streak = Window.partitionBy("ServerKey", key, "streak").orderBy("step")
    absent = F.last("next_load").over(streak.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    clean = seen.withColumn("absent", absent).where("row IS NOT NULL")
    changed = clean.withColumn("same", F.col("row").eqNullSafe(F.lag("row").over(streak))).where("NOT same")
    valid_to = F.coalesce(F.lead("valid_from").over(streak), _start("absent"))
    return changed.select("ServerKey", key, "row", "valid_from", valid_to.alias("valid_to"))


class SplitHistory(SplitLoads):
    """Landed loads, and the history of their rows by server and ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        super().__init__(spark, root, schema)
        self.key = key
        fields = spark.createDataFrame([], schema).schema
        self.content = [c for c in fields.names if c not in (*LOAD, *FILE_COLUMNS, key)]
        types = {f.name: f.dataType.simpleString() for f in fields}
        columns = ", ".join(f"`{c}` {types[c]}" for c in ("ServerKey", key, *self.content))
        self.versions_schema = f"{columns}, valid_from timestamp, valid_to timestamp, batch bigint"

    def _take(self, rows: DataFrame, batch: int) -> None:
        super()._take(rows, batch)
        published = self._table("loads", "LoadDate date, ServerKey bigint, version bigint, batch bigint").groupBy(*LOAD)
        touched = published.agg(F.max("version").alias("version"), F.max("batch").alias("batch")).where((F.col("batch") == batch) & F.col("version").isNotNull())
        since = touched.groupBy("ServerKey").agg(F.min("LoadDate").alias("since"))
        servers = since.collect()  # a row per server
        if not servers:
            return
        since = self.spark.createDataFrame(servers, "ServerKey bigint, since date").coalesce(1)
        loads = self.loads().where("version IS NOT NULL").join(since, "ServerKey").where("LoadDate >= since").select(*LOAD)
        rows = self.orders().where(F.col("LoadDate") >= min(s.since for s in servers)).join(loads, LOAD, "left_semi")
        row = F.struct(*self.content).alias("row")
        standing = self._versions(batch).join(since, "ServerKey").where(
            (F.col("valid_from") < _start("since")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= _start("since")))
        )
        versions = chain_versions(standing.select("ServerKey", self.key, row, "valid_from"), rows.select(*LOAD, self.key, row), loads, self.key)
        versions.select("ServerKey", self.key, "row.*", "valid_from", "valid_to").write.mode("overwrite").parquet(f"{self.root}/versions/batch={batch}")
        since.write.mode("overwrite").parquet(f"{self.root}/rewritten/batch={batch}")

    def _versions(self, before: int | None = None) -> DataFrame:
        """Versions that no later batch replaced, by all batches or those ``before`` one."""
        batches, versions = self._table("rewritten", _REWRITTEN), self._table("versions", self.versions_schema)
        if before is not None:
            batches, versions = batches.where(F.col("batch") < before), versions.where(F.col("batch") < before)
        later = Window.partitionBy("ServerKey").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        batches = batches.select("ServerKey", "batch", F.min("since").over(later).alias("replaced"))
        stands = F.col("replaced").isNull() | (F.col("valid_to") < _start("replaced"))
        return versions.join(batches, ["ServerKey", "batch"]).where(stands).drop("batch", "replaced")

    def history(self) -> DataFrame:
        """Every version of every order; ``valid_to`` is NULL while it is open."""
        return self._versions()

    def conflicts(self) -> DataFrame:
        """(LoadDate, ServerKey, key, rows): orders left out of a load for having different rows in it."""
        distinct = self.orders().distinct().groupBy(*LOAD, self.key).agg(F.count("*").alias("rows"))
        return distinct.where((F.col("rows") > 1) | F.col(self.key).isNull())
