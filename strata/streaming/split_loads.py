"""Landing loads that arrive split over many files.

Several servers send a full copy of their orders each day, in up to some dozen
files that come in any order, late, twice or never.  A load is published only
when all of its files are there, so that a missing file never looks like deleted
rows.  For each arriving batch of files:

1. its rows are kept under ``files/batch=<n>`` and one line per file under
   ``arrivals/batch=<n>``;
2. for the loads it touches, the newest copy of each file is chosen, and loads
   that have all files are written together under
   ``landed/version=<n>/LoadDate=.../ServerKey=...``;
3. an index of these loads under ``loads/batch=<n>`` makes them visible at once.

A file that comes again after its load was published writes the load anew.  Only
rows of touched loads are read again.  The stream's checkpoint remembers which
files were taken, and a batch that is repeated after a stop writes the same
folders again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import known_missing, literal_rows
from strata.streaming.history_stream import run_stream

LOAD = ["LoadDate", "ServerKey"]
#: Columns that tell the files of a load apart; the rest of a row is the order.
FILE_COLUMNS = ["FileNumber", "FileCount", "ArrivedAt"]

_ARRIVALS = "LoadDate date, ServerKey bigint, FileNumber int, ArrivedAt timestamp, FileCount int, batch bigint"
_LOADS = "LoadDate date, ServerKey bigint, version bigint, missing array<int>, batch bigint"


class SplitLoads:
    """The loads that arrived so far under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def land(self, arriving: str, files_per_batch: int = 100) -> None:
        """Take all files that are new under ``arriving``, then return."""
        stream = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", files_per_batch).parquet(arriving)
        run_stream(stream, self._take, f"{self.root}/checkpoint")

    def _take(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").partitionBy("LoadDate").parquet(f"{self.root}/files/batch={batch}")
        rows = self._files().where(F.col("batch") == batch)
        arrived = rows.groupBy(*LOAD, "FileNumber", "ArrivedAt").agg(F.max("FileCount").alias("FileCount"))
        arrived.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/arrivals/batch={batch}")

        arrivals = self._table("arrivals", _ARRIVALS)
        touched = arrivals.where(F.col("batch") == batch).select(*LOAD).distinct()
        files = arrivals.join(touched, LOAD, "left_semi")
        loads = files.groupBy(*LOAD).agg(
            F.expr("array_except(sequence(1, max(FileCount)), collect_set(FileNumber))").alias("missing")
        )
        complete = loads.where("size(missing) = 0").select(*LOAD)
        newest = files.groupBy(*LOAD, "FileNumber").agg(F.max("ArrivedAt").alias("ArrivedAt")).join(complete, LOAD)
        # Both lists are short: load dates, and earlier batches, that hold files of these loads.
        dates, batches = ({r[0] for r in files.select(c).distinct().collect()} for c in ("LoadDate", "batch"))
        held = self._files().where(F.col("LoadDate").isin(*dates) & F.col("batch").isin(*batches))
        whole = held.join(newest, [*LOAD, "FileNumber", "ArrivedAt"], "left_semi").drop("batch", *FILE_COLUMNS)
        whole.write.mode("overwrite").partitionBy(*LOAD).parquet(f"{self.root}/landed/version={batch}")
        index = loads.select(*LOAD, F.when(F.size("missing") == 0, F.lit(batch)).cast("bigint").alias("version"), "missing")
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/loads/batch={batch}")

    def _files(self) -> DataFrame:
        return self._table("files", f"{self.schema}, batch bigint")

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if known_missing(path):
            return literal_rows(self.spark, [], schema)
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return literal_rows(self.spark, [], schema)

    def loads(self) -> DataFrame:
        """(LoadDate, ServerKey, version, missing) of every load of which a file arrived.

        ``missing`` lists the numbers of files that have yet to come; only a
        load without any has a version.
        """
        latest = F.row_number().over(Window.partitionBy(*LOAD).orderBy(F.desc("batch")))
        return self._table("loads", _LOADS).withColumn("latest", latest).where("latest = 1").drop("latest", "batch")

    def orders(self) -> DataFrame:
        """The rows of all complete loads, as they came."""
        columns = [c for c in self.spark.createDataFrame([], self.schema).columns if c not in FILE_COLUMNS]
        landed = self._table("landed", f"{self.schema}, version bigint")
        return landed.join(self.loads().where("version is not null"), [*LOAD, "version"], "left_semi").select(*columns)
