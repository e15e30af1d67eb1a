"""Landing extract files in bronze as they arrive.

A stream of arrival markers (see :mod:`strata.streaming.history_stream`)
names each arrived extract folder; each is read with its table's declared
schema and written as Snappy Parquet under
``<bronze>/<yyyyMMdd>/<schema>.<table>``.  The write of a load date replaces
its folder, so a batch replayed after a failure lands the same rows again
instead of adding them, and the checkpoint keeps markers from being taken
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import bronze
from strata.streaming.history_stream import arrivals, arrived, run_stream


def stream_landing(
    spark: SparkSession,
    markers: str,
    schemas: dict[str, str],
    bronze_root: str,
    source_schema: str,
    checkpoint: str,
    load_column: str = "LoadDate",
) -> None:
    """Land every arrived extract under its table's load-date folder.

    ``schemas`` maps each table name to its declared schema, including the
    load-date column; markers of other tables are refused.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        for m in arrived(batch):
            if m.table not in schemas:
                raise ValueError(f"arrival of unknown table {m.table}")
            rows = spark.read.schema(schemas[m.table]).parquet(m.path)
            extract = rows.where(F.col(load_column) == F.lit(m.load_date)).drop(load_column)
            bronze.land(extract, bronze_root, source_schema, m.table, m.load_date)

    run_stream(arrivals(spark, markers), handle, checkpoint)


def landed_counts(spark: SparkSession, bronze_root: str, source_schema: str, table: str) -> DataFrame:
    """Rows landed per load date for one table, read back from its bronze folders."""
    files = spark.read.option("basePath", bronze_root).parquet(
        f"{bronze_root}/*/{source_schema}.{table}"
    )
    day = F.to_date(F.regexp_extract(F.input_file_name(), r"/(\d{8})/[^/]+/[^/]*$", 1), "yyyyMMdd")
    return (
        files.select(day.alias("load_date"))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "load_date", "rows")
    )
