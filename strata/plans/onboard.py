"""Bringing a source schema into bronze without declaring its tables.

A *source* names its schema and has two methods: ``discover()`` lists the base
tables as (SchemaName, TableName), ``read(table)`` returns one of them whole.
A relational database and a folder of Parquet tables are such sources.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.ingest import PARALLEL_COPIES
from strata.sources import bronze
from strata.sources.tables import quote_identifier


def bronze_database(schema: str) -> str:
    """The catalog database of a source schema's bronze tables; each schema has its own."""
    return f"bronze_{schema}"


def onboard(spark: SparkSession, source, bronze_root: str, load_date: date) -> list[str]:
    """Copy every table that the source has now, with all its columns, and register it; returns the tables.

    Copies run side by side.  A table is registered once its copy is whole, so
    a failed copy leaves what was there.  A table with no column cannot be stored.
    """

    def copy(table: str) -> str:
        path = bronze.land(source.read(table), bronze_root, source.schema, table, load_date)
        bronze.register(spark, bronze_database(source.schema), table, path)
        return table

    tables = [r.TableName for r in source.discover().collect()]
    with ThreadPoolExecutor(max_workers=PARALLEL_COPIES) as pool:
        return list(pool.map(copy, tables))


def column_profile(spark: SparkSession, schema: str, tables: list[str]) -> DataFrame:
    """(SchemaName, TableName, ColumnName, rows, nulls) of bronze tables, each read once."""
    parts = []
    for t in tables:
        df = spark.table(f"{quote_identifier(bronze_database(schema))}.{quote_identifier(t)}")
        nulls = [F.struct(F.lit(c).alias("ColumnName"), F.count_if(F.col(quote_identifier(c)).isNull()).alias("nulls")) for c in df.columns]
        counted = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*nulls).alias("columns"))
        parts.append(counted.select(F.lit(schema).alias("SchemaName"), F.lit(t).alias("TableName"), "rows", F.explode("columns").alias("c")))
    if not parts:
        return spark.createDataFrame([], "SchemaName string, TableName string, ColumnName string, rows bigint, nulls bigint")
    return reduce(DataFrame.unionByName, parts).select("SchemaName", "TableName", "c.ColumnName", "rows", "c.nulls")


def onboard_and_profile(spark: SparkSession, source, bronze_root: str, load_date: date) -> DataFrame:
    """Bring a schema into bronze and report each column that arrived."""
    return column_profile(spark, source.schema, onboard(spark, source, bronze_root, load_date))
