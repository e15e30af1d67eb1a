"""Copying source tables to bronze: discover, read, conform, land and register.

A *source* lists its base tables and reads one table whole.  Two sources are
provided: a relational database over JDBC, read in parallel slices of a
numeric column, and a folder of dated Parquet extracts.  The bronze copy of a
table is Snappy Parquet under ``<root>/<yyyyMMdd>/<schema>.<table>``; a rerun
for the same day replaces that folder.
"""

from __future__ import annotations

import re
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.extracts import DatedExtracts
from strata.sources.slices import Slice
from strata.sources.tables import known_missing, literal_rows, register_external, table_location


def slice_predicates(column: str, lower, upper, parts: int) -> list[Column]:
    """Range predicates covering every value of ``column``, NULL included.

    The first slice also takes values below ``lower`` and NULLs, the last one
    values from its start upward, so values outside the bounds are still
    read; the bounds only decide how evenly the rows spread.
    """
    c = F.col(column)
    if parts <= 1 or lower is None or upper is None or upper <= lower:
        return [F.lit(True)]
    # Whole cut points keep the column's own type, so each range reaches the scan.
    whole = isinstance(lower, int) and isinstance(upper, int)
    cuts = [lower + ((upper - lower) * i // parts if whole else (upper - lower) * i / parts) for i in range(1, parts)]
    preds = [c.isNull() | (c < F.lit(cuts[0]))]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        preds.append((c >= F.lit(lo)) & (c < F.lit(hi)))
    preds.append(c >= F.lit(cuts[-1]))
    return preds


def sliced(df: DataFrame, column: str, lower, upper, parts: int) -> DataFrame:
    """``df`` read as ``parts`` range slices of ``column``, unioned.

    Each slice is its own scan with the range pushed into it; together the
    slices return every row exactly once.
    """
    preds = slice_predicates(column, lower, upper, parts)
    out = df.where(preds[0])
    for p in preds[1:]:
        out = out.unionAll(df.where(p))
    return out


class JdbcSource:
    """Base tables of one schema of a relational database, read over JDBC.

    Discovery asks ``INFORMATION_SCHEMA.TABLES`` for base tables (views are
    left out).  Reads are split into ``numPartitions`` range slices when a
    numeric partition column and its bounds are given.
    """

    def __init__(self, spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})

    def discover(self) -> DataFrame:
        query = (
            "SELECT TABLE_SCHEMA AS SchemaName, TABLE_NAME AS TableName "
            "FROM INFORMATION_SCHEMA.TABLES "
            f"WHERE TABLE_TYPE = 'BASE TABLE' AND TABLE_SCHEMA = '{self.schema}'"
        )
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=query, **self.properties)
            .load()
        )

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        parts: int = 1,
    ) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=f"{self.schema}.{table}", **self.properties
        )
        if partition_column and parts > 1 and lower is not None and upper is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=str(lower),
                upperBound=str(upper),
                numPartitions=str(parts),
            )
        return reader.load()

    def read_slices(self, table: str, column: str, slices: list[Slice]) -> DataFrame:
        """A whole table, each slice of ``column`` by a query of its own."""
        conditions = [s.condition(column) for s in slices] or ["1 = 1"]
        return self.spark.read.jdbc(self.url, f"{self.schema}.{table}", predicates=conditions, properties=self.properties)


class ExtractSource:
    """The source tables of one load date, taken from dated Parquet extracts."""

    def __init__(self, extracts: DatedExtracts, load_date: date, schema: str = "dbo"):
        self.extracts = extracts
        self.load_date = load_date
        self.schema = schema

    def discover(self) -> DataFrame:
        """Every configured table stored as dated extracts, one row each.

        A table is listed when its Parquet files can be read and carry the
        load-date column; only file footers are read, not the rows.
        """
        names = []
        for t in self.extracts.names:
            if known_missing(self.extracts.path(t)):
                continue
            try:
                columns = self.extracts.table(t).columns
            except AnalysisException:
                continue
            if self.extracts.load_column in columns:
                names.append(t)
        return literal_rows(
            self.extracts.spark,
            [(self.schema, t) for t in names], "SchemaName string, TableName string"
        )

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        lower=None,
        upper=None,
        parts: int = 1,
    ) -> DataFrame:
        df = self.extracts.extract(table, self.load_date)
        if partition_column and parts > 1:
            return sliced(df, partition_column, lower, upper, parts)
        return df

    def read_slices(self, table: str, column: str, slices: list[Slice]) -> DataFrame:
        """A whole table, each slice of ``column`` by a scan of its own."""
        df = self.read(table)
        return reduce(DataFrame.unionAll, [df.where(s.condition(column)) for s in slices]) if slices else df


def conform(
    df: DataFrame,
    schema: T.StructType | str,
    allow_truncation: bool = True,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Map columns by name (case-insensitive) onto ``schema`` and convert types.

    Columns missing from ``df`` come through as NULL; undeclared ones are
    dropped, or follow unchanged with ``keep_undeclared``.  Booleans stay boolean.  With ``allow_truncation`` a value that
    does not fit its target type becomes NULL (or is rounded, for decimals)
    instead of failing; without it, any such value raises ``ValueError``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    lossy = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        source_type = df.schema[src].dataType
        if source_type == f.dataType:
            cols.append(F.col(src).alias(f.name))
            continue
        converted = F.col(src).try_cast(f.dataType)
        cols.append(converted.alias(f.name))
        if not allow_truncation:
            lossy.append(
                F.col(src).isNotNull()
                & (converted.isNull() | (converted.try_cast(source_type) != F.col(src)))
            )
    if lossy:
        cond = lossy[0]
        for c in lossy[1:]:
            cond = cond | c
        bad = df.where(cond).limit(1).count()
        if bad:
            raise ValueError("values would be truncated by the declared types")
    if keep_undeclared:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def bronze_folder(root: str, load_date: date, schema: str, table: str) -> str:
    """``<root>/<yyyyMMdd>/<schema>.<table>``: the bronze copy of one table and day."""
    return f"{root.rstrip('/')}/{load_date.strftime('%Y%m%d')}/{schema}.{table}"


def land(df: DataFrame, root: str, schema: str, table: str, load_date: date) -> str:
    """Write an extract as Snappy Parquet under its load-date folder.

    A rerun for the same day replaces the folder, never appends to it.  The new
    copy is written beside it and takes its place when it is whole; the earlier
    one moves to ``_replaced``, so a failed copy leaves it as it was.
    """
    path = bronze_folder(root, load_date, schema, table)
    day, name = path.rsplit("/", 1)
    copy = f"{name}-{uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(f"{day}/_incoming/{copy}")
    at = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf())
    if files.exists(at(path)):
        files.mkdirs(at(f"{day}/_replaced"))
        files.rename(at(path), at(f"{day}/_replaced/{copy}"))
    if not files.rename(at(f"{day}/_incoming/{copy}"), at(path)):
        raise OSError(f"could not move the new copy of {schema}.{table} to {path}")
    df.sparkSession.catalog.refreshByPath(path)
    return path


def registered_date(spark: SparkSession, database: str, table: str, root: str) -> date | None:
    """The load date whose folder under ``root`` a catalog table reads, if any."""
    location = table_location(spark, database, table) or ""
    found = re.search(re.escape(root.rstrip("/").removeprefix("file:")) + r"/(\d{4})(\d\d)(\d\d)/", location)
    return date(*map(int, found.groups())) if found else None


def register(spark: SparkSession, database: str, table: str, path: str, db_location: str | None = None) -> None:
    """Create or repoint the external bronze table ``database.table`` at ``path``."""
    register_external(spark, database, table, path, db_location)
