"""Tables written by the jobs: atomic replacement and catalog registration.

Plain Parquet cannot replace a table in place safely: overwriting a folder
that the same plan reads fails and leaves it empty.  A table is therefore a
series of version folders plus a pointer.  Each write goes to a new folder and
a pointer file is added only after the write succeeded.  The newest pointer
counts and none is ever overwritten, so a write that fails or stops at any
moment leaves the previous version readable.  The session catalog entry, when used, is
repointed with ``ALTER TABLE ... SET LOCATION``.
"""

from __future__ import annotations

import os
import threading
import uuid
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Serializes catalog changes made from concurrent jobs of one driver; the
#: check-then-create steps below are not atomic in the session catalog.
CATALOG_LOCK = threading.RLock()

_POINTER_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("written_at", T.StringType())]
)


def literal_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    For reports and bookkeeping rows (a handful per table or load); unlike
    ``createDataFrame`` on a Python list it starts no Python worker.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
        )
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)])
        for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def known_missing(path: str) -> bool:
    """True when ``path`` is on the local file system and does not exist.

    Lets readers skip a query that would only fail; for other file systems
    the read itself decides.
    """
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return not os.path.exists(parsed.path if parsed.scheme else path)
    return False


def quote_identifier(name: str) -> str:
    """Backtick-quote an identifier, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Single-quote a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Tables kept as version folders under ``<root>/<name>`` with a pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer(self, name: str) -> str:
        return f"{self.root}/{name}/_current"

    def location(self, name: str) -> str | None:
        if known_missing(self._pointer(name)):
            return None
        try:
            pointers = self.spark.read.schema(_POINTER_SCHEMA).option("recursiveFileLookup", "true")
            rows = pointers.json(self._pointer(name)).orderBy("written_at").collect()
        except AnalysisException:
            return None
        return rows[-1].location if rows else None

    def replace(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as the new content of table ``name`` and return its folder."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        location = f"{self.root}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(location)
        self.point(name, location)
        return location

    def point(self, name: str, location: str | None) -> None:
        """Let table ``name`` read a folder written before, or nothing at all."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        pointer = literal_rows(self.spark, [(location, stamp)], _POINTER_SCHEMA)
        pointer.coalesce(1).write.mode("errorifexists").json(f"{self._pointer(name)}/{stamp}")

    def read(self, name: str) -> DataFrame:
        location = self.location(name)
        if location is None:
            raise FileNotFoundError(f"table {name} has not been written under {self.root}")
        return self.spark.read.parquet(location)


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The folder a catalog table reads, or None when there is no such table."""
    full = f"{quote_identifier(database)}.{quote_identifier(table)}"
    with CATALOG_LOCK:
        if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(full):
            return None
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def register_external(
    spark: SparkSession, database: str, table: str, location: str, db_location: str | None = None
) -> None:
    """Create the database and an external Parquet table, or repoint it.

    Columns that the new folder adds are added to the table.  Identifiers and
    paths are quoted, so unusual names work.  Registering the
    same folder again changes nothing.
    """
    db = quote_identifier(database)
    full = f"{db}.{quote_identifier(table)}"
    with CATALOG_LOCK:
        if db_location:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION {quote_literal(db_location)}")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        if spark.catalog.tableExists(full):
            known = {c.lower() for c in spark.table(full).columns}
            new = [f for f in spark.read.parquet(location).schema.fields if f.name.lower() not in known]
            if new:
                columns = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in new)
                spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({columns})")
            spark.sql(f"ALTER TABLE {full} SET LOCATION {quote_literal(location)}")
            spark.sql(f"REFRESH TABLE {full}")
        else:
            spark.sql(f"CREATE TABLE {full} USING PARQUET LOCATION {quote_literal(location)}")


def write_scratch(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting lineage.

    Later jobs read the written files instead of recomputing the plan; on a
    cluster ``path`` lies under the shared checkpoint folder.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
