"""Source schemas kept as folders of Parquet tables, whose tables nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import literal_rows


class FolderSource:
    """The tables under ``<root>/<schema>/``: one folder or file each, on any file system that Spark reads.

    A table's name is that of its folder, without ``.parquet``; its columns and
    types are those of its data.  Names that start with ``_`` or ``.`` are not tables.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.path = f"{root.rstrip('/')}/{schema}"

    def _tables(self) -> dict[str, str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return {n.removesuffix(".parquet"): f"{self.path}/{n}" for n in sorted(names) if n[0] not in "._"}

    def discover(self) -> DataFrame:
        """(SchemaName, TableName) of every table there is now."""
        return literal_rows(self.spark, [(self.schema, t) for t in self._tables()], "SchemaName string, TableName string")

    def read(self, table: str) -> DataFrame:
        """A whole table, with the columns of all its files."""
        return self.spark.read.option("mergeSchema", "true").parquet(self._tables()[table])
