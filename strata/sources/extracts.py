"""Dated full extracts of the source tables.

The raw store holds, per source table, several daily full copies told apart
by a load-date column.  An *extract* is the rows of one load date without that
column.  The load-date filter is pushed into the Parquet scan, so a row group
whose statistics exclude the date is never read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DatedExtracts:
    """Daily full extracts stored together in one Parquet table per source."""

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        names: dict[str, str],
        load_column: str = "LoadDate",
    ):
        self.spark = spark
        self.directory = directory.rstrip("/")
        self.names = dict(names)
        self.load_column = load_column

    def path(self, table: str) -> str:
        return f"{self.directory}/{self.names[table]}.parquet"

    def table(self, table: str) -> DataFrame:
        """Every stored row of a source table, all load dates included.

        Columns that only some of the files have are NULL in the others.
        """
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(table))

    def load_dates(self, table: str) -> list[date]:
        """The load dates present for a table, ascending.

        Only the load-date column is scanned and it is aggregated before
        reaching the driver, which receives one row per load date.  The list
        is read anew each time, so a load that arrives later is seen.
        """
        rows = (
            self.table(table)
            .select(self.load_column)
            .where(F.col(self.load_column).isNotNull())
            .distinct()
            .collect()
        )
        return sorted(r[0] for r in rows)

    def all_load_dates(self) -> list[date]:
        """Every load date seen in any table, ascending."""
        out: set[date] = set()
        for t in self.names:
            out.update(self.load_dates(t))
        return sorted(out)

    def extract(self, table: str, load_date: date) -> DataFrame:
        """The full extract of ``table`` for one load date, without the date."""
        return (
            self.table(table)
            .where(F.col(self.load_column) == F.lit(load_date))
            .drop(self.load_column)
        )
