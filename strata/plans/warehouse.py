"""The retail warehouse: raw extracts, eight histories and the gold tables.

A :class:`Warehouse` ties a folder of dated raw extracts to a working root
where bronze extracts, histories, gold tables and reports are written.  Jobs
take one and stay lazy until they write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strata.plans import retail
from strata.session import work_root
from strata.sources.extracts import DatedExtracts
from strata.sources.history_store import HistoryStore, RunInfo, run_ts_for
from strata.sources.tables import TableStore

#: Tables processed at the same time.  Each table's runs form a chain of Spark
#: jobs; running the chains of independent tables side by side keeps the
#: executors busy while a small table's job has only a few tasks.
PARALLEL_TABLES = 8


class Warehouse:
    """Raw extracts under ``source_dir``; everything written under ``root``.

    With ``auto_replay`` the histories are brought up to date from the raw
    extracts whenever they are read; without it they hold only the runs
    applied explicitly (as the daily refresh does from bronze).
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, auto_replay: bool = True):
        self.spark = spark
        self.auto_replay = auto_replay
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.extracts = DatedExtracts(spark, source_dir, retail.RAW_NAMES, retail.LOAD_DATE)
        self._stores: dict[str, HistoryStore] = {}
        self.gold = TableStore(spark, f"{self.root}/gold")
        self.reports = TableStore(spark, f"{self.root}/reports")

    # -------------------------------------------------------------- history
    def history_store(self, table: str) -> HistoryStore:
        if table not in self._stores:
            self._stores[table] = HistoryStore(
                self.spark, f"{self.root}/silver", retail.HISTORY_SPECS[table]
            )
        return self._stores[table]

    def replay_table(self, table: str, upto: date | None = None) -> list[RunInfo]:
        """Apply every stored extract of ``table`` in load order, from the first
        load not yet applied; the extracts of committed runs are not opened."""
        store = self.history_store(table)
        applied = {r.run_ts: r for r in store.runs()}
        out = []
        for d in self.extracts.load_dates(table):
            if upto is not None and d > upto:
                break
            run = applied.get(run_ts_for(d))
            out.append(run or store.apply(self.extracts.extract(table, d), run_ts_for(d), load_date=d))
        return out

    def replay(self, tables=retail.TABLES, upto: date | None = None) -> dict[str, list[RunInfo]]:
        """Replay several tables; independent tables run as concurrent Spark jobs."""
        tables = list(tables)
        if not self.auto_replay:
            return {t: self.history_store(t).runs() for t in tables}
        with ThreadPoolExecutor(max_workers=min(PARALLEL_TABLES, len(tables))) as pool:
            results = list(pool.map(lambda t: self.replay_table(t, upto), tables))
        return dict(zip(tables, results))

    def current(self, table: str, upto: date | datetime | None = None) -> DataFrame:
        """Open versions of a history after the runs up to ``upto`` (default: all)."""
        if self.auto_replay:
            self.replay_table(table)
        ts = run_ts_for(upto) if isinstance(upto, date) and not isinstance(upto, datetime) else upto
        return self.history_store(table).current(upto=ts)

    def history(self, table: str, upto: date | datetime | None = None) -> DataFrame:
        """Every version of a history after the runs up to ``upto`` (default: all)."""
        if self.auto_replay:
            self.replay_table(table)
        ts = run_ts_for(upto) if isinstance(upto, date) and not isinstance(upto, datetime) else upto
        return self.history_store(table).history(upto=ts)


_WAREHOUSES: dict[tuple[str, str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, source_dir: str, purpose: str = "replay") -> Warehouse:
    """The warehouse of a raw folder for this session and process.

    Its root lies under the shared checkpoint folder; each ``purpose`` other
    than ``replay`` gets a root of its own and applies its runs explicitly.  Reusing it within a
    process lets later jobs find the histories already applied, exactly as a
    scheduled warehouse finds yesterday's state.
    """
    key = (spark.sparkContext.applicationId, source_dir, purpose)
    if key not in _WAREHOUSES:
        root = work_root(spark, source_dir)
        if purpose != "replay":
            root = f"{root}/{purpose}"
        _WAREHOUSES[key] = Warehouse(
            spark, source_dir, root, auto_replay=(purpose == "replay")
        )
    return _WAREHOUSES[key]
