"""Type 2 history kept as plain Parquet, one folder per run.

Layout under ``<root>/<table>``::

    run=<run_id>/version_state=open/     every open version after that run
    run=<run_id>/version_state=closed/   versions closed by that run (never rewritten)
    _manifest/<run_id>/                  one JSON row: the run's counts and schema

A run is committed when its manifest exists; the manifest is written after
the data, so a run that stopped half way is invisible and simply redone.  A
change of several runs at once (inserting a missed load, undoing the newest
one, compacting) writes new folders and then one manifest file that names all
runs again; readers follow the newest such file, so they see the old state or
the new one.  A
run whose ``run_ts`` was already applied is a no-op that returns the stored
counts, which makes reruns and restarts safe.  Plain Parquet has no
``MERGE``, so the open set is rewritten in full by each run, while closed
history is only ever appended: reading the current state touches the open
set of one run and nothing else, whatever the length of the history.

Each run is one Spark job: the extract is aggregated by key, joined full
outer with the previous open set, exploded into versions and written with
``partitionBy('version_state')`` and ``bucketBy(n, key)`` as an external
table of the session catalog.  The next run reads that open set as a bucketed
scan, already hash-partitioned by key, and deals its extract into as many
partitions, so its join shuffles only the new extract.  A session that lacks the catalog entry
re-creates it from the manifest.  Derived keys and version ids are not stored
but computed by reads; folders that hold them are read as they are.  Counts come from ``DataFrame.observe`` during the same write;
the counters sit in the job's result stage, whose accumulator updates Spark
applies once per partition even when tasks are retried.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strata.operators import scd2
from strata.operators.scd2 import HistorySpec
from strata.sources.tables import CATALOG_LOCK, known_missing, literal_rows, quote_literal, write_scratch

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.StringType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("opened", T.LongType()),
        T.StructField("closed", T.LongType()),
        T.StructField("unchanged", T.LongType()),
        T.StructField("quarantined_keys", T.LongType()),
        T.StructField("source_keys", T.LongType()),
        T.StructField("versions", T.LongType()),
        T.StructField("open_versions", T.LongType()),
        T.StructField("columns", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("buckets", T.LongType()),
        T.StructField("base", T.LongType()),
        T.StructField("open_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("checksum", T.LongType()),
        T.StructField("bucketed_by", T.StringType()),
    ]
)

#: Catalog database holding the bucketed run tables of every history.
HISTORY_DATABASE = "strata_history"

#: Rows per bucket aimed at when a run's bucket count is chosen.
ROWS_PER_BUCKET = 250_000

#: Hash of what a key's rows in an extract mean for its history.
_KEY_HASH = "xxhash64({key}, {clean}, if({clean}, row, null))"

#: Codec of stored versions, which every run writes anew while they are open.
_COMPRESSION = "zstd"

#: Closed versions per file aimed at by compaction.
ROWS_PER_FILE = 1_000_000


class EmptyExtractError(RuntimeError):
    """Raised when an empty extract would close every open version."""


@dataclass(frozen=True)
class RunInfo:
    """Counts, schema and folders of one committed history run.

    ``open_at`` holds the open versions after the run, or is None when they
    are to be found among the versions that later runs closed or kept.
    ``closed_at`` holds the versions the run closed; runs may share it.
    ``checksum`` tells the applied extract from a changed one, in any row order.
    ``bucketed_by`` names the columns that the open versions are bucketed by.
    """

    table_name: str
    run_id: str
    run_ts: datetime
    load_date: date | None
    opened: int
    closed: int
    unchanged: int
    quarantined_keys: int
    source_keys: int
    versions: int
    open_versions: int
    columns: tuple[str, ...]
    schema: T.StructType
    buckets: int | None = None
    open_at: str | None = None
    closed_at: str | None = None
    checksum: int | None = None
    bucketed_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class HistoryPart:
    """Some versions of a history: where they lie, which of them, and whether a later run closed them."""

    path: str
    condition: str | None = None
    reopened: bool = False


def run_id_for(run_ts: datetime) -> str:
    """Sortable folder name of a run, from its UTC instant."""
    return to_utc(run_ts).strftime("%Y%m%dT%H%M%S%fZ")


def to_utc(ts: datetime) -> datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def run_ts_for(load_date: date) -> datetime:
    """The run instant of a daily load: the load date at 00:00 UTC."""
    return datetime(load_date.year, load_date.month, load_date.day, tzinfo=timezone.utc)


class HistoryStore:
    """The stored history of one table and the runs applied to it."""

    def __init__(
        self, spark: SparkSession, root: str, spec: HistorySpec, buckets: int | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._runs: list[RunInfo] | None = None
        self._base = 0
        self._made: set[str] = set()
        self._buckets = buckets
        self._table_prefix = "h" + hashlib.sha1(self.path.encode()).hexdigest()[:12]
        self._catalog_root = f"{root.rstrip('/')}/_catalog"

    # ----------------------------------------------------------------- runs
    def runs(self) -> list[RunInfo]:
        """Committed runs in time order."""
        if self._runs is None:
            self._runs = self._read_manifests()
        return list(self._runs)

    def last_run(self, upto: datetime | None = None) -> RunInfo | None:
        runs = self.runs()
        if upto is not None:
            limit = to_utc(upto)
            runs = [r for r in runs if r.run_ts <= limit]
        return runs[-1] if runs else None

    def _read_manifests(self) -> list[RunInfo]:
        if known_missing(f"{self.path}/_manifest"):
            return []
        try:
            rows = (
                self.spark.read.schema(_MANIFEST_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.path}/_manifest")
                .collect()
            )
        except AnalysisException:
            return []
        runs = {}
        self._base = max((r.base or 0 for r in rows), default=0)
        for r in rows:
            if not r.run_id or (r.base or 0) != self._base:
                continue
            first_layout = r.base is None
            runs[r.run_id] = RunInfo(
                table_name=r.table_name,
                run_id=r.run_id,
                run_ts=datetime.fromisoformat(r.run_ts),
                load_date=date.fromisoformat(r.load_date) if r.load_date else None,
                opened=r.opened,
                closed=r.closed,
                unchanged=r.unchanged,
                quarantined_keys=r.quarantined_keys,
                source_keys=r.source_keys,
                versions=r.versions,
                open_versions=r.open_versions,
                columns=tuple(json.loads(r.columns)),
                schema=T.StructType.fromJson(json.loads(r.schema)),
                buckets=int(r.buckets) if r.buckets else None,
                open_at=f"run={r.run_id}" if first_layout else r.open_at,
                closed_at=f"run={r.run_id}" if first_layout else r.closed_at,
                checksum=r.checksum,
                bucketed_by=tuple(json.loads(r.bucketed_by or "[]")),
            )
        return [runs[k] for k in sorted(runs)]

    def _write_manifest(self, runs: list[RunInfo], base: int, name: str) -> None:
        """Write one manifest file; the row without a run marks a base that has none."""
        rows = [(None,) * 14 + (base, None, None, None, None)] + [
            (
                info.table_name,
                info.run_id,
                info.run_ts.isoformat(),
                info.load_date.isoformat() if info.load_date else None,
                info.opened,
                info.closed,
                info.unchanged,
                info.quarantined_keys,
                info.source_keys,
                info.versions,
                info.open_versions,
                json.dumps(list(info.columns)),
                info.schema.json(),
                info.buckets,
                base,
                info.open_at,
                info.closed_at,
                info.checksum,
                json.dumps(list(info.bucketed_by)),
            )
            for info in runs
        ]
        literal_rows(self.spark, rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{self.path}/_manifest/{name}")

    def _commit(self, runs: list[RunInfo]) -> None:
        """Replace the whole list of runs in one step."""
        base = self._base + 1
        self._write_manifest(runs, base, f"base-{base:06d}")
        self._base, self._runs = base, list(runs)

    def _new_folder(self, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:8]}"
        self._made.add(folder)
        return folder

    # ---------------------------------------------------------------- apply
    def apply(
        self,
        extract: DataFrame,
        run_ts: datetime,
        load_date: date | None = None,
        allow_empty: bool = True,
    ) -> RunInfo:
        """Apply one full extract as the run at ``run_ts``.

        ``extract`` holds the source columns (extra columns are added to the
        history, older versions holding NULL).  Reapplying a committed
        ``run_ts`` changes nothing and returns the stored counts; a ``run_ts``
        earlier than the last committed run is refused.
        """
        run_ts = to_utc(run_ts)
        rid = run_id_for(run_ts)
        runs = self.runs()
        for r in runs:
            if r.run_id == rid:
                return r
        last = runs[-1] if runs else None
        if last is not None and run_ts < last.run_ts:
            raise ValueError(
                f"{self.spec.name}: run at {run_ts} is older than the last applied "
                f"run at {last.run_ts}"
            )
        columns = self._columns_for(extract, last)
        spec = replace(self.spec, types=self._types_for(extract, last))
        open_versions = self.current(upto=last.run_ts) if last and last.open_versions else None
        obs = Observation()
        buckets = self._buckets_for(last, extract)
        versions = self._versions_of_run(open_versions, extract, run_ts, spec, columns, buckets, observation=obs)
        folder = self._new_folder(f"run={rid}")
        self._write_run(versions, folder, buckets)
        m = obs.get
        if not allow_empty and int(m["source_keys"] or 0) == 0 and last is not None:
            raise EmptyExtractError(
                f"{self.spec.name}: empty extract for run {run_ts}; it would close "
                "every open version (pass allow_empty=True to apply it)"
            )
        opened = int(m["opened"] or 0)
        unchanged = int(m["unchanged"] or 0)
        schema = scd2.whole_versions(versions, spec, columns).schema
        info = RunInfo(
            table_name=self.spec.name,
            run_id=rid,
            run_ts=run_ts,
            load_date=load_date,
            opened=opened,
            closed=int(m["closed"] or 0),
            unchanged=unchanged,
            quarantined_keys=int(m["quarantined_keys"] or 0),
            source_keys=int(m["source_keys"] or 0),
            versions=(last.versions if last else 0) + opened,
            open_versions=unchanged + opened,
            columns=columns,
            schema=_nullable(schema),
            buckets=buckets,
            open_at=folder,
            closed_at=folder,
            checksum=int(m["checksum"] or 0),
            bucketed_by=spec.match_columns,
        )
        self._write_manifest([info], self._base, f"{self._base:06d}-{rid}")
        self._runs = runs + [info]
        return info

    def _versions_of_run(
        self, open_versions: DataFrame | None, extract: DataFrame, run_ts: datetime, spec: HistorySpec, columns,
        buckets: int, keys: DataFrame | None = None, observation: Observation | None = None,
    ) -> DataFrame:
        """The versions after a run over ``extract``, or over those of its rows whose key is among ``keys``."""
        source = scd2.dedupe_by_key(scd2.keyed_extract(extract, spec, columns), spec, columns, buckets)
        if keys is not None:
            source = source.join(keys, list(spec.match_columns), "left_semi")
        if open_versions is not None:
            open_versions = self._conform(open_versions, spec, columns)
        classified = scd2.classify(open_versions, source, spec, columns)
        if observation is not None:
            has_source = F.sum(F.when(F.col("_has_src"), 1).otherwise(0)).alias("source_keys")
            clean = "coalesce(clean, false)"
            checksum = F.expr(f"bit_xor(if(_has_src, {_KEY_HASH.format(key='_key', clean=clean)}, 0L))").alias("checksum")
            classified = classified.observe(observation, *scd2.run_counters(), has_source, checksum)
        return scd2.emit_versions(classified, spec, columns, run_ts)

    def is_same_extract(self, run: RunInfo, extract: DataFrame) -> bool | None:
        """Whether ``extract`` still gives the history what the run was given; None for runs without a checksum.

        What counts is the row of each key, or that its rows conflict.  Repeated
        rows and their order do not.
        """
        if run.checksum is None:
            return None
        spec = replace(self.spec, types=self._types_for(extract, run))
        columns = run.columns + tuple(c for c in self._columns_for(extract, run) if c not in run.columns)
        now = self._key_hashes(scd2.keyed_extract(extract, spec, columns), spec, columns).agg(F.bit_xor("hash")).first()[0]
        return (now or 0) == run.checksum

    @staticmethod
    def _key_hashes(keyed: DataFrame, spec: HistorySpec, columns) -> DataFrame:
        """What each key's rows mean for its history, as ``hash``; only hashes are shuffled, not the rows."""
        has_key = " AND ".join(f"`{c}` IS NOT NULL" for c in spec.match_columns)
        rows = keyed.select(F.expr(spec.key_sql()).alias("_key"), F.expr(has_key).alias("_has_key"), F.struct(*columns).alias("row"))
        alone, unclean = (_KEY_HASH.format(key="_key", clean=clean) for clean in ("_has_key", "false"))
        hashes = rows.selectExpr(f"{unclean} AS unclean", f"{alone} AS alone").groupBy("unclean").agg(F.min("alone").alias("lo"), F.max("alone").alias("hi"))
        return hashes.selectExpr("if(lo = hi, lo, unclean) AS hash")

    # --------------------------------------------------------------- repair
    def insert(
        self, extract: DataFrame, run_ts: datetime, later_extract: Callable[[RunInfo], DataFrame], load_date: date | None = None
    ) -> RunInfo:
        """Apply a missed extract at its own date, below runs that were applied since.

        The result is the history that applying all loads in order would give.
        Only keys that the missed extract changes can differ from now on, so the
        later runs are repeated for these keys alone; ``later_extract`` returns
        the extract of such a run.  All other versions are carried over as they
        are.  Inserting a load again changes nothing, and a stop at any moment
        leaves the history as it was.
        """
        run_ts = to_utc(run_ts)
        runs = self.runs()
        known = next((r for r in runs if r.run_ts == run_ts), None)
        earlier, later = [r for r in runs if r.run_ts < run_ts], [r for r in runs if r.run_ts > run_ts]
        if known or not later:
            return known or self.apply(extract, run_ts, load_date)
        before, newest = earlier[-1] if earlier else None, later[-1]
        columns = self._columns_for(extract, before)
        columns += tuple(c for c in newest.columns if c not in columns)
        types = self._types_for(extract, before)
        spec = replace(self.spec, types=types | {f.name: f.dataType.simpleString() for f in newest.schema.fields})
        scratch = f"{self.path}/_insert/{uuid.uuid4().hex[:12]}"

        obs, buckets, match = Observation(), self._buckets_for(newest, extract), list(spec.match_columns)
        versions = self._versions_of_run(self.current(upto=before.run_ts) if before else None, extract, run_ts, spec, columns, buckets, observation=obs)
        is_open, is_new = F.col(scd2.STATE) == "open", F.col("valid_from") == F.lit(run_ts)
        changed = write_scratch(versions.where(~is_open | is_new), f"{scratch}/0")
        keys = changed.select(*match).distinct()
        closed, open_ = [changed.where(~is_open)], changed.where(is_open)
        for i, run in enumerate(later, 1):
            step = self._versions_of_run(open_.drop(scd2.STATE), later_extract(run), run.run_ts, spec, columns, buckets, keys)
            step = write_scratch(step, f"{scratch}/{i}")
            closed.append(step.where(~is_open))
            open_ = step.where(is_open)

        def untouched(df: DataFrame, state: str) -> DataFrame:
            df = self._conform(df, spec, columns).join(keys, match, "left_anti")
            return df.select(*spec.stored_columns(columns), F.lit(state).alias(scd2.STATE))

        kept = untouched(self.closed().where(F.col("valid_to") > F.lit(run_ts)), "closed")
        whole = reduce(DataFrame.unionByName, [kept, untouched(self.current(), "open"), *closed, open_])
        folder = self._new_folder(f"run={newest.run_id}")
        self._write_run(whole, folder, buckets)

        stored = self.spark.read.parquet(f"{self.path}/{folder}")
        opened, ended = ({r[0]: r[1] for r in stored.groupBy(F.unix_micros(c)).count().collect()} for c in ("valid_from", "valid_to"))
        m = obs.get
        inserted = replace(
            newest, run_id=run_id_for(run_ts), run_ts=run_ts, load_date=load_date,
            quarantined_keys=int(m["quarantined_keys"] or 0), source_keys=int(m["source_keys"] or 0), checksum=int(m["checksum"] or 0),
        )
        versions_so_far, open_so_far = (before.versions, before.open_versions) if before else (0, 0)
        repaired = []
        for run in (inserted, *later):
            at = _micros(run.run_ts)
            new, gone = opened.get(at, 0), ended.get(at, 0)
            unchanged = open_so_far - gone
            versions_so_far, open_so_far = versions_so_far + new, unchanged + new
            repaired.append(replace(
                run, opened=new, closed=gone, unchanged=unchanged, versions=versions_so_far, open_versions=open_so_far, columns=columns,
                bucketed_by=spec.match_columns,
                schema=_nullable(scd2.whole_versions(whole, spec, columns).schema), buckets=buckets, open_at=folder if run is newest else None, closed_at=folder,
            ))
        self._commit(earlier + repaired)
        return repaired[0]

    def undo(self, run_ts: datetime) -> bool:
        """Take the newest run back out: what it opened is gone, what it closed is open again.

        Returns False when no such run is applied, so an undo that was stopped
        can be repeated.  A run below others is refused.
        """
        run_ts = to_utc(run_ts)
        runs = self.runs()
        if run_ts not in [r.run_ts for r in runs]:
            return False
        if runs[-1].run_ts != run_ts:
            raise ValueError(f"{self.spec.name}: only the newest run can be undone, which is {runs[-1].run_ts}")
        left = runs[:-1]
        if left and left[-1].open_at is None:
            folder = self._new_folder(f"run={left[-1].run_id}")
            self._write_run(self.current(upto=left[-1].run_ts).withColumn(scd2.STATE, F.lit("open")), folder, left[-1].buckets)
            left[-1] = replace(left[-1], open_at=folder, bucketed_by=self.spec.match_columns)
        self._commit(left)
        return True

    def compact(self, retention: timedelta = timedelta(0)) -> None:
        """Gather closed versions in few files and let go of superseded open sets.

        An open set is let go once it is older than the newest run by
        ``retention`` or more; reads of that time then find its versions among
        those closed since, so every read returns what it did before.  Folders
        that this process wrote are deleted.  Those of earlier processes are no
        longer read and stay for the storage's own clean-up.  Views that were
        published before must be published again.
        """
        runs = self.runs()
        stale = {r.run_id for r in runs[:-1] if r.open_at and r.run_ts <= runs[-1].run_ts - retention}
        folders = {r.closed_at for r in runs if r.closed}
        if not stale and len(folders) < 2:
            return
        gathered = next(iter(folders), None)
        if len(folders) > 1:
            gathered = self._new_folder("closed")
            files = min(max(1, sum(r.closed for r in runs) // ROWS_PER_FILE), len(self._closed_files(runs)))
            rows = self.closed().drop(*self.spec.derived_sql()).withColumn(scd2.STATE, F.lit("closed")).repartitionByRange(files, "valid_to")
            rows.write.mode("errorifexists").option("compression", _COMPRESSION).partitionBy(scd2.STATE).parquet(f"{self.path}/{gathered}")
        self._commit([replace(r, closed_at=gathered, open_at=None if r.run_id in stale else r.open_at) for r in runs])
        unused = self._made - {x for r in self._runs for x in (r.open_at, r.closed_at)}
        for folder in unused:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._made -= unused

    def _closed_files(self, runs: list[RunInfo]) -> set[str]:
        paths = {f"{self.path}/{r.closed_at}/version_state=closed" for r in runs if r.closed}
        return set(self.spark.read.parquet(*paths).inputFiles()) if paths else set()

    def data_files(self) -> set[str]:
        """The files that reads of this history may open."""
        runs = self.runs()
        paths = {f"{self.path}/{r.open_at}/version_state=open" for r in runs if r.open_at and r.open_versions}
        return self._closed_files(runs) | (set(self.spark.read.parquet(*paths).inputFiles()) if paths else set())

    def _columns_for(self, extract: DataFrame, last: RunInfo | None) -> tuple[str, ...]:
        base = list(last.columns) if last else list(self.spec.columns)
        skip = {self.spec.key} if self.spec.derived_key else set()
        skip |= set(scd2.VERSION_COLUMNS)
        for c in extract.columns:
            if c not in base and c not in skip:
                base.append(c)
        return tuple(base)

    def _types_for(self, extract: DataFrame, last: RunInfo | None) -> dict[str, str]:
        types = dict(self.spec.types)
        if last is not None:
            types.update({f.name: f.dataType.simpleString() for f in last.schema.fields})
        types.update({f.name: f.dataType.simpleString() for f in extract.schema.fields})
        return types

    @staticmethod
    def _conform(open_versions: DataFrame, spec: HistorySpec, columns) -> DataFrame:
        """Give stored open versions any column added since they were written."""
        present = set(open_versions.columns)
        cols = []
        for c in spec.stored_columns(columns):
            if c in present:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).cast(spec.types.get(c, "string")).alias(c))
        return open_versions.select(*cols)

    # ----------------------------------------------------------------- read
    def _empty(self, schema: T.StructType) -> DataFrame:
        return literal_rows(self.spark, [], schema)

    # ------------------------------------------------------------ bucketing
    def _buckets_for(self, last: RunInfo | None, extract: DataFrame) -> int:
        """Bucket count of the next run's table: about ``ROWS_PER_BUCKET`` rows each.

        At most the shuffle partition count.  The first run counts its extract,
        later ones go by the last run and keep its count until buckets are more
        than twice or less than a quarter as full as aimed at, so that the open
        set can be joined where it lies.
        """
        if self._buckets:
            return self._buckets
        shuffle = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        rows = max(last.source_keys, last.open_versions) if last else extract.count()
        wanted = rows / ROWS_PER_BUCKET
        if last and last.buckets and last.buckets <= shuffle and last.buckets / 4 <= max(wanted, 1) <= last.buckets * 2:
            return last.buckets
        return max(1, min(shuffle, math.ceil(wanted)))

    def _table_name(self, folder: str) -> str:
        return f"{HISTORY_DATABASE}.{self._table_prefix}_{folder.removeprefix('run=').replace('-', '_').lower()}"

    def _ensure_database(self) -> None:
        with CATALOG_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {HISTORY_DATABASE} "
                f"LOCATION {quote_literal(self._catalog_root)}"
            )

    def _write_run(self, versions: DataFrame, folder: str, buckets: int) -> None:
        """Write a run's versions bucketed by key, as an external catalog table.

        Bucketing lets the next run read this open set already hash-partitioned
        by key, so its join with the new extract shuffles the extract only.
        """
        self._ensure_database()
        match = self.spec.match_columns
        (
            versions.drop(*self.spec.derived_sql())
            .write.mode("errorifexists")
            .partitionBy(scd2.STATE)
            .bucketBy(buckets, *match)
            .sortBy(*match)
            .option("compression", _COMPRESSION)
            .option("path", f"{self.path}/{folder}")
            .saveAsTable(self._table_name(folder))
        )

    def _run_table(self, run: RunInfo) -> DataFrame:
        """The bucketed table of a committed run, registered again if this session lacks it."""
        name = self._table_name(run.open_at)
        self._ensure_database()
        with CATALOG_LOCK:
            if not self.spark.catalog.tableExists(name):
                cols = ", ".join(
                    f"`{f.name}` {f.dataType.simpleString()}" for f in run.schema.fields if f.name not in self.spec.derived_sql()
                )
                match = ", ".join(f"`{c}`" for c in run.bucketed_by)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{scd2.STATE}` string) "
                    f"USING parquet PARTITIONED BY (`{scd2.STATE}`) "
                    f"CLUSTERED BY ({match}) SORTED BY ({match}) INTO {run.buckets} BUCKETS "
                    f"LOCATION {quote_literal(f'{self.path}/{run.open_at}')}"
                )
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return self.spark.table(name)

    def current(self, upto: datetime | None = None) -> DataFrame:
        """Open versions after the last run (or the last run at or before ``upto``).

        Because a version opened by run R stays open until a later run, the
        open set stored for R is exactly the set of versions valid at any
        instant in ``[R, next run)``.
        """
        run = self.last_run(upto)
        if run is None:
            return self._empty(self._default_schema())
        if run.open_at and run.open_versions and run.bucketed_by:
            return self._whole(self._run_table(run).where(F.col(scd2.STATE) == "open"), run)
        return self._read(self._open_parts(run), run)

    def closed(self, upto: datetime | None = None) -> DataFrame:
        """Versions closed by the runs up to ``upto`` (default: all runs)."""
        run = self.last_run(upto)
        if run is None:
            return self._empty(self._default_schema())
        return self._read(self._closed_parts([r for r in self.runs() if r.run_ts <= run.run_ts]), run)

    def parts(self, upto: datetime | None = None) -> list[HistoryPart]:
        """Where all versions lie as they stood after the last run at or before ``upto``."""
        run = self.last_run(upto)
        if run is None:
            return []
        return self._open_parts(run) + self._closed_parts([r for r in self.runs() if r.run_ts <= run.run_ts])

    def _open_parts(self, run: RunInfo) -> list[HistoryPart]:
        if not run.open_versions:
            return []
        if run.open_at:
            return [HistoryPart(f"{self.path}/{run.open_at}/version_state=open")]
        # What was open then is closed by a later run, or open in the next set that is kept.
        later = [r for r in self.runs() if r.run_ts > run.run_ts]
        holder = next(i for i, r in enumerate(later) if r.open_at)
        there = f"valid_from <= timestamp_micros({_micros(run.run_ts)})"
        parts = [replace(p, condition=f"{p.condition} AND {there}", reopened=True) for p in self._closed_parts(later[: holder + 1])]
        return parts + [replace(p, condition=there) for p in self._open_parts(later[holder])]

    def _closed_parts(self, runs: list[RunInfo]) -> list[HistoryPart]:
        folders: dict[str, list[int]] = {}
        for r in runs:
            if r.closed:
                folders.setdefault(r.closed_at, []).append(_micros(r.run_ts))
        return [
            HistoryPart(
                f"{self.path}/{folder}/version_state=closed",
                f"valid_to BETWEEN timestamp_micros({min(at)}) AND timestamp_micros({max(at)})",
            )
            for folder, at in folders.items()
        ]

    def _read(self, parts: list[HistoryPart], run: RunInfo) -> DataFrame:
        """The versions of ``parts`` with the columns of ``run``; parts read alike share a scan."""
        alike: dict[tuple, list[str]] = {}
        for p in parts:
            alike.setdefault((p.condition, p.reopened), []).append(p.path)
        out = []
        for (condition, reopened), paths in alike.items():
            df = self.spark.read.schema(run.schema).parquet(*paths)
            df = self._whole(df.where(condition) if condition else df, run)
            out.append(df.withColumn("valid_to", F.lit(None).cast("timestamp")) if reopened else df)
        return reduce(DataFrame.unionByName, out) if out else self._empty(run.schema)

    def _whole(self, versions: DataFrame, run: RunInfo) -> DataFrame:
        return scd2.whole_versions(versions, self.spec, run.columns)

    def run_changes(self, run_ts: datetime) -> DataFrame:
        """Versions opened or closed by the run at ``run_ts``, read from that run only."""
        run_ts = to_utc(run_ts)
        run = next((r for r in self.runs() if r.run_ts == run_ts), None)
        if run is None:
            return self._empty(self.last_run().schema if self.runs() else self._default_schema())
        opened = self.current(upto=run_ts).where(F.col("valid_from") == F.lit(run_ts).cast(T.TimestampType()))
        return opened.unionByName(self._read(self._closed_parts([run]), run), allowMissingColumns=True)

    def history(self, upto: datetime | None = None) -> DataFrame:
        """Every version as it stood after the last run at or before ``upto``."""
        return self.closed(upto).unionByName(self.current(upto), allowMissingColumns=True)

    def as_of(self, ts: datetime) -> DataFrame:
        """The versions valid at instant ``ts``: empty before the first run."""
        return self.current(upto=ts)

    def _default_schema(self) -> T.StructType:
        fields = []
        spec = self.spec
        for c in spec.history_columns():
            if c in ("valid_from", "valid_to", "updated_at"):
                t = "timestamp"
            elif c == "version_id" or (spec.derived_key and c == spec.key):
                t = "string"
            else:
                t = spec.types.get(c, "string")
            fields.append(f"`{c}` {t}")
        return T.StructType.fromDDL(", ".join(fields))


def _micros(ts: datetime) -> int:
    return (to_utc(ts) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
