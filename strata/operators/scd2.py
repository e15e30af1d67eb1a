"""Type 2 slowly changing dimension: one history run as one Spark plan.

A run compares a full extract of a source table with the open versions of its
history and decides, per key:

=============  ===========  ===============  ==========================================
open version   source row   tracked values   result
=============  ===========  ===============  ==========================================
no             clean        n/a              open ``[run_ts, NULL)`` (new or returning key)
yes            clean        equal            keep the old row whole (untracked columns too)
yes            clean        different        close at ``run_ts`` and open the new values
yes            absent       n/a              close at ``run_ts`` (hard delete)
any            quarantined  n/a              leave the history as it was
=============  ===========  ===============  ==========================================

A source key is *quarantined* when it is NULL or carries two different rows in
the same extract; identical repeats count once.  Values are compared NULL-safe
and exactly (no hashing, so no collisions).

Cost: each row of the extract is shuffled once by its key and sorted there, for
the comparison of the key's rows (``min``/``max`` of the row struct) and for the
full outer join with the open versions alike.  Of the rows without a key only
one is kept, before the shuffle.  Closed versions are never read.

A derived key and ``version_id`` follow from the other columns.  They are long
and hardly compress, so rows are matched by the key's parts, and both are left
out until a history is read (:func:`whole_versions`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import KEY_SEPARATOR

#: Version metadata columns appended to every history, in this order.
VERSION_COLUMNS = ("valid_from", "valid_to", "updated_at", "version_id")

#: Name of the column that says whether an emitted version is open or closed.
STATE = "version_state"

# Actions decided per key by ``classify``.
KEEP = "keep"          # open version kept as it was
CLOSE = "close"        # open version closed, nothing opened (hard delete)
CHANGE = "change"      # open version closed and a new one opened
OPEN = "open"          # no open version; a new one opened
QUARANTINE = "quarantine"  # source key unusable, no open version to keep


@dataclass(frozen=True)
class HistorySpec:
    """How one source table is historized.

    ``key`` is the unique key of the history.  When ``key_parts`` is given the
    key is derived as a SHA-1 surrogate of those columns and stored as the
    first column.  ``tracked`` lists the columns whose change opens a version;
    ``None`` tracks every source column.
    """

    name: str
    columns: tuple[str, ...]
    key: str
    key_parts: tuple[str, ...] | None = None
    tracked: tuple[str, ...] | None = None
    invalidate_hard_deletes: bool = True
    types: dict[str, str] = field(default_factory=dict, compare=False, hash=False)

    @property
    def derived_key(self) -> bool:
        return self.key_parts is not None

    def tracked_columns(self, columns: tuple[str, ...] | None = None) -> tuple[str, ...]:
        cols = columns if columns is not None else self.columns
        return tuple(self.tracked) if self.tracked is not None else tuple(cols)

    @property
    def match_columns(self) -> tuple[str, ...]:
        """The source columns that make up the key."""
        return tuple(self.key_parts or (self.key,))

    def stored_columns(self, columns: tuple[str, ...] | None = None) -> tuple[str, ...]:
        """The history columns that do not follow from others."""
        return tuple(c for c in self.history_columns(columns) if c not in self.derived_sql())

    def key_sql(self, column=lambda name: _q(name)) -> str:
        """The key as SQL over its parts; ``column`` gives the SQL of a part."""
        if not self.derived_key:
            return column(self.key)
        # the same key as strata.functions.keys.surrogate_key(*key_parts)
        return f"sha1(concat({f', {_lit(KEY_SEPARATOR)}, '.join(f'CAST({column(c)} AS STRING)' for c in self.key_parts)}))"

    def derived_sql(self) -> dict[str, str]:
        """SQL of the history columns that follow from others."""
        # the same id as strata.functions.keys.version_id(key, valid_from)
        version = f"md5(concat_ws('|', CAST({self.key_sql()} AS STRING), CAST(unix_micros(valid_from) AS STRING)))"
        return ({self.key: self.key_sql()} if self.derived_key else {}) | {"version_id": version}

    def history_columns(self, columns: tuple[str, ...] | None = None) -> tuple[str, ...]:
        cols = columns if columns is not None else self.columns
        lead = (self.key,) if self.derived_key else ()
        return lead + tuple(cols) + VERSION_COLUMNS


def keyed_extract(extract: DataFrame, spec: HistorySpec, columns: tuple[str, ...]) -> DataFrame:
    """Project an extract onto ``columns``.

    Columns the extract lacks (dropped at the source) come through as NULL of
    the history's type, so old and new rows stay comparable.
    """
    present = set(extract.columns)
    projected = []
    for c in columns:
        if c in present:
            projected.append(F.col(c))
        else:
            projected.append(F.lit(None).cast(spec.types.get(c, "string")).alias(c))
    return extract.select(*projected)


def dedupe_by_key(keyed: DataFrame, spec: HistorySpec, columns: tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """One row per source key: its columns, ``row`` (the row struct) and ``clean``.

    ``clean`` is true when every row of the key is identical.  NULL keys form
    one group that is never clean.  ``min``/``max`` of a struct compare field
    by field with NULL equal to NULL, so ``min == max`` means all rows agree.
    The result is partitioned by key, into ``partitions`` if given.
    """
    parts = spec.match_columns
    has_key = " AND ".join(f"{_q(c)} IS NOT NULL" for c in parts)
    # Aggregating before the shuffle would sort every row once more and send two of each key.
    rows = keyed.where(has_key).unionByName(keyed.where(f"NOT ({has_key})").limit(1))
    rows = rows.repartition(partitions, *parts) if partitions else rows.repartition(*parts)
    row = F.struct(*[F.col(c) for c in columns])
    agg = rows.groupBy(*parts).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(*parts, F.col("_lo").alias("row"), F.expr(f"{has_key} AND _lo <=> _hi").alias("clean"))


def whole_versions(versions: DataFrame, spec: HistorySpec, columns: tuple[str, ...]) -> DataFrame:
    """``versions`` with all history columns; those that follow from others are computed where missing or NULL."""
    derived, present = spec.derived_sql(), set(versions.columns)
    return versions.selectExpr(*[
        _q(c) if c not in derived else f"coalesce({_q(c)}, {derived[c]}) AS {_q(c)}" if c in present else f"{derived[c]} AS {_q(c)}"
        for c in spec.history_columns(columns)
    ])


def _q(name: str) -> str:
    """Backtick-quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ts_sql(ts: datetime) -> str:
    """An exact instant as SQL, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return f"timestamp_micros({micros})"


def classify(
    open_versions: DataFrame | None,
    source: DataFrame,
    spec: HistorySpec,
    columns: tuple[str, ...],
) -> DataFrame:
    """Join open versions to the deduplicated source and decide an action per key.

    ``open_versions`` carries the stored columns (or is ``None`` on a first
    run); ``source`` is the output of :func:`dedupe_by_key`.  The result has the
    open side's columns prefixed with ``o_``, the source ``row`` and ``clean``,
    ``action`` and ``quarantined``.  Expressions are written as SQL text so a
    wide table costs a handful of calls to build, not one per column.
    """
    parts = spec.match_columns
    tracked = spec.tracked_columns(columns)
    hist_cols = spec.stored_columns(columns)
    if open_versions is None:
        types = {f.name: f.dataType for f in source.schema["row"].dataType.fields}
        types.update(
            valid_from=T.TimestampType(),
            valid_to=T.TimestampType(),
            updated_at=T.TimestampType(),
        )
        joined = source.selectExpr(
            f"{spec.key_sql()} AS _key",
            *[f"CAST(NULL AS {types[c].simpleString()}) AS {_q('o_' + c)}" for c in hist_cols],
            "false AS _has_open",
            "true AS _has_src",
            "row",
            "clean",
        )
    else:
        o = open_versions.selectExpr(
            *[f"{_q(c)} AS {_q('o_' + c)}" for c in hist_cols], "true AS _has_open"
        )
        s = source.selectExpr(*[f"{_q(c)} AS {_q('s_' + c)}" for c in parts], "row", "clean", "true AS _has_src")
        same_key = F.expr(" AND ".join(f"{_q('o_' + c)} = {_q('s_' + c)}" for c in parts))
        key = spec.key_sql(lambda c: f"coalesce({_q('o_' + c)}, {_q('s_' + c)})")
        joined = o.join(s, same_key, "full_outer").selectExpr(
            f"{key} AS _key",
            *[_q(f"o_{c}") for c in hist_cols],
            "coalesce(_has_open, false) AS _has_open",
            "coalesce(_has_src, false) AS _has_src",
            "row",
            "clean",
        )
    equal = " AND ".join(f"({_q('o_' + c)} <=> row.{_q(c)})" for c in tracked) or "true"
    deleted = CLOSE if spec.invalidate_hard_deletes else KEEP
    clean = "coalesce(clean, false)"
    action = (
        "CASE "
        f"WHEN _has_open AND NOT _has_src THEN {_lit(deleted)} "
        f"WHEN _has_open AND NOT {clean} THEN {_lit(KEEP)} "
        f"WHEN _has_open AND ({equal}) THEN {_lit(KEEP)} "
        f"WHEN _has_open THEN {_lit(CHANGE)} "
        f"WHEN {clean} THEN {_lit(OPEN)} "
        f"ELSE {_lit(QUARANTINE)} END"
    )
    return joined.selectExpr(
        "*", f"{action} AS action", f"_has_src AND NOT {clean} AS quarantined"
    )


def emit_versions(
    classified: DataFrame,
    spec: HistorySpec,
    columns: tuple[str, ...],
    run_ts: datetime,
) -> DataFrame:
    """Turn classified keys into the rows written by the run.

    Every output row is a version with a ``version_state`` of ``open`` (the
    open set after the run: kept and newly opened versions) or ``closed``
    (versions closed by this run).  Versions closed by earlier runs are not
    touched.  Columns that follow from others are left out.
    """
    ts = _ts_sql(run_ts)

    def old(valid_to: str, state: str) -> str:
        fields = [f"{_lit(c)}, {_q('o_' + c)}" for c in columns]
        fields += [
            "'valid_from', o_valid_from",
            f"'valid_to', CAST({valid_to} AS TIMESTAMP)",
            "'updated_at', o_updated_at",
            f"{_lit(STATE)}, {_lit(state)}",
        ]
        return f"named_struct({', '.join(fields)})"

    new_fields = [f"{_lit(c)}, row.{_q(c)}" for c in columns]
    new_fields += [
        f"'valid_from', {ts}",
        "'valid_to', CAST(NULL AS TIMESTAMP)",
        f"'updated_at', {ts}",
        f"{_lit(STATE)}, 'open'",
    ]
    new = f"named_struct({', '.join(new_fields)})"
    versions = (
        "explode(array_compact(array("
        f"CASE WHEN action = {_lit(KEEP)} THEN {old('NULL', 'open')} END, "
        f"CASE WHEN action IN ({_lit(CLOSE)}, {_lit(CHANGE)}) THEN {old(ts, 'closed')} END, "
        f"CASE WHEN action IN ({_lit(CHANGE)}, {_lit(OPEN)}) THEN {new} END"
        ")))"
    )
    return classified.selectExpr(f"{versions} AS v").selectExpr("v.*")


def run_counters() -> list[Column]:
    """Aggregates for ``DataFrame.observe`` on a classified run."""
    a = F.col("action")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    return [
        n(a.isin(CHANGE, OPEN)).alias("opened"),
        n(a.isin(CLOSE, CHANGE)).alias("closed"),
        n(a == KEEP).alias("unchanged"),
        n(F.col("quarantined")).alias("quarantined_keys"),
    ]


def snapshot(
    open_versions: DataFrame | None,
    extract: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Classify one run and emit its whole versions (``version_state`` = open or closed).

    Pure function of DataFrames; storage and bookkeeping live in
    :mod:`strata.sources.history_store`.
    """
    cols = tuple(columns) if columns is not None else spec.columns
    keyed = keyed_extract(extract, spec, cols)
    source = dedupe_by_key(keyed, spec, cols)
    classified = classify(open_versions, source, spec, cols)
    versions = emit_versions(classified, spec, cols, run_ts)
    return versions.selectExpr(*[f"{sql} AS {_q(c)}" for c, sql in spec.derived_sql().items()], "*").select(*spec.history_columns(cols), STATE)
