"""Reading a type 2 history: successive version pairs, point-in-time views and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_at(history: DataFrame, ts: datetime) -> DataFrame:
    """Versions valid at instant ``ts``: ``valid_from <= ts < valid_to`` (NULL = open)."""
    t = F.lit(ts).cast(T.TimestampType())
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def current(history: DataFrame) -> DataFrame:
    """Open versions (``valid_to`` is NULL)."""
    return history.where(F.col("valid_to").isNull())


def version_pairs(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each change of a key: a version and the one that replaced it.

    A pair is two versions of one key where the first's ``valid_to`` equals
    the second's ``valid_from``; a close with no successor (a deletion) is not
    a change.  Output: ``key``, ``changed_at`` and ``old_<c>``/``new_<c>`` for
    each column.  An equi-join on key and instant: both sides are shuffled by
    key once, and a key has at most one version per run, so no key can grow
    a hot partition beyond its number of runs.  Versions that opened when none
    was closed, as all of a first run, replaced nothing and are left out before
    the shuffle; the instants are as few as the runs.
    """
    old = history.where(F.col("valid_to").isNotNull()).select(
        F.col(key).alias("_k"),
        F.col("valid_to").alias("changed_at"),
        *[F.col(c).alias(f"old_{c}") for c in columns],
    )
    instants = history.where(F.col("valid_to").isNotNull()).select(F.col("valid_to").alias("valid_from")).distinct()
    new = history.join(F.broadcast(instants), "valid_from", "left_semi").select(
        F.col(key).alias("_k2"),
        F.col("valid_from").alias("_from"),
        *[F.col(c).alias(f"new_{c}") for c in columns],
    )
    joined = old.join(
        new, (old["_k"] == new["_k2"]) & (old["changed_at"] == new["_from"]), "inner"
    )
    return joined.select(
        F.col("_k").alias(key),
        "changed_at",
        *[F.col(f"old_{c}") for c in columns],
        *[F.col(f"new_{c}") for c in columns],
    )


def differs(column: str) -> Column:
    """True when the old and new values of ``column`` in a pair differ, NULL-safe."""
    return ~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))


def changed_columns(columns: list[str]) -> Column:
    """Sorted names of the columns whose values differ within a pair."""
    names = [F.when(differs(c), F.lit(c)) for c in columns]
    return F.array_sort(F.array_compact(F.array(*names)))


def integrity_counts(history: DataFrame, key: str) -> DataFrame:
    """Broken version chains of one history, as ``(check_name, violations)`` rows.

    ``multiple_open`` counts keys with more than one open version;
    ``overlap`` counts keys with two versions whose intervals intersect (a
    version starting before the latest end among the versions that started
    before it); ``empty_interval`` counts versions with ``valid_to <=
    valid_from``; ``null_key`` counts versions with a NULL key.
    """
    far = F.lit("9999-12-31 00:00:00").cast(T.TimestampType())
    end = F.coalesce(F.col("valid_to"), far)
    # NULL-key versions are spread by their version id so they cannot pile
    # into one window partition.
    spread = F.when(F.col(key).isNull(), F.col("version_id"))
    w = (
        Window.partitionBy(F.col(key), spread)
        .orderBy("valid_from", end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    v = history.select(
        F.col(key).alias("_k"),
        "valid_from",
        "valid_to",
        F.max(end).over(w).alias("_prev_end"),
    )
    # NULL keys form one group of their own; they are counted, not chained.
    per_key = v.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("_open"),
        F.max(F.when(F.col("valid_from") < F.col("_prev_end"), 1).otherwise(0)).alias("_ovl"),
        F.count(F.when(F.col("valid_to") <= F.col("valid_from"), 1)).alias("_empty"),
    )
    keyed = F.col("_k").isNotNull()
    both = per_key.agg(
        F.count(F.when(keyed & (F.col("_open") > 1), 1)).alias("multiple_open"),
        F.sum(F.when(keyed, F.col("_ovl"))).alias("overlap"),
        F.sum("_empty").alias("empty_interval"),
        F.sum(F.when(~keyed, F.col("_rows"))).alias("null_key"),
    )
    return both.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violations"),
                    )
                    for name in ("multiple_open", "overlap", "empty_interval", "null_key")
                ]
            )
        ).alias("c")
    ).select("c.*")
