"""History and marts kept current while daily extracts arrive as a stream.

An extract arrives as a folder of Parquet files (written in parallel, any
number of files) followed by a small *arrival marker*: one JSON row naming
the table, the load date and the folder.  A Structured Streaming query reads
the markers, one per micro-batch, and ``foreachBatch`` reads the named folder
as an ordinary batch DataFrame and applies it as one history run.  Streaming
only the markers keeps a load whole however many files it has, while the
data itself is read in parallel.

Progress lives in two places that agree: the stream's checkpoint (markers
already taken) and the history store (runs already committed).  A batch
replayed after a failure finds its run committed and changes nothing, so
every load is applied exactly once, in order, whatever the stops and
restarts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import incremental, marts
from strata.sources.history_store import HistoryStore, run_ts_for
from strata.sources.tables import TableStore, literal_rows


#: Schema of an arrival marker.
MARKER_SCHEMA = "table string, load_date date, path string"


def arrivals(spark: SparkSession, markers: str) -> DataFrame:
    """A stream of arrival markers under ``markers``, one marker per micro-batch."""
    return (
        spark.readStream.schema(MARKER_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .json(markers)
    )


def arrived(batch: DataFrame) -> list:
    """The markers of one micro-batch in load order (one small row per arrival)."""
    return sorted(batch.collect(), key=lambda r: (r.load_date, r.table, r.path))


def run_stream(stream: DataFrame, handle, checkpoint: str, once: bool = True) -> None:
    """Drive ``stream`` through ``handle(batch, epoch)`` until no input is left."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_history(
    spark: SparkSession,
    markers: str,
    schema: str,
    store: HistoryStore,
    checkpoint: str,
    load_column: str = "LoadDate",
    on_run=None,
    allow_empty: bool = False,
) -> None:
    """Apply every arrived extract of the store's table, one history run per load date.

    Markers of other tables are passed over.  An empty extract stops the
    stream unless ``allow_empty``, as it would close every open version.

    The data folder of a marker is read with the declared ``schema``; rows of
    other load dates in it are ignored.  ``on_run(load_date)`` is called after
    each run, for work that follows the history (such as updating a mart).
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        for m in arrived(batch):
            if m.table != store.spec.name:
                continue
            rows = spark.read.schema(schema).parquet(m.path)
            extract = rows.where(F.col(load_column) == F.lit(m.load_date)).drop(load_column)
            store.apply(extract, run_ts_for(m.load_date), load_date=m.load_date, allow_empty=allow_empty)
            if on_run is not None:
                on_run(m.load_date)

    run_stream(arrivals(spark, markers), handle, checkpoint)


def stream_sales_performance(
    spark: SparkSession,
    markers: str,
    schema: str,
    store: HistoryStore,
    dims: dict[str, DataFrame],
    marts_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the sales performance mart current while sales extracts arrive.

    ``dims`` holds the current product, store and date versions.  After each
    sales run only the mart groups touched by the run are recomputed (see
    :mod:`strata.plans.incremental`); the mart stored after the last run is
    returned.
    """
    tables = TableStore(spark, marts_root)

    def name(d: date) -> str:
        return f"sales_performance_{d:%Y%m%d}"

    def on_run(d: date) -> None:
        if tables.location(name(d)) is not None:
            return
        runs = store.runs()
        ts = run_ts_for(d)
        earlier = [r for r in runs if r.run_ts < ts]
        previous = None
        if earlier and earlier[-1].load_date is not None:
            if tables.location(name(earlier[-1].load_date)) is not None:
                previous = tables.read(name(earlier[-1].load_date))
        after = store.current(upto=ts)
        if previous is None:
            mart = incremental.update_mart(None, after, dims, None)
        else:
            before = store.current(upto=earlier[-1].run_ts)
            changed = store.run_changes(ts).select("SalesKey").distinct()
            affected = incremental.affected_groups(before, after, dims, dims, changed, {})
            mart = incremental.update_mart(previous, after, dims, affected)
        tables.replace(mart, name(d))

    stream_history(spark, markers, schema, store, checkpoint, on_run=on_run)
    last = store.last_run()
    if last is None:
        empty = marts.sales_performance(store.current(), dims["product"], dims["store"], dims["date"])
        return literal_rows(spark, [], empty.schema)
    return tables.read(name(last.load_date))
