"""Streaming operators over the order change feed.

The tables kept from the feed do not rely on batch numbers: applying a batch a second time changes
nothing, because each step compares the batch with what the table already holds. A stream can thus be
stopped anywhere, replay its last batch, or start over with a new checkpoint on an existing table.
Each batch shuffles only its own rows and those of the orders in it; the rest of a table is passed
through by joins that can broadcast the batch's keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.config import SOURCE_SYSTEM
from lakeload.functions.text import sentence_case
from lakeload.functions.time import ts
from lakeload.operators.history import advance_many
from lakeload.operators.relational import latest_per_key, rows_with_keys, rows_without_keys
from lakeload.plans.bronze import SPECS
from lakeload.plans.silver import clean_orders, closed_table, open_table, read_history
from lakeload.schemas import ORDER_CHANGES_SCHEMA
from lakeload.sources.storage import Warehouse

STREAMS = "streams"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The change feed as a stream: parquet files arriving under ``path`` (a folder or a glob). A
    backlog is read in batches of at most ``max_files_per_trigger`` files."""
    reader = spark.readStream.schema(ORDER_CHANGES_SCHEMA)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now, wait for it to finish, and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def dedup_feed(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each distinct change row once: rows equal in ``order_id`` and ``captured_at`` are copies.

    Without ``horizon`` the seen keys stay in the state store for good, so a copy is dropped
    however late it is re-delivered (exact; state grows with the feed). With a horizon such as
    ``"7 days"`` a key is forgotten once the feed's capture times have moved that far past it, which
    bounds the state; a copy re-delivered later than that would pass again, and a row whose capture
    time is already that far behind the feed is treated as late by Spark and not passed on. Capture
    times are the extract runs' start times, so in a feed read in arrival order neither happens
    unless a delivery is held back longer than the horizon.
    """
    if horizon is None:
        return feed.dropDuplicates(["order_id", "captured_at"])
    # Watermarks need a zoned timestamp; the cast only serves the state's expiry.
    keyed = feed.withColumn("__captured", F.col("captured_at").cast("timestamp")).withWatermark("__captured", horizon)
    return keyed.dropDuplicatesWithinWatermark(["order_id", "captured_at"]).drop("__captured")


def stream_dedup(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, horizon: str | None = None) -> DataFrame:
    """Write each distinct change row once to the parquet table at ``out`` (the file sink's log
    makes output exactly-once across restarts) and return the table."""
    run_available(dedup_feed(feed, horizon).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(out)


def next_version(warehouse: Warehouse, *tables: str) -> int:
    """A version number above all that these tables hold."""
    newest = [warehouse.committed_stamp(STREAMS, table) for table in tables]
    return 1 + max((int(stamp) for stamp in newest if stamp is not None), default=-1)


def stream_current_state(warehouse: Warehouse, feed: DataFrame, initial: DataFrame, checkpoint: str, table: str = "orders_current") -> DataFrame:
    """Keep a current-state orders table from the feed: per order, the image with the latest
    ``captured_at`` wins (arrival order within or across batches does not matter), starting from
    ``initial`` (``captured_at`` NULL)."""
    if not warehouse.exists(STREAMS, table):
        start = initial.select(*ORDER_CHANGES_SCHEMA.fieldNames())
        warehouse.write(latest_per_key(start, "order_id", ["captured_at"]), STREAMS, table, 0)

    def apply(batch: DataFrame, _: int) -> None:
        version = next_version(warehouse, table)
        images = warehouse.stage(latest_per_key(batch, "order_id", ["captured_at"]), table, version)
        base = warehouse.read(STREAMS, table)
        touched = rows_with_keys(base, images, ["order_id"]).unionByName(images)
        merged = latest_per_key(touched, "order_id", ["captured_at"])
        warehouse.write(rows_without_keys(base, images, ["order_id"]).unionByName(merged), STREAMS, table, version)
        warehouse.unstage(table, version)
        warehouse.drop_superseded(STREAMS, table)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)
    return warehouse.read(STREAMS, table)


def hour_start(c: str) -> F.Column:
    """The start of the clock hour holding a zone-less timestamp (no time zone is involved)."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


LATENESS = _dt.timedelta(hours=24)
WINDOW = _dt.timedelta(hours=1)

COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def windowed_changes(changes: DataFrame) -> DataFrame:
    """Each distinct change row with the hour of its ``updated_at`` and its cleaned status. The hour
    is NULL for rows that do not count: without an update time, or captured more than 24 hours after
    their hour's end. Only a row's own times decide this, not the order in which rows arrive."""
    start = hour_start("updated_at")
    on_time = F.col("captured_at") <= start + F.lit(WINDOW + LATENESS)
    return changes.dropDuplicates(["order_id", "captured_at"]).select(
        "order_id", "captured_at", F.when(on_time, start).alias("window_start"), sentence_case("order_status").alias("order_status")
    )


def not_yet_written(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose order and capture time the append-only ``table`` does not hold. Only the
    part of the table within the rows' capture times is read, and it is not shuffled for them."""
    keys = ["order_id", "captured_at"]
    first, last = rows.agg(F.min("captured_at"), F.max("captured_at")).first()
    log = warehouse.read_parts(STREAMS, table, COUNTED_SCHEMA)
    if first is not None:
        log = log.where(F.col("captured_at").isNull() | F.col("captured_at").between(ts(first), ts(last)))
    return rows_without_keys(rows, rows_with_keys(log, rows, keys), keys)


def counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "order_status").agg(F.count(F.lit(1)).alias("changes"))


def pending_rows(warehouse: Warehouse, rows_table: str, counts_table: str) -> DataFrame:
    """Countable rows that no written count holds yet: those of windows that were open when counts
    were last written, and those that came later."""
    log = warehouse.read_parts(STREAMS, rows_table, COUNTED_SCHEMA)
    countable = log.where(F.col("window_start").isNotNull())
    stamp = warehouse.committed_stamp(STREAMS, counts_table)
    if stamp is None:
        return countable
    seen = log.where(F.col("version") <= int(stamp)).agg(F.max("captured_at")).first()[0]
    if seen is None:
        return countable
    was_open = F.col("window_start") >= ts(seen - LATENESS - WINDOW)
    return countable.where(was_open | (F.col("version") > int(stamp)))


def stream_status_counts(warehouse: Warehouse, feed: DataFrame, checkpoint: str, table: str = "status_counts") -> DataFrame:
    """Hourly counts of distinct change rows by cleaned status (see :func:`windowed_changes`).

    A window closes once a row captured more than 24 hours after its end has been read. Its counts
    are then appended to ``table`` once; a countable row that arrives even later is appended as a
    further count of the same window. Returns every window: the written counts added up, and those
    of the windows still open."""
    rows_table = f"{table}_rows"

    def apply(batch: DataFrame, _: int) -> None:
        version = next_version(warehouse, rows_table, table)
        rows = warehouse.stage(windowed_changes(batch), rows_table, version)
        fresh = not_yet_written(warehouse, rows_table, rows).withColumn("version", F.lit(version).cast("long"))
        warehouse.write(fresh, STREAMS, rows_table, version)
        newest = warehouse.read_parts(STREAMS, rows_table, COUNTED_SCHEMA).agg(F.max("captured_at")).first()[0]
        if newest is not None:
            closed = F.col("window_start") < ts(newest - LATENESS - WINDOW)
            due = pending_rows(warehouse, rows_table, table).where(closed)
            warehouse.write(counts(due), STREAMS, table, version)
        warehouse.unstage(rows_table, version)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)
    written = warehouse.read_parts(STREAMS, table, COUNTS_SCHEMA)
    every = written.unionByName(counts(pending_rows(warehouse, rows_table, table)))
    return every.groupBy("window_start", "order_status").agg(F.sum("changes").alias("changes")).select(
        "window_start", (F.col("window_start") + F.lit(WINDOW)).alias("window_end"), "order_status", "changes"
    )


VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


def quarantine_reason(rows: DataFrame, exported: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Add ``found``, the reason to hold each row back, to all known change rows of some orders.

    In turn: no update time; captured more than 48 hours after the update; an update time older than
    one that the order's exported row or a row captured earlier has (a tie is not older)."""
    known = exported.groupBy("order_id").agg(F.max("updated_at").alias("__exported"))
    earlier = Window.partitionBy("order_id").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    # Rows without an order id belong to no common order.
    prior = F.when(F.col("order_id").isNotNull(), F.greatest("__exported", F.max("updated_at").over(earlier)))
    found = (
        F.when(F.col("updated_at").isNull(), F.lit("null_updated_at"))
        .when(F.col("captured_at") > F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("updated_at")), F.lit("late"))
        .when(F.col("updated_at") < prior, F.lit("backwards"))
    )
    return rows.join(known, "order_id", "left").select(*rows.columns, found.alias("found"))


def stream_quarantine(
    warehouse: Warehouse, feed: DataFrame, exported_orders: DataFrame, checkpoint: str
) -> DataFrame:
    """Route change rows to the append-only tables ``accepted`` and ``quarantine`` (with a reason, see
    :func:`quarantine_reason`).

    A batch is judged together with all earlier rows of its orders, by capture time. When a row
    arrives late and changes the verdict on one already written, the new verdict is appended too, and
    the latest one counts. Returns each distinct row with its latest verdict."""
    tables = ("accepted", "quarantine")
    keys = ["order_id", "captured_at"]

    def verdicts() -> DataFrame:
        accepted, held = (warehouse.read_parts(STREAMS, table, VERDICT_SCHEMA) for table in tables)
        return accepted.unionByName(held)

    def apply(batch: DataFrame, _: int) -> None:
        version = next_version(warehouse, *tables)
        rows = warehouse.stage(batch.select("order_id", "captured_at", "updated_at").dropDuplicates(keys), "changes", version)
        earlier = rows_with_keys(verdicts(), rows, ["order_id"])
        every = latest_per_key(earlier.unionByName(rows, allowMissingColumns=True), keys, ["version"])
        judged = quarantine_reason(every, rows_with_keys(exported_orders, rows, ["order_id"]))
        news = judged.where(F.col("version").isNull() | ~F.col("found").eqNullSafe(F.col("reason"))).select(
            *keys, "updated_at", F.col("found").alias("reason"), F.lit(version).cast("long").alias("version")
        )
        news = warehouse.stage(news, "changes", version)
        warehouse.write(news.where(F.col("reason").isNull()), STREAMS, "accepted", version)
        warehouse.write(news.where(F.col("reason").isNotNull()), STREAMS, "quarantine", version)
        warehouse.unstage("changes", version)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)
    return latest_per_key(verdicts(), keys, ["version"]).drop("version")


def cleaned_images(changes: DataFrame) -> DataFrame:
    """Change rows as cleaned order versions, ingested at their capture time."""
    rows = SPECS["orders"].build({"orders": changes}, extra=["captured_at"]).withColumns(
        {"_ingested_at": F.col("captured_at"), "_source_system": F.lit(SOURCE_SYSTEM)}
    )
    return clean_orders(rows, extra=["captured_at"])


def stream_history(warehouse: Warehouse, feed: DataFrame, initial_history: DataFrame, checkpoint: str, table: str = "fact_orders") -> DataFrame:
    """Advance the orders history from the feed, distinct rows in capture order. Each batch appends
    the versions it closed and rewrites the open ones; only the batch's orders are compared."""
    opened, closed = open_table(table), closed_table(table)

    def commit(ended: DataFrame, current: DataFrame, version: int) -> None:
        # The open versions come last: readers ignore closed ones of a later version than theirs.
        warehouse.write(ended, STREAMS, closed, version)
        warehouse.write(current, STREAMS, opened, version)

    is_open = F.col("valid_to").isNull()
    if not warehouse.exists(STREAMS, opened):
        commit(initial_history.where(~is_open), initial_history.where(is_open), 0)

    def apply(batch: DataFrame, _: int) -> None:
        version = next_version(warehouse, opened)
        events = warehouse.stage(cleaned_images(batch.dropDuplicates(["order_id", "captured_at"])), table, version)
        base = warehouse.read(STREAMS, opened)
        touched = rows_with_keys(base, events, ["order_id"])
        advanced = warehouse.stage(advance_many(touched, events, "order_id", ["captured_at"]), table, version)
        untouched = rows_without_keys(base, events, ["order_id"])
        commit(advanced.where(~is_open), untouched.unionByName(advanced.where(is_open)), version)
        warehouse.unstage(table, version)
        warehouse.drop_superseded(STREAMS, opened)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)
    return read_history(warehouse, table, layer=STREAMS)
