"""Streaming jobs: stock mirror and drift, store stock replay, order sync and a sales board.

Every job reads a table as a file stream with its declared schema,
checkpoints its progress under the shared work folder, and publishes its
result after each micro-batch.  Each job's final result does not depend on
how the input was split into micro-batches or on restarts: keyed state
lives in Spark's state store (restored from the checkpoint), and sinks are
versioned or append-only folders written idempotently per batch id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chainops.functions.time import utc_date
from chainops.operators import replay as replay_ops
from chainops.operators import stock as stock_ops
from chainops.operators import sync as sync_ops
from chainops.operators.workforce import authorize_commands
from chainops.session import ship_code
from chainops.streaming.versioned import DDL, AppendLog, VersionedTable, stage_batch

MIRROR_SCHEMA = DDL("store_id STRING, sku STRING, qty BIGINT, snapshot_ts TIMESTAMP")
DRIFT_SCHEMA = DDL("store_id STRING, sku STRING, mirror_qty BIGINT, store_qty BIGINT, drift BIGINT"
)
STOCK_STATE_SCHEMA = DDL("store_id STRING, sku STRING, qty BIGINT, accepted BIGINT, refused BIGINT, last_seq BIGINT"
)


def _run(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a stream, wait for it when it is a bounded catch-up run, and return the query."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ---------------------------------------------------------------- stock mirror and drift

def mirror_stream(
    snapshots: DataFrame,
    out_root: str,
    checkpoint: str,
    live: DataFrame | None = None,
    drift_root: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep the mirror (newest snapshot per store and sku) current from a snapshot stream.

    The per-key maximum of (snapshot_ts, qty) is a streaming aggregate in
    update mode: its state is one small row per key, kept by Spark's state
    store across batches and restarts, and late or repeated snapshots cannot
    lower it.  Each batch's updated keys are merged into the previous mirror
    version and published as a new version.  With ``live`` and
    ``drift_root``, the drift table against live stock is published too.
    """
    spark = snapshots.sparkSession
    mirror = VersionedTable(spark, out_root, MIRROR_SCHEMA)
    drift = VersionedTable(spark, drift_root, DRIFT_SCHEMA) if drift_root else None
    latest = snapshots.groupBy("store_id", "sku").agg(F.max(F.struct("snapshot_ts", "qty")).alias("m")).select(
        "store_id", "sku", F.col("m.qty").alias("qty"), F.col("m.snapshot_ts").alias("snapshot_ts")
    )

    def publish(updates: DataFrame, batch_id: int) -> None:
        updates = stage_batch(updates, f"{out_root}/_updates", batch_id, MIRROR_SCHEMA)
        prev = mirror.read_or_empty(before=batch_id)
        merged = prev.join(updates.select("store_id", "sku"), ["store_id", "sku"], "left_anti").unionByName(updates)
        path = mirror.publish(merged, batch_id)
        if drift is not None and live is not None:
            current = spark.read.schema(MIRROR_SCHEMA).parquet(path)
            drift.publish(stock_ops.stock_drift(current, live), batch_id)

    return _run(latest.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- store stock replay

STOCK_REQUEST_SCHEMA = DDL("seq BIGINT, store_id STRING, sku STRING, op STRING, value BIGINT, pre STRING")


def store_stock_stream(
    commands: DataFrame,
    live: DataFrame,
    users: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Apply store stock requests as they arrive, with the batch replay's rules.

    Requests are screened and validated with stream-static joins.  Per-key
    state (qty, request counts, last seq applied or refused) is a versioned
    table: each micro-batch folds its requests onto the previous version with
    the same segmented fold as the batch replay, so a hot item is spread over
    tasks, no Python call is made per key, and a replayed or late copy of a
    request (seq not above the key's last) is refused instead of applied
    twice.  The first batch starts from live stock.  The state table is
    bounded by stores × skus.
    """
    spark = commands.sparkSession
    table = VersionedTable(spark, out_root, STOCK_STATE_SCHEMA)
    screened = authorize_commands(commands.where(F.col("op").isin(*replay_ops.STORE_STOCK_OPS)), users)
    req = replay_ops.store_stock_requests(screened).where(F.col("store_id").isNotNull() & F.col("sku").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_batch(batch, f"{out_root}/_requests", batch_id, STOCK_REQUEST_SCHEMA)
        prior = table.read(before=batch_id)
        if prior is None:
            prior = replay_ops.store_stock_opening(live)
        folded = replay_ops.replay_store_stock(live, staged, prior=prior)
        table.publish(replay_ops.store_stock_state(folded), batch_id)

    return _run(req.writeStream.foreachBatch(handle), checkpoint, available_now, processing_time)


def store_stock_view(spark: SparkSession, out_root: str, live: DataFrame) -> DataFrame:
    """Closing store stock with request counts from the newest state version (live stock if none yet)."""
    state = VersionedTable(spark, out_root, STOCK_STATE_SCHEMA).read()
    if state is None:
        state = replay_ops.store_stock_opening(live)
    return state.where(F.col("qty").isNotNull()).select("store_id", "sku", "qty", "accepted", "refused")


# ---------------------------------------------------------------- order sync

STATUS_SCHEMA = DDL("store_id STRING, id BIGINT, topic STRING, delivered BOOLEAN, last_error STRING, payload STRING")
ORDER_STATE_SCHEMA = DDL("store_id STRING, store_order_id STRING, event_store_id STRING, event_id BIGINT, total_cents BIGINT, "
    "status STRING, items ARRAY<STRUCT<sku: STRING, qty: BIGINT, price_cents: BIGINT>>, created_at TIMESTAMP, cancel_id BIGINT"
)
IMPORTED_SCHEMA = DDL("id STRING, event_store_id STRING, source_event_id BIGINT, store_id STRING, store_order_id STRING, "
    "total_cents BIGINT, status STRING, line_count INT, created_at TIMESTAMP"
)
LINES_SCHEMA = DDL("order_id STRING, line_no INT, sku STRING, qty BIGINT, price_cents BIGINT")


class OrderSync:
    """Folders of one order-sync deployment under ``root``.

    ``imported`` and ``lines`` hold a version of an order for each batch that changed
    it; :meth:`orders` and :meth:`order_lines` give the newest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.status = AppendLog(spark, f"{self.root}/delivery", STATUS_SCHEMA)
        self.states = AppendLog(spark, f"{self.root}/order_states", ORDER_STATE_SCHEMA)
        self.imported = AppendLog(spark, f"{self.root}/imported_orders", IMPORTED_SCHEMA)
        self.lines = AppendLog(spark, f"{self.root}/imported_lines", LINES_SCHEMA)
        self.checkpoint = f"{self.root}/_checkpoint"

    def _newest(self) -> DataFrame:
        return self.imported.versions().groupBy("id").agg(F.max("batch").alias("batch"))

    def orders(self) -> DataFrame:
        return self.imported.versions().join(self._newest(), ["id", "batch"]).select(*self.imported.schema.names)

    def order_lines(self) -> DataFrame:
        return self.lines.versions().join(self._newest().withColumnRenamed("id", "order_id"), ["order_id", "batch"]).select(*self.lines.schema.names)


def order_sync_stream(outbox: DataFrame, central: DataFrame, root: str, available_now: bool = True, processing_time: str | None = None):
    """Pull store outbox events into head-office orders continuously.

    One stream records each event once in a replayable error table: delivered or not,
    the last error, and the payload of what failed.  The other keeps each order's
    winning create and newest cancel in Spark's state store and publishes the orders
    that a batch changed, with their lines, unless head office held them before.  So an
    earlier create or a cancel counts whenever it arrives, and a batch reads none of
    the earlier events or imports.  Returns both streaming queries.
    """
    sync = OrderSync(outbox.sparkSession, root)
    # Parsing is the costly part, and a batch may be a single large file: spread its events first.
    parsed = sync_ops.parse_events(outbox.repartition("store_id", "id"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        sync.status.append(batch, batch_id)

    def publish(changed: DataFrame, batch_id: int) -> None:
        states = sync.states.append(changed, batch_id)
        fresh = sync_ops.new_orders(states.where(F.col("event_id").isNotNull()), central)
        oid = sync_ops.order_id_for(F.col("store_id"), F.col("store_order_id"), F.col("event_store_id"), F.col("event_id"))
        rows = fresh.select(
            oid.alias("id"), "event_store_id", F.col("event_id").alias("source_event_id"), "store_id", "store_order_id", "total_cents",
            F.when(F.col("cancel_id") > F.col("event_id"), "CANCELLED").otherwise(F.col("status")).alias("status"),
            F.size("items").cast("int").alias("line_count"), "created_at", "items").persist()
        try:
            sync.imported.append(rows, batch_id)
            sync.lines.append(rows.select(F.col("id").alias("order_id"), F.posexplode("items").alias("pos", "it")).select(
                "order_id", (F.col("pos") + 1).cast("int").alias("line_no"), "it.sku", "it.qty", "it.price_cents"), batch_id)
        finally:
            rows.unpersist()

    events = sync_ops.parse_events(outbox.dropDuplicates(["store_id", "id"]))
    status = sync_ops.delivery_status(events, F.when(F.col("error").isNotNull(), F.col("payload")).alias("payload"))
    return (_run(status.writeStream.foreachBatch(deliver), f"{sync.checkpoint}/delivery", available_now, processing_time),
            _run(sync_ops.order_states(parsed).writeStream.outputMode("update").foreachBatch(publish), f"{sync.checkpoint}/orders",
                 available_now, processing_time))


def central_orders_view(spark: SparkSession, root: str, central: DataFrame) -> DataFrame:
    """Head-office orders after sync: those held before, with cancellations applied, and the imported ones."""
    sync = OrderSync(spark, root)
    cancels = sync.states.read().groupBy("store_id", "store_order_id").agg(F.max("cancel_id").alias("cancel_id")).where("cancel_id is not null")
    return sync_ops.apply_cancels(central.select(*sync_ops.ORDER_COLUMNS), cancels).unionByName(
        sync.orders().select(*sync_ops.ORDER_COLUMNS))


# ---------------------------------------------------------------- live sales board

BOARD_SCHEMA = DDL("store_id STRING, day DATE, orders BIGINT, revenue_cents BIGINT")


def sales_board(events: DataFrame) -> DataFrame:
    """Per store and UTC day of sale: orders and revenue net of cancellations.

    Orders are the first valid create per store order (each keyless create
    is its own order); an order is dropped when a valid cancel with a higher
    event id exists for it, whenever that cancel arrived.
    """
    winners = sync_ops.winning_creates(events).where(F.col("created_at").isNotNull())
    newest_cancel = sync_ops.newest_cancels(events).withColumnRenamed("cancel_id", "_c")
    live = winners.join(newest_cancel, ["store_id", "store_order_id"], "left").where(
        F.col("_c").isNull() | (F.col("_c") <= F.col("event_id"))
    )
    return live.groupBy("store_id", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_cents").cast("bigint").alias("revenue_cents")
    )


def _add_to_board(board: VersionedTable, changes: DataFrame, batch_id: int) -> None:
    """Publish the board with what ``changes`` (``store_id, day, orders, revenue_cents``) add to it or take off."""
    # Both sides are bounded by stores × days, and changes are summed up in each task first.
    everything = board.read_or_empty(before=batch_id).unionByName(changes.select(*board.schema.names))
    board.publish(everything.groupBy("store_id", "day").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")).where("orders <> 0"), batch_id)


BOARD_DELTA_SCHEMA = DDL("store_id STRING, day INT, orders BIGINT, revenue_cents BIGINT")
_BOARD_STATE = (
    "w_store string, w_id long, w_total long, w_day int, has_w boolean, c_id long, has_c boolean, "
    "live boolean, l_day int, l_total long"
)


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _board_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one order's events of this micro-batch into its state and emit board deltas.

    State: the winning create so far (smallest (emitting store, event id)),
    the newest cancel id, and the contribution last put on the board.  The
    output is at most two rows: the old contribution taken off and the new
    one put on, so each batch touches only the orders it carries.
    """
    parts = list(batches)
    frame = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    if state.exists:
        w_store, w_id, w_total, w_day, has_w, c_id, has_c, live, l_day, l_total = state.get
    else:
        w_store = w_id = w_total = w_day = c_id = l_day = l_total = None
        has_w = has_c = live = False
    for topic, error, es, eid, total, day in zip(
        frame["topic"].values, frame["error"].values, frame["event_store_id"].values, frame["event_id"].values,
        frame["total_cents"].values, frame["day"].values,
    ):
        if _none(error) is not None:
            continue
        if topic == sync_ops.CREATED:
            cand = (es, int(eid))
            if not has_w or cand < (w_store, w_id):
                w_store, w_id, w_total, w_day, has_w = cand[0], cand[1], int(total), _none(day), True
        elif not has_c or int(eid) > c_id:
            c_id, has_c = int(eid), True
    now_live = has_w and w_day is not None and (not has_c or c_id <= w_id)
    out = []
    if live and not (now_live and l_day == w_day and l_total == w_total):
        out.append({"store_id": key[0], "day": int(l_day), "orders": -1, "revenue_cents": -int(l_total)})
    if now_live and not (live and l_day == w_day and l_total == w_total):
        out.append({"store_id": key[0], "day": int(w_day), "orders": 1, "revenue_cents": int(w_total)})
    if now_live:
        live, l_day, l_total = True, int(w_day), int(w_total)
    else:
        live, l_day, l_total = False, None, None
    state.update((w_store, w_id, w_total, None if w_day is None else int(w_day), has_w, c_id, has_c, live, l_day,
                  l_total))
    if out:
        yield pd.DataFrame(out, columns=["store_id", "day", "orders", "revenue_cents"])


def _board_by_state(outbox: DataFrame, root: str, available_now: bool, processing_time: str | None):
    """Board from per-order keyed state (see :func:`sales_board_stream`).

    Events are parsed and grouped by order (store, store_order_id; a keyless
    create is its own order).  ``applyInPandasWithState`` keeps each order's
    winning create, newest cancel and current board contribution in Spark's
    state store, so a late earlier create, a repeated event or a cancel that
    arrives before its create is applied whenever it comes, and each batch
    emits only +/- deltas for the orders it carries.  The deltas are summed
    per (store, day) and merged into the previous board version, which is
    bounded by stores × days.  State grows with the number of orders; give
    large deployments the RocksDB state store provider.
    """
    spark = outbox.sparkSession
    ship_code(spark)
    board = VersionedTable(spark, f"{root.rstrip('/')}/board", BOARD_SCHEMA)
    parsed = sync_ops.parse_events(outbox.where(F.col("topic").isin(sync_ops.CREATED, sync_ops.CANCELLED_TOPIC)))
    events = parsed.select(
        "store_id", sync_ops.order_group().alias("order_key"), "topic", "error", "event_store_id", "event_id", "total_cents",
        F.unix_date(utc_date("created_at")).alias("day"),
    )
    deltas = events.groupBy("store_id", "order_key").applyInPandasWithState(
        _board_step, str(BOARD_DELTA_SCHEMA), _BOARD_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def publish(updates: DataFrame, batch_id: int) -> None:
        staged = stage_batch(updates, f"{root.rstrip('/')}/_deltas", batch_id, BOARD_DELTA_SCHEMA)
        _add_to_board(board, staged.withColumn("day", F.date_from_unix_date("day")), batch_id)

    return _run(deltas.writeStream.outputMode("update").foreachBatch(publish), f"{root.rstrip('/')}/_checkpoint",
                available_now, processing_time)


COUNTED_SCHEMA = DDL("store_id STRING, order_key STRING, day DATE, total_cents BIGINT")


def _board_by_retraction(outbox: DataFrame, root: str, available_now: bool, processing_time: str | None):
    """Board from what each order counted for before and counts for now (see :func:`sales_board_stream`)."""
    counted = AppendLog(outbox.sparkSession, f"{root.rstrip('/')}/counted", COUNTED_SCHEMA)
    board = VersionedTable(outbox.sparkSession, f"{root.rstrip('/')}/board", BOARD_SCHEMA)
    order, worth = ["store_id", "order_key"], F.struct("day", "total_cents")
    sells = F.col("event_id").isNotNull() & (F.col("cancel_id").isNull() | (F.col("cancel_id") <= F.col("event_id")))
    states = sync_ops.order_states(sync_ops.parse_events(outbox.repartition("store_id", "id"))).select(
        "store_id", sync_ops.order_group().alias("order_key"), F.when(sells, utc_date("created_at")).alias("day"), "total_cents")

    def publish(changed: DataFrame, batch_id: int) -> None:
        now = counted.append(changed, batch_id)
        before = counted.versions(before=batch_id).join(now.select(*order), order, "left_semi").groupBy(*order).agg(F.max_by(worth, "batch").alias("was")).select(*order, "was.*")
        signed = now.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1))).where("day is not null")
        _add_to_board(board, signed.select("store_id", "day", F.col("sign").cast("bigint").alias("orders"), (F.col("sign") * F.col("total_cents")).alias("revenue_cents")), batch_id)

    return _run(states.writeStream.outputMode("update").foreachBatch(publish), f"{root.rstrip('/')}/_checkpoint", available_now, processing_time)


def sales_board_stream(outbox: DataFrame, root: str, available_now: bool = True, keyed_state: bool = False,
                       processing_time: str | None = None):
    """Keep the live sales board current from the outbox stream.

    Each order's winning create and newest cancel live in Spark's state store, and an
    order that a batch touches is taken off the board as it last counted and put on it
    as it counts now.  Earlier events are never read again.  How an order last counted
    is looked up in a log with one short row for each change of an order; with
    ``keyed_state=True`` it is kept in the state store too, at the price of a Python
    call per order.
    """
    if keyed_state:
        return _board_by_state(outbox, root, available_now, processing_time)
    return _board_by_retraction(outbox, root, available_now, processing_time)
