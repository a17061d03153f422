"""Declared schemas of the operational tables and the readers that use them.

Every read declares its schema, so nothing is inferred, a column that drifts
in type fails loudly, and column pruning and filter pushdown reach the
Parquet scan.  Times are UTC instants (``TimestampType``); money is integer
cents and quantities are whole units (``LongType``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainops.session import new_work_dir

SCHEMA_DDL: dict[str, str] = {
        # Store catalog: one row per (store_id, sku); price is today's price.
        "catalog_items": "store_id STRING, sku STRING, name STRING, price_cents BIGINT, "
        "is_active BOOLEAN, updated_at TIMESTAMP",
        # Live on-hand stock of each store.
        "live_stock": "store_id STRING, sku STRING, qty BIGINT, updated_at TIMESTAMP",
        # Head-office stock, one row per sku.
        "hq_stock": "sku STRING, qty BIGINT, is_active BOOLEAN, updated_at TIMESTAMP",
        # Store orders and their lines (price frozen at order time).
        "shop_orders": "store_id STRING, id STRING, customer_id STRING, is_guest BOOLEAN, "
        "total_cents BIGINT, status STRING, created_at TIMESTAMP",
        "shop_order_lines": "store_id STRING, order_id STRING, line_no INT, sku STRING, "
        "qty BIGINT, price_cents BIGINT",
        # Events emitted by the stores for head office, JSON payload.
        "outbox_events": "store_id STRING, id BIGINT, topic STRING, payload STRING, "
        "created_at TIMESTAMP, ingested_at TIMESTAMP",
        # Head-office orders imported from events.
        "central_orders": "id STRING, store_id STRING, store_order_id STRING, customer_id STRING, "
        "total_cents BIGINT, status STRING, created_at TIMESTAMP, source_event_id BIGINT",
        # Requests in arrival order, JSON body.
        "command_log": "seq BIGINT, ts TIMESTAMP, store_id STRING, actor_id STRING, op STRING, "
        "target STRING, body STRING",
        # Periodic copies of store stock rows.
        "stock_snapshots": "store_id STRING, sku STRING, qty BIGINT, snapshot_ts TIMESTAMP",
        "staff_users": "id STRING, email STRING, role STRING, created_at TIMESTAMP",
        "shifts": "id STRING, store_id STRING, date DATE, start_sec INT, end_sec INT, "
        "role_required STRING, note STRING, created_at TIMESTAMP",
        "shift_assignments": "id STRING, shift_id STRING, user_id STRING, created_at TIMESTAMP",
        # Corrected payloads for order events, written by support staff.
        "payload_fixes": "fix_id BIGINT, store_id STRING, event_id BIGINT, payload STRING, fixed_at TIMESTAMP",
        # Managers' requests on accounts and rosters; a null field was not supplied.
        "admin_requests": "seq BIGINT, ts TIMESTAMP, op STRING, user_id STRING, shift_id STRING, email STRING, "
        "role STRING, store_id STRING, date DATE, start_sec INT, end_sec INT, note STRING",
        # Head-office stock as stored a month after hq_stock.
        "hq_stock_closing": "sku STRING, qty BIGINT, is_active BOOLEAN, updated_at TIMESTAMP",
        # The single stock table and the head-office menu used before stores had their own.
        "legacy_items": "id STRING, source STRING, sku STRING, qty BIGINT, location STRING, name STRING, "
        "price_cents BIGINT, is_active BOOLEAN",
}


def schema_of(name: str) -> StructType:
    """Declared schema of table ``name`` (parsed on the driver)."""
    return StructType.fromDDL(SCHEMA_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch-read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The path is given as a one-name glob (``x.parque[t]``) so the same call
    works whether the table is a single Parquet file or a folder that new
    files are dropped into.
    """
    path = table_path(base_dir, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def read_store_exports(spark: SparkSession, exports: dict[str, str], name: str) -> DataFrame:
    """One table read from several stores' own exports and unioned, tagged with ``store_id``.

    ``exports`` maps a store id to the folder holding that store's export.
    A store database knows only itself, so its rows may lack ``store_id`` or
    carry a stale one; the tag from the mapping wins.  Each export is read
    with the declared schema, so pruning and pushdown apply per store.
    """
    schema = schema_of(name)
    parts = []
    for store_id, base_dir in sorted(exports.items()):
        df = spark.read.schema(schema).parquet(table_path(base_dir, name))
        if "store_id" in schema.names:
            df = df.withColumn("store_id", F.lit(store_id))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    store_id: str | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read an operational table straight from a store's database over JDBC.

    With ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` range queries that run in parallel.  Columns are cast
    to the declared schema of ``name`` and the rows tagged with ``store_id``
    when given.  The driver jar for the database must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.load()
    schema = schema_of(name)
    cols = []
    for field in schema.fields:
        if field.name == "store_id" and store_id is not None:
            cols.append(F.lit(store_id).alias("store_id"))
        elif field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def publish(spark: SparkSession, purpose: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables to a new folder under the shared work root and return them as written.

    Each table is computed once, whatever reads it afterwards, and outlives the
    executors that made it.
    """
    folder, written = new_work_dir(spark, purpose), {}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    return written
