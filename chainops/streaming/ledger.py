"""Head-office stock and its issue movements, stored and brought up to date request by request.

A replay of the whole request log gives the same result, but reads all requests ever
made.  Here each run starts from the stock that the run before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.operators import replay
from chainops.session import new_work_dir
from chainops.streaming.versioned import DDL, AppendLog, VersionedTable

STOCK_SCHEMA = DDL("sku STRING, qty BIGINT, is_active BOOLEAN")
MOVEMENTS_SCHEMA = DDL("seq BIGINT, sku STRING, qty BIGINT, movement_type STRING, source_location STRING, dest_location STRING, "
    "store_id STRING, note STRING, created_at TIMESTAMP")


class StockLedger:
    """The ledger stored under ``root``, which must be on shared storage and have one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._stock = VersionedTable(spark, f"{root.rstrip('/')}/stock", STOCK_SCHEMA)
        self._movements = AppendLog(spark, f"{root.rstrip('/')}/movements", MOVEMENTS_SCHEMA)

    def apply(self, opening: DataFrame, commands: DataFrame) -> None:
        """Decide the requests of ``commands`` that came after the last one applied, in order of ``seq``.

        The first run starts from the stock ``opening``, later ones from the stored
        stock, and read only newer requests.  A run that fails changes nothing that
        readers see; the next one decides its requests again.
        """
        spark, last = opening.sparkSession, self._stock.newest()
        run = 0 if last is None else last[0] + 1
        if last is not None:
            opening = self._stock.read()
            if last[1].mark is not None:
                commands = commands.where(F.col("seq") > last[1].mark)
        folder = new_work_dir(spark, "ledger")
        replay.hq_requests(commands).write.parquet(f"{folder}/requests")
        requests = spark.read.parquet(f"{folder}/requests")
        newest = requests.agg(F.max("seq")).first()[0]
        if newest is None and last is not None:
            return
        replay.replay_hq_stock(opening, requests).write.parquet(f"{folder}/fold")
        folded = spark.read.parquet(f"{folder}/fold")
        self._movements.append(replay.issue_ledger(requests, folded), run)
        self._stock.publish(replay.hq_stock_result(folded), run, mark=newest)

    def stock(self) -> DataFrame:
        """``sku, qty, is_active`` after the last run."""
        return self._stock.read_or_empty()

    def movements(self) -> DataFrame:
        """All issue movements up to the last run."""
        last = self._stock.newest()
        return self._movements.read(before=0 if last is None else last[0] + 1)
