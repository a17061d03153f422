"""Tables published batch by batch, and the head-office ledger that is kept in them."""

from pyspark.sql import functions as F

from chainops.operators import stock
from chainops.sources.tables import read_table
from chainops.streaming import versioned
from chainops.streaming.versioned import DDL, AppendLog, VersionedTable

ROWS = DDL("k BIGINT, v STRING")


def test_append_log_merges_its_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGED", 3)
    log = AppendLog(spark, str(tmp_path / "log"), ROWS)
    assert log.read().collect() == []
    for batch in range(14):
        if batch in (2, 8):  # a batch that is tried again, also after it was merged
            log.append(spark.createDataFrame([(-batch, "failed")], ROWS.struct()), batch)
        assert [tuple(r) for r in log.append(spark.createDataFrame([(batch, "x")], ROWS.struct()), batch).collect()] == [(batch, "x")]
    failed = {(-b, "failed", b) for b in (2, 8)}
    found = {tuple(r) for r in log.versions().collect()}
    assert {b for _, _, b in found} == set(range(14)) and len(found) == 14 and found - failed <= {(b, "x", b) for b in range(14)}
    assert {r.batch for r in log.versions(before=5).collect()} == set(range(5))
    assert [f.size for f in log.manifest.newest()[1]] == [2, 1, 0, 0]


def test_readers_open_few_folders_after_a_thousand_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendLog, "_write", lambda self, df, name: f"{self.root}/{name}")
    monkeypatch.setattr(AppendLog, "_open", lambda self, folders: rows)
    rows, log = spark.createDataFrame([], ROWS.struct()).withColumn("batch", F.lit(0)), AppendLog(spark, str(tmp_path / "log"), ROWS)
    lists = []
    monkeypatch.setattr(log.manifest, "newest", lambda before: (before - 1, lists[-1]) if lists else None)
    monkeypatch.setattr(log.manifest, "put", lambda batch, folders: lists.append(folders))
    for batch in range(1000):
        log.append(rows, batch)
    assert len(lists) == 1000 and max(map(len, lists)) <= 3 * (versioned.MERGED - 1)


def test_versions_are_read_as_of_a_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ROWS)
    assert table.read() is None
    for batch in (0, 1, 5000):
        table.publish(spark.createDataFrame([(batch, "x")], ROWS.struct()), batch, mark=batch * 2)
    assert [table.read(before).first().k for before in (None, 5000, 1)] == [5000, 1, 0]
    assert table.newest()[1].mark == 10_000 and table.read(before=0) is None


def test_drift_report_options(spark):
    mirror = spark.createDataFrame([("s", "ROLL-1", 5), ("s", "roll-2", 3), ("s", "BOWL", 9)], "store_id string, sku string, qty bigint")
    live = spark.createDataFrame([("s", "ROLL-1", 5), ("s", "Roll-3", 4), ("s", "r%l", 1)], mirror.schema)
    found = lambda **options: {r.sku: r.drift for r in stock.stock_drift(mirror, live, **options).collect()}
    assert found(contains=" roll ") == {"ROLL-1": 0, "roll-2": 3, "Roll-3": -4}
    assert found(contains="ROLL", hide_zero=True) == {"roll-2": 3, "Roll-3": -4}
    assert found(contains="%") == {"r%l": -1} and len(found(contains=" ")) == 5 and len(found(hide_zero=True)) == 4
