"""Orders and lines by month and bucket: same reports, less reading, no shuffle between them."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from chainops.operators.orders import paid_lines, sku_sales
from chainops.sources.facts import write_sales_facts
from chainops.sources.tables import read_table


@pytest.fixture
def facts(spark, sf_dir):
    name = f"facts_{uuid.uuid4().hex[:8]}"
    tables = [f"{name}_orders", f"{name}_lines"]
    write_sales_facts(read_table(spark, sf_dir, "shop_orders"), read_table(spark, sf_dir, "shop_order_lines"), *tables, buckets=4)
    yield [spark.table(t) for t in tables]
    for t in tables:
        spark.sql(f"DROP TABLE {t}")


def test_facts_hold_every_row(spark, sf_dir, facts):
    for stored, name in zip(facts, ("shop_orders", "shop_order_lines"), strict=True):
        source = read_table(spark, sf_dir, name)
        stored = stored.select(source.columns)
        assert stored.count() == source.count() and stored.exceptAll(source).isEmpty()


def test_one_month_reads_one_month_and_joins_in_place(spark, sf_dir, facts):
    may = F.col("month") == F.lit("2025-05-01").cast("date")
    orders, lines = (f.where(may) for f in facts)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables aren't broadcast
    try:
        plan = paid_lines(orders, lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(re.findall(r"PartitionFilters: \[[^\]]*month", plan)) == 2
    source = read_table(spark, sf_dir, "shop_orders").where("created_at >= '2025-05-01' and created_at < '2025-06-01'")
    want = sku_sales(source, read_table(spark, sf_dir, "shop_order_lines")).collect()
    assert sorted(sku_sales(orders, lines).collect()) == sorted(want)
