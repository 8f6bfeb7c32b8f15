"""The stored current-orders table: reading its log and its current files."""

import shutil

import pytest

from compare import data_dir
from forkline.operators.upsert import CurrentOrders
from forkline.plans import batch


def _orders(spark, *rows):
    frame = spark.createDataFrame(rows, "order_id string, order_date string, updated_at string, total double")
    return frame.selectExpr(
        "order_id", "cast(order_date as timestamp_ntz) order_date", "cast(updated_at as timestamp_ntz) updated_at", "total"
    )


def test_unreadable_log_is_not_an_empty_table(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path / "orders"))
    assert not table.exists()
    table.upsert(_orders(spark, ("a", "2023-03-01", "2023-03-01", 1.0)))
    broken = CurrentOrders(spark, "nosuchstore://host/orders")
    with pytest.raises(Exception):
        broken.upsert(_orders(spark, ("b", "2023-03-02", "2023-03-02", 2.0)))
    table.upsert(_orders(spark, ("b", "2023-03-02", "2023-03-02", 2.0)))
    assert {r.order_id for r in table.read().collect()} == {"a", "b"}


def test_reads_open_only_current_files(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path / "orders"))
    for day in range(1, 5):
        table.upsert(_orders(spark, ("a", "2023-03-01", f"2023-03-0{day}", float(day))))
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "version" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.total for r in table.read().collect()] == [4.0]


def test_curation_goes_on_after_a_damaged_table(spark, tmp_path):
    raw = tmp_path / "raw"
    shutil.copytree(data_dir("odd"), raw)
    damaged = raw / "drivers.parquet"
    damaged.chmod(0o644)
    data = bytearray(damaged.read_bytes())
    data[4 : len(data) // 2] = bytes(len(data) // 2 - 4)  # deliberately spoilt data pages; the footer stays
    damaged.write_bytes(data)
    counts = {r.table_name: r.row_count for r in batch.curate_delivery_tables(spark, str(raw), str(tmp_path / "out")).collect()}
    assert [name for name, n in counts.items() if n is None] == ["drivers"] and len(counts) == 7
