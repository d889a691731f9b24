"""Streams give the batch answer for any split into files, across a restart and a replay."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlens.operators.sales import current_lines
from orderlens.streaming import order_lines, reorder_alerts, territory_day
from tests.compare import duck, normalized


def _split(src: str, table: str, parts: int, seed: int) -> list:
    """The table's rows shuffled (so old versions may arrive after new ones), in ``parts`` chunks."""
    t = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(seed).permutation(t.num_rows)
    shuffled = t.take(order)
    size = -(-t.num_rows // parts)
    return [shuffled.slice(i * size, size) for i in range(parts)]


def _write(chunks, folder: str, table: str, start: int) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"{table}-{i:03d}.parquet"))


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _product_totals(lines):
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_qty").alias("total_quantity"),
        F.sum("line_total").alias("revenue"),
    )


@pytest.mark.parametrize("parts", [1, 5])
def test_line_upsert_and_product_totals_survive_restart(spark, data_root, workdir, parts):
    src = os.path.join(data_root, "odd", "sales_order_detail.parquet")
    chunks = _split(src, "sales_order_detail", parts, seed=parts)
    incoming, root, ckpt = (os.path.join(workdir, d) for d in ("in", "table", "ckpt"))
    os.makedirs(incoming)
    half = max(1, parts // 2)
    _write(chunks[:half], incoming, "sales_order_detail", 0)
    order_lines.start_line_upsert(spark, incoming, root, ckpt, max_files_per_trigger=1).awaitTermination()
    # Stop, more files land, restart from the same checkpoint.
    _write(chunks[half:], incoming, "sales_order_detail", half)
    order_lines.start_line_upsert(spark, incoming, root, ckpt, max_files_per_trigger=1).awaitTermination()

    want_lines = current_lines(spark.read.parquet(src))
    assert normalized(order_lines.current_line_table(spark, root).collect()) == normalized(want_lines.collect())
    totals = order_lines.product_quantities(spark, root).collect()
    assert normalized(totals) == normalized(_product_totals(want_lines).collect())


def test_batch_stopped_before_its_commit_is_done_again(spark, data_root, workdir, monkeypatch):
    """The stream dies after a batch has written its lines; the restart replays that batch."""
    src = os.path.join(data_root, "odd", "sales_order_detail.parquet")
    incoming, root, ckpt = (os.path.join(workdir, d) for d in ("in", "table", "ckpt"))
    os.makedirs(incoming)
    _write(_split(src, "sales_order_detail", 3, seed=7), incoming, "sales_order_detail", 0)
    write = order_lines.write_table

    def stopped(df, path, *args, **kwargs):
        write(df, path, *args, **kwargs)
        if path.endswith("batch_id=1"):
            raise InterruptedError("stopped")

    monkeypatch.setattr(order_lines, "write_table", stopped)
    with pytest.raises(StreamingQueryException):
        order_lines.start_line_upsert(spark, incoming, root, ckpt, max_files_per_trigger=1).awaitTermination()
    monkeypatch.undo()
    order_lines.start_line_upsert(spark, incoming, root, ckpt, max_files_per_trigger=1).awaitTermination()
    want = current_lines(spark.read.parquet(src))
    assert normalized(order_lines.current_line_table(spark, root).collect()) == normalized(want.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_reorder_alerts_are_corrected_by_late_lines(spark, data_root, workdir, seed):
    """Any order of arrival, with a restart half-way, ends in the alerts of the whole table."""
    folder = os.path.join(data_root, "odd")
    inventory = spark.read.parquet(f"{folder}/product_inventory.parquet")
    chunks = _split(f"{folder}/sales_order_detail.parquet", "sales_order_detail", 4, seed)
    incoming, root, ckpt = (os.path.join(workdir, d) for d in ("in", "table", "ckpt"))
    os.makedirs(incoming)
    seen = []
    for start in (0, 2):
        _write(chunks[start : start + 2], incoming, "sales_order_detail", start)
        reorder_alerts.start_reorder_alerts(
            spark, incoming, inventory, root, ckpt, max_files_per_trigger=1
        ).awaitTermination()
        got = normalized(reorder_alerts.current_alerts(spark, root).collect())
        con = duck(folder)
        con.execute(f"CREATE OR REPLACE VIEW sales_order_detail AS SELECT * FROM '{incoming}/*.parquet'")
        assert got == normalized(con.execute(reorder_alerts.STREAM_REORDER_ALERTS_SQL).fetchall())
        seen.append(got)
    assert seen[0] and seen[0] != seen[1]


def test_batch_merge_is_idempotent(spark, data_root, workdir):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "sales_order_detail.parquet"))
    root = os.path.join(workdir, "current")
    first = normalized(order_lines.merge_lines(spark, lines, root).collect())
    second = normalized(order_lines.merge_lines(spark, lines, root).collect())
    assert first == second == normalized(current_lines(lines).collect())


def test_territory_day_counts_late_rows_across_restart(spark, data_root, workdir):
    src = os.path.join(data_root, "odd", "sales_order_header.parquet")
    chunks = _split(src, "sales_order_header", 4, seed=3)
    incoming, out, ckpt = (os.path.join(workdir, d) for d in ("in", "out", "ckpt"))
    os.makedirs(incoming)
    _write(chunks[:2], incoming, "sales_order_header", 0)
    territory_day.start_revenue_by_territory_day(spark, incoming, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _write(chunks[2:], incoming, "sales_order_header", 2)
    territory_day.start_revenue_by_territory_day(spark, incoming, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = territory_day.revenue_by_territory_day(spark.read.parquet(src))
    assert normalized(spark.read.parquet(out).collect()) == normalized(want.collect())


def _orders(data_root: str):
    return pq.read_table(os.path.join(data_root, "odd", "sales_order_header.parquet"))


def _territory_days(spark, incoming: str, workdir: str):
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    territory_day.start_revenue_by_territory_day(spark, incoming, out, ckpt).awaitTermination()
    return normalized(spark.read.parquet(out).collect())


def test_old_files_and_folders_of_part_files_count(spark, data_root, workdir):
    """A file dated a month back arrives second, and a third part is a folder of part files."""
    orders, incoming = _orders(data_root), os.path.join(workdir, "in")
    third = orders.num_rows // 3
    os.makedirs(os.path.join(incoming, "sales_order_header-c.parquet"))
    pq.write_table(orders.slice(0, third), f"{incoming}/sales_order_header-a.parquet")
    _territory_days(spark, incoming, workdir)
    late = f"{incoming}/sales_order_header-b.parquet"
    pq.write_table(orders.slice(third, third), late)
    month_ago = os.path.getmtime(late) - 30 * 86_400
    os.utime(late, (month_ago, month_ago))
    pq.write_table(orders.slice(2 * third), f"{incoming}/sales_order_header-c.parquet/part-0.parquet")
    got = _territory_days(spark, incoming, workdir)
    src = spark.read.parquet(os.path.join(data_root, "odd", "sales_order_header.parquet"))
    assert got == normalized(territory_day.revenue_by_territory_day(src).collect())


def test_merge_that_stopped_is_done_again(spark, data_root, workdir, monkeypatch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "sales_order_detail.parquet"))

    def stopped(df, path, *args, **kwargs):
        os.makedirs(f"{path}/_temporary")
        raise InterruptedError("stopped")

    monkeypatch.setattr(order_lines, "write_table", stopped)
    with pytest.raises(InterruptedError):
        order_lines.merge_lines(spark, lines, workdir)
    monkeypatch.undo()
    current = order_lines.merge_lines(spark, lines, workdir)
    assert normalized(current.collect()) == normalized(current_lines(lines).collect())
    assert [n for n in os.listdir(workdir) if n.startswith("batch_id=")] == ["batch_id=0"]
