"""Streaming jobs: fed in several files, stopped and restarted, they end with the
same rows as the batch queries."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from brute_force import apply_changes
from oracle import rows
from shopfloor.operators import sales, sensors
from shopfloor.plans import streams
from shopfloor.sources.tables import read_table
from shopfloor.streaming import sales as sales_streams
from shopfloor.streaming import sensors as sensor_streams
from shopfloor.streaming import stock as stock_streams
from shopfloor.streaming.sinks import keyed_batch_writer, latest_rows, stream_table


def land(source: str, name: str, table, start: int, stop: int, parts: int) -> None:
    """Write rows [start, stop) of the Arrow ``table`` as ``parts`` new files of the streamed table."""
    folder = os.path.join(source, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    bounds = [start + (stop - start) * i // parts for i in range(parts + 1)]
    for a, b in zip(bounds, bounds[1:]):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"part-{a:09d}.parquet"))
        time.sleep(0.02)


def run_in_two_legs(spark, odd, scratch, name, start, order=None):
    """Land half the table in three files, run to completion, stop; land the rest, restart."""
    table = pq.read_table(f"{odd}/{name}.parquet")
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    land(f"{scratch}/src", name, table, 0, n // 2, 3)
    start(stream_table(spark, f"{scratch}/src", name, max_files_per_trigger=1)).awaitTermination()
    land(f"{scratch}/src", name, table, n // 2, n, 3)
    start(stream_table(spark, f"{scratch}/src", name, max_files_per_trigger=1)).awaitTermination()


def test_spend_stream_survives_restart(spark, odd, scratch):
    menu = read_table(spark, odd, "menu")
    run_in_two_legs(spark, odd, scratch, "purchases",
                    lambda s: sales_streams.start_spend_stream(s, menu, f"{scratch}/sink", f"{scratch}/ck"))
    got = latest_rows(spark, f"{scratch}/sink", streams.SPEND, ["customer_id"]).toPandas()
    want = sales.customer_spend(read_table(spark, odd, "purchases"), menu).toPandas()
    assert rows(got) == rows(want)


def test_half_written_attempts_are_not_read(spark, scratch):
    """A batch whose second attempt was cut short still gives the first one's rows."""
    whole = spark.createDataFrame([("A", 1), ("B", 2)], streams.SPEND)
    whole.write.parquet(f"{scratch}/sink/batch=0/attempt=0")
    whole.limit(1).write.parquet(f"{scratch}/sink/batch=0/attempt=1")
    os.remove(f"{scratch}/sink/batch=0/attempt=1/_SUCCESS")
    got = latest_rows(spark, f"{scratch}/sink", streams.SPEND, ["customer_id"])
    assert {tuple(r) for r in got.collect()} == {("A", 1), ("B", 2)}


def test_sensor_streams_survive_restart(spark, odd, scratch):
    def start_all(s):
        sensor_streams.start_quarantine(s, f"{scratch}/bad", f"{scratch}/ck_bad").awaitTermination()
        sensor_streams.start_hot_readings(s, f"{scratch}/hot", f"{scratch}/ck_hot").awaitTermination()
        return sensor_streams.start_sensor_max(s, f"{scratch}/max", f"{scratch}/ck_max")

    run_in_two_legs(spark, odd, scratch, "sensor_lines", start_all)
    lines = read_table(spark, odd, "sensor_lines")
    readings = sensors.read_sensor_log(lines)
    got = latest_rows(spark, f"{scratch}/max", streams.SENSOR_MAX, ["sensor_id"]).toPandas()
    assert rows(got) == rows(sensors.max_temperature_by_sensor(readings).toPandas())
    got = latest_rows(spark, f"{scratch}/hot", streams.HOT_COUNTS, ["sensor_id"]).toPandas()
    assert rows(got) == rows(sensors.hot_reading_counts(readings).toPandas())
    assert spark.read.parquet(f"{scratch}/bad").count() == sensors.bad_lines(lines).count()


@pytest.mark.parametrize("lateness", [None, "2000 days"])
def test_hot_spells_stream_survives_restart(spark, odd, scratch, lateness):
    run_in_two_legs(spark, odd, scratch, "sensor_lines",
                    lambda s: sensor_streams.start_hot_days(s, f"{scratch}/days", f"{scratch}/ck", lateness=lateness))
    got = sensor_streams.hot_spells_so_far(spark, f"{scratch}/days").toPandas()
    want = sensors.hot_spells(sensors.read_sensor_log(read_table(spark, odd, "sensor_lines"))).toPandas()
    assert rows(got) == rows(want) and len(got)


def test_merged_batches_are_not_read_again(spark, scratch):
    """After a merge only the snapshot and later batches count; a replay still sees what was before it."""
    write = keyed_batch_writer(f"{scratch}/sink", ["customer_id"], merge_every=3)
    for batch, values in enumerate([[("A", 1), ("B", 1)], [("A", 2)], [("C", 3), (None, 3)], [("B", 4)]]):
        write(spark.createDataFrame(values, streams.SPEND), batch)

    def totals(**limits):
        return {tuple(r) for r in latest_rows(spark, f"{scratch}/sink", streams.SPEND, ["customer_id"], **limits).collect()}

    assert totals() == {("A", 2), ("B", 4), ("C", 3), (None, 3)}
    assert totals(before=2) == {("A", 2), ("B", 1)}
    read = latest_rows(spark, f"{scratch}/sink", streams.SPEND, ["customer_id"]).inputFiles()
    assert all("snapshot=2" in f or "batch=3" in f for f in read)


def test_stock_changes_stream_equals_step_by_step(spark, odd, scratch):
    items = read_table(spark, odd, "stock_items")
    run_in_two_legs(spark, odd, scratch, "stock_changes",
                    lambda s: stock_streams.start_stock_changes_stream(s, items, f"{scratch}/state", f"{scratch}/ck"),
                    order="seq")
    got = stock_streams.current_stock(spark, f"{scratch}/state").toPandas()
    want = apply_changes(pd.read_parquet(f"{odd}/stock_items.parquet"), pd.read_parquet(f"{odd}/stock_changes.parquet"))
    assert rows(got) == rows(want)


@pytest.mark.parametrize("job", ["spend_stream", "sensor_max_stream", "hot_readings_stream", "checkout_stream"])
def test_stream_jobs_run_on_a_table_folder(spark, sf_small, job):
    assert getattr(streams, job)(spark, sf_small).count() > 0
