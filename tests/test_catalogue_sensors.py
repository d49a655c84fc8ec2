"""Catalogue and sensor queries: worked examples, odd tables and reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from shopfloor import schemas
from shopfloor.operators import catalogue, catalogue_sql, sensors, sensors_sql
from shopfloor.plans import catalogue as catalogue_jobs
from shopfloor.plans import sensors as sensor_jobs

# Made-up catalogue rows reaching each edge: missing or extra pieces, edges of the buckets, nulls.
PRODUCTS = [
    ("S1_P1", "2019 Desk", "office", 999, 10),
    ("S1_P2", "Lamp 2020", "office", 2000, 500),
    ("S2_P3_X", "20215 Rack", "office", 3000, 501),
    ("P4", "2018 Mat", "floor", 10001, 5),
    ("S3_P5", "2018 Rug", "floor", 10001, 5),
    ("S3_P6", "Pad", "floor", -1, 5),
    ("S4_P7", "2022 Bin", "garden", 1000, 5),
    ("S4_P8", None, "garden", None, 5),
    ("S5__P9", " 2017 Tub", None, 40, -3),
]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)


def test_outliers_keep_all_columns(products):
    got = sorted(r.product_number for r in catalogue.dimension_outliers(products).collect())
    assert got == ["P4", "S2_P3_X", "S3_P5", "S3_P6", "S5__P9"]


def test_cleaning_derives_columns(products):
    got = {r.product_number: (r.storeid, r.productid, r.year, r.product_size)
           for r in catalogue.clean_catalogue(products).collect()}
    assert got["S1_P1"] == ("S1", "P1", "2019", "Small")
    assert got["S1_P2"] == ("S1", "P2", "", "Medium")
    assert got["S2_P3_X"] == ("S2", "P3", "2021", "Large")
    assert got["P4"] == ("P4", None, "2018", "Extra Large")
    assert got["S3_P6"] == ("S3", "P6", "", "Small")
    assert got["S4_P7"] == ("S4", "P7", "2022", "Medium")
    assert got["S4_P8"] == ("S4", "P8", None, "Extra Large")
    assert got["S5__P9"] == ("S5", "", "", "Small")


def test_size_pivot_has_every_label_and_null_cells(products):
    pivot = catalogue.size_pivot(catalogue.size_buckets(products))
    assert pivot.columns == ["product_category", "Small", "Medium", "Large", "Extra Large"]
    got = {r.product_category: tuple(r)[1:] for r in pivot.collect()}
    assert got["office"] == (1, 1, 1, None)
    assert got["floor"] == (1, None, None, 2)
    assert got["garden"] == (None, 1, None, 1)


def test_second_longest_skips_tied_longest(products):
    got = sorted((r.product_number, r.rank) for r in catalogue.nth_longest(products).collect())
    assert got == [("S1_P2", 2), ("S4_P8", 2)]


def test_tie_at_rank_two_returns_all(spark):
    rows = [("a", "x", "c", 30, 1), ("b", "x", "c", 20, 1), ("c", "x", "c", 20, 1), ("d", "x", "c", 10, 1)]
    got = sorted(r.product_number for r in catalogue.nth_longest(spark.createDataFrame(rows, schemas.PRODUCTS)).collect())
    assert got == ["b", "c"]


# A made-up log file with deliberately broken lines (missing field, n/a, blank, repeated header, overflow).
LOG = ["# Sensor export", "SensorId,Date,Temp", "s1,2016-01-01,20.5", "s2,2016-01-01,30.1",
       "s1,2016-01-02,60.2", "s2,2016-01-02,20.4", "s1,2016-01-03,55.5", "s2,2016-01-03,52.5",
       "s3,2016-01-03,50.0", "s4,2016-01-03,n/a", "", "SensorId,Date,Temp", "s5,2016-01-04",
       "s5,2016-01-04, 7.5 ,extra", "s6,2016-01-04,1e999"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("log-a.csv", i + 1, text) for i, text in enumerate(LOG)]
    rows += [("log-b.csv", 1, "s9,2016-01-01,99.0"), ("log-b.csv", 2, "header"), ("log-b.csv", 3, "s9,x,1")]
    return spark.createDataFrame(rows, schemas.SENSOR_LINES)


def test_parse_skips_preamble_per_file_and_quarantines(lines):
    good = sensors.read_sensor_log(lines)
    assert good.count() == 9
    bad = sorted((r.source_file, r.line_no) for r in sensors.bad_lines(lines).collect())
    assert bad == [("log-a.csv", 10), ("log-a.csv", 11), ("log-a.csv", 12), ("log-a.csv", 13),
                   ("log-a.csv", 15)]
    assert {r.sensor_id: r.temp for r in good.where("sensor_id = 's5'").collect()} == {"s5": 7.5}


def test_summaries(lines):
    readings = sensors.read_sensor_log(lines)
    assert sensors.max_temperature(readings).first().max_temp == 60.2
    maxima = {r.sensor_id: r.max_temp for r in sensors.max_temperature_by_sensor(readings).collect()}
    assert maxima == {"s1": 60.2, "s2": 52.5, "s3": 50.0, "s5": 7.5, "s9": 1.0}
    hot = {r.sensor_id: r.reading_count for r in sensors.hot_reading_counts(readings).collect()}
    assert hot == {"s1": 2, "s2": 1}
    report = {r.sensor_id: (r.max_temp, r.hot_readings) for r in sensors.sensor_report(readings).collect()}
    assert report["s3"] == (50.0, 0)


def test_max_of_nothing_is_one_null_row(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    assert [tuple(r) for r in sensors.max_temperature(empty).collect()] == [(None,)]


CASES = {
    "dimension_outliers": (catalogue_jobs.dimension_outliers, catalogue_sql.DIMENSION_OUTLIERS_SQL),
    "split_product_number": (catalogue_jobs.split_product_number, catalogue_sql.SPLIT_PRODUCT_NUMBER_SQL),
    "extract_year": (catalogue_jobs.extract_year, catalogue_sql.EXTRACT_YEAR_SQL),
    "size_buckets": (catalogue_jobs.size_buckets, catalogue_sql.SIZE_BUCKETS_SQL),
    "nth_longest": (catalogue_jobs.nth_longest, catalogue_sql.NTH_LONGEST_SQL),
    "read_sensor_log": (sensor_jobs.read_sensor_log, sensors_sql.READ_SENSOR_LOG_SQL),
    "max_temperature": (sensor_jobs.max_temperature, sensors_sql.MAX_TEMPERATURE_SQL),
    "max_temperature_by_sensor": (sensor_jobs.max_temperature_by_sensor,
                                  sensors_sql.MAX_TEMPERATURE_BY_SENSOR_SQL),
    "hot_reading_counts": (sensor_jobs.hot_reading_counts, sensors_sql.HOT_READING_COUNTS_SQL),
    "sensor_log_report": (sensor_jobs.sensor_log_report, sensors_sql.SENSOR_LOG_REPORT_SQL),
    "hot_spells": (sensor_jobs.hot_spells, sensors_sql.HOT_SPELLS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    import numpy as np

    readings = sensors.read_sensor_log(spark.read.parquet(f"{sf_mid}/sensor_lines.parquet"))
    exact = readings.groupBy("sensor_id").agg(
        __import__("pyspark.sql.functions", fromlist=["collect_list"]).collect_list("temp").alias("t")).collect()
    est = {r.sensor_id: (r.p50, r.p95) for r in sensors.approx_sensor_quantiles(readings).collect()}
    assert set(est) == {r.sensor_id for r in exact}
    for r in exact:
        temps = np.sort(np.array(r.t))
        n = len(temps)
        for q, value in zip((0.5, 0.95), est[r.sensor_id]):
            lo = np.searchsorted(temps, value, "left")
            hi = np.searchsorted(temps, value, "right")
            assert value in temps
            assert hi >= q * n - 0.01 * n - 1 and lo <= q * n + 0.01 * n + 1


def test_log_files_are_numbered_per_file(spark, scratch):
    from shopfloor.plans.sensors import sensor_files_report
    from shopfloor.sources.text_logs import read_log_lines

    for name, body in {"a.csv": LOG, "b.csv": ["# t", "h", "s9,2016-01-01,99.0", "s9,2016-01-02,1.5"]}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    lines = read_log_lines(spark, scratch)
    got = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    assert got[("a.csv", 1)] == "# Sensor export" and got[("a.csv", 15)] == "s6,2016-01-04,1e999"
    assert got[("b.csv", 3)] == "s9,2016-01-01,99.0" and len(got) == len(LOG) + 4
    report = {r.sensor_id: (r.max_temp, r.hot_readings)
              for r in sensor_files_report(spark, scratch, f"{scratch}/out").collect()}
    assert report["s9"] == (99.0, 1) and report["s1"] == (60.2, 2)


def test_sensor_files_read_to_readings(spark, scratch):
    from shopfloor.plans.sensors import read_sensor_files

    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(LOG) + "\n")
    assert read_sensor_files(spark, scratch).count() == 8


def test_large_log_file_numbered_across_blocks(spark, scratch):
    from shopfloor.sources.text_logs import read_log_lines

    with open(f"{scratch}/big.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(f"s{i % 7},2016-01-01,{i}.5" for i in range(1, 20001)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_log_lines(spark, f"{scratch}/big.csv")
        assert lines.rdd.getNumPartitions() >= 1
        got = {r.line_no: r.line for r in lines.collect()}
        blocks = spark.read.text(f"{scratch}/big.csv").select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert blocks > 10
    assert sorted(got) == list(range(1, 20001))
    assert all(got[n] == f"s{n % 7},2016-01-01,{n}.5" for n in (1, 2, 5000, 12345, 20000))
