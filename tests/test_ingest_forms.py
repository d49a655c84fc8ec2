"""Form validation, CSV part export, JDBC reads and writes, and table loading."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import subprocess
import sys
import time
import uuid

import pytest
from oracle import assert_same, rows
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from shopfloor.operators import validation, validation_sql
from shopfloor.plans import forms
from shopfloor.sources.tables import read_table

FIELDS = {"v": "int", "w": "double", "y": "yes_no"}
# Made-up form text, including values typed with stray spaces, tabs and other scripts.
INTS = {"5": 5, "+5": 5, "-5": -5, " 5": None, "5.0": None, "2147483648": None, "": None, None: None,
        "\t9": None, "٣": None, "0x1F": None, "5\n": None}
DOUBLES = {"5": 5.0, " 5.5": 5.5, "1e3": 1000.0, ".5": 0.5, "-0.0": -0.0, "abc": None, "NaN": None,
           "inf": None, "": None, None: None, "12,50": None, "1e999": None}
YES_NO = {"y": True, " N ": False, "\tn\t": False, "yes": None, "": None, None: None, "ｙ": None}


def _check(spark, kind, cases):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "entry_id long, f string")
    got = {r.entry_id: (r.f_value, r.errors) for r in validation.validate_fields(df, {"f": kind}).collect()}
    for i, (text, expected) in enumerate(cases.items()):
        assert got[i] == (expected, "" if expected is not None else "f"), text


def test_int_fields(spark):
    _check(spark, "int", INTS)


def test_double_fields(spark):
    _check(spark, "double", DOUBLES)


def test_yes_no_fields(spark):
    _check(spark, "yes_no", YES_NO)


def test_errors_list_fields_in_order(spark):
    df = spark.createDataFrame([(1, "x", "1.5", "maybe"), (2, "1", "1", "y")], "entry_id long, v string, w string, y string")
    got = {r.entry_id: r.errors for r in validation.validate_fields(df, FIELDS).collect()}
    assert got == {1: "v,y", 2: ""}


def test_validated_load_splits_every_row_once(spark, odd, scratch):
    entries = read_table(spark, odd, "form_entries")
    loaded = forms.load_validated(entries, f"{scratch}/t", f"{scratch}/q")
    quarantine = spark.read.parquet(f"{scratch}/q")
    assert loaded.count() + quarantine.count() == entries.count()
    assert loaded.join(quarantine, "entry_id").count() == 0
    assert quarantine.where("errors = ''").count() == 0
    forms.load_validated(entries, f"{scratch}/t", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/t").count() == 2 * loaded.count()


@pytest.mark.parametrize("name,sql", [("validate_fields", validation_sql.VALIDATE_FIELDS_SQL),
                                      ("validated_load", validation_sql.VALIDATED_LOAD_SQL)])
def test_validation_matches_reference_sql(spark, odd, name, sql):
    assert_same(getattr(forms, name)(spark, odd), sql, odd)


def _data_files(folder):
    """CSV files of finished runs."""
    return [os.path.join(at, f) for at, _, files in os.walk(folder) for f in files
            if f.endswith(".csv") and "/_" not in at]


DYING_EXPORT = """
import sys, time
from pyspark.sql import SparkSession, functions as F
from shopfloor.sources.csv_export import export_csv_parts
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
slow = F.udf(lambda i: time.sleep(120) or i if i == 99 else i, "long")
export_csv_parts(spark.range(0, 100, 1, 4).select(slow("id").alias("id")), sys.argv[1], 1000)
"""


DYING_CHANGES = """
import sys, time
from pyspark.sql import SparkSession, functions as F
from shopfloor.sources.csv_export import export_changes
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
stick = F.udf(lambda i: time.sleep(120) or i if i == 99 else i, "long")
rows = spark.range(0, 100, 1, 4).select(stick("id").alias("id"), F.expr("timestamp_ntz'2024-01-05' + make_dt_interval(0, 0, id)").alias("updated_at"))
export_changes(rows, sys.argv[1], 1000)
"""
