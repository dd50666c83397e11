"""Standard CSV quoting in files and in delivered lines."""

from __future__ import annotations

import csv
import glob
import time

from pyspark.sql import functions as F

from incidentlens.functions.csv_fields import is_int32_text, split_fields
from incidentlens.plans.job_steps import export_counts_csv
from incidentlens.session import new_scratch_path
from incidentlens.sources.csv_files import read_counts, read_csv_inferred, read_csv_text

LABELS = ['The "Old" Quay, East', "back\\slash", 'ends with "', " spaced ", "comma, only"]


def test_doubled_quotes_stay_in_their_column(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b,c\n1,"The ""Old"" Quay, East",3\n')
    assert tuple(read_csv_text(spark, str(tmp_path / "x.csv")).first()) == ("1", LABELS[0], "3")


def test_labels_with_line_breaks_stay_whole(spark):
    rows = [("A1", "two\nlines", "Theft", 'a "quoted"\r\nbreak', 3, 2014, 12), ("A2", "North", "Theft", "Shop", 1, 2014, 12)]
    path = new_scratch_path(spark, "breaks")
    counts = spark.createDataFrame(rows, "lsoa_code string, borough string, major_category string, minor_category string, value int, year int, month int")
    export_counts_csv(counts, path)
    for found in (read_counts(spark, path, "csv"), read_csv_inferred(spark, path)):
        assert sorted(map(tuple, found.select(*counts.columns).collect())) == rows


def test_lines_split_like_standard_csv(spark):
    lines = {
        "a,b,": ["a", "b", ""],
        '"x, y",2': ["x, y", "2"],
        '"The ""Old"" Quay, East",,"1,234"': [LABELS[0], "", "1,234"],
        '"\x01c,\x01m",\x01': ["\x01c,\x01m", "\x01"],
        '"",""""': ["", '"'],
    }
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.fields for r in table.select("line", split_fields(F.col("line")).alias("fields")).collect()} == lines


def test_long_quoted_lines_take_linear_time(spark):
    table = spark.createDataFrame([('"x",' * 16_000,)] * 20, "line string").select(F.size(split_fields(F.col("line"))).alias("n"))
    start = time.monotonic()
    assert {r.n for r in table.collect()} == {16_001}
    assert time.monotonic() - start < 20


def test_numbers_hold_nothing_but_digits_and_a_sign(spark):
    texts = {"6": True, "-6": True, "+06": True, None: True, "6\r": False, "6\n": False, " 6": False, "6.0": False, "9999999999": False}
    table = spark.createDataFrame([(x,) for x in texts], "x string")
    assert {r.x: r.ok for r in table.select("x", is_int32_text(F.col("x")).alias("ok")).collect()} == texts
