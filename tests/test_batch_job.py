"""The batch job's files: one headed CSV part per report, exact labels, errors and reruns."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from incidentlens.plans import batch_job, reports
from incidentlens.sources.csv_files import english_months, read_counts, read_csv_inferred
from incidentlens.sources.tables import COUNT_COLUMNS

COUNT_DDL = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)

# Invented labels with commas, slashes, ampersands, accents, decomposed Unicode and a
# trailing space, plus a null district and a null value.
ODD_ROWS = [
    ("K1", "Saint-Émile Marsh", "Property Theft", "Handling, Receiving Goods", 3, 2012, 1),
    ("K1", "Saint-Émile Marsh", "Violence & Abuse", "Wounding/Serious harm", 4, 2012, 2),
    ("K2", "Kingsmere Central ", "Property Theft", "Other \"Theft\"", 5, 2013, 3),
    ("K3", None, "Property Theft", "Shoplifting", None, 2013, 4),
    ("K4", "Kingsmere Central", "Property Theft", "Shoplifting", 7, 2013, 5),
]


@pytest.fixture(scope="module")
def odd_counts(spark):
    return spark.createDataFrame([r + (None,) for r in ODD_ROWS], COUNT_DDL)


def test_job_writes_seven_reports_and_reruns_with_overwrite(spark, odd_counts):
    census = spark.createDataFrame([("K1", "a", None, 100), ("K2", "b", None, 0)],
                                   "area_code string, area_name string, residents_2001 int, residents_2011 int")
    out = tempfile.mkdtemp(prefix="reports-")
    first = dict(batch_job.run_reports(odd_counts, english_months(spark), census, out).collect())
    assert set(first) == set(batch_job.REPORT_NAMES)
    assert first["crimeByBorough"] == reports.borough_category_avg(odd_counts).count()
    with pytest.raises(Exception):
        batch_job.run_reports(odd_counts, english_months(spark), census, out)
    again = dict(batch_job.run_reports(odd_counts, english_months(spark), census, out, overwrite=True).collect())
    assert again == first


def test_usage_without_input_path_writes_nothing(capsys):
    assert batch_job.main([]) == 2
    assert "usage" in capsys.readouterr().out


def test_csv_input_read_by_name_with_extra_and_reordered_columns(spark, odd_counts):
    folder = tempfile.mkdtemp(prefix="csvin-")
    path = os.path.join(folder, "counts.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("year,month,extra,value,minor_category,major_category,borough,lsoa_code\n")
        fh.write('2012,1,x,3,"Handling, Receiving Goods",Property Theft,Kingsmere Central ,K1\n')
        fh.write("2013,2,y,4,Shoplifting,Property Theft,Kingsmere Central,K2\n")
    counts = read_counts(spark, path)
    assert counts.columns == [n for n, _ in COUNT_COLUMNS]
    rows = sorted(map(tuple, reports.borough_category_avg(counts).collect()))
    assert rows == [("Kingsmere Central", "Property Theft", 4), ("Kingsmere Central ", "Property Theft", 3)]
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["value"] == "int"


def test_english_month_names(spark):
    names = [r.month_name for r in english_months(spark).orderBy("month_id").collect()]
    assert names[0] == "January" and names[11] == "December" and len(names) == 12


def test_command_line_from_counts_and_from_uploads(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    common = ["--census", f"{sf001}/area_census.parquet", "--months", f"{sf001}/month_lookup.parquet"]
    assert batch_job.main([f"{sf001}/incident_counts.parquet", f"{out}/a", *common], spark=spark) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.split("\n") if "\t" in line)
    assert set(printed) == set(batch_job.REPORT_NAMES)
    assert batch_job.main([f"{sf001}/incident_uploads.parquet", f"{out}/b", *common, "--from-uploads"], spark=spark) == 2
    assert batch_job.main([f"{sf001}/incident_uploads.parquet", f"{out}/b", *common, "--from-uploads",
                           "--state-dir", f"{out}/state"], spark=spark) == 0
    assert sorted(os.listdir(f"{out}/b")) == sorted(batch_job.REPORT_NAMES)


def test_tables_reject_unknown_format(spark, sf001):
    from incidentlens.sources.tables import Tables

    with pytest.raises(ValueError):
        Tables(spark, sf001, file_format="json")
