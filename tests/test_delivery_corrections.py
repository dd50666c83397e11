"""Corrections between deliveries of a file, by hand, by replay and against SQL."""

from __future__ import annotations

from comparison import assert_matches_sql

from incidentlens.plans.delivery_corrections import DELIVERY_CORRECTIONS_SQL, delivery_corrections_from_dir

PARSED = "source_file string, delivered_at int, lsoa_code string, borough string, major_category string, minor_category string, value int, year int, month int"


def test_corrections_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_matches_sql(delivery_corrections_from_dir(spark, folder), DELIVERY_CORRECTIONS_SQL, folder)
