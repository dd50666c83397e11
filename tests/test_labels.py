"""Spelling variants: Unicode form, case and outer spaces, and nothing else."""

from __future__ import annotations

import unicodedata

from comparison import assert_same_rows
from incidentlens.plans.audits import label_variants
from incidentlens.sources.tables import COUNT_COLUMNS

COUNT_DDL = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)


def test_label_variants_groups_spellings(spark):
    decomposed = unicodedata.normalize("NFD", "Saint-Émile Marsh")
    # Made-up rows: the same district in composed and decomposed form, with a trailing space,
    # and one type in two letter cases; "Other" has no variant.
    rows = [
        ("A", "Saint-Émile Marsh", "Theft", "Theft From Person", 1, 2012, 1, None),
        ("A", decomposed, "Theft", "Theft from Person", 1, 2013, 1, None),
        ("A", "Saint-Émile Marsh ", "Theft", "Other", 1, 2013, 2, None),
        ("A", None, "Theft", "Other", 1, 2013, 3, None),
    ]
    counts = spark.createDataFrame(rows, COUNT_DDL)
    assert_same_rows(label_variants(counts), [
        ("borough", "Saint-Émile Marsh", "saint-émile marsh", 1),
        ("borough", decomposed, "saint-émile marsh", 1),
        ("borough", "Saint-Émile Marsh ", "saint-émile marsh", 1),
        ("minor_category", "Theft From Person", "theft from person", 1),
        ("minor_category", "Theft from Person", "theft from person", 1),
    ])
