"""Incident analytics on Spark.

Monthly counts of recorded incidents per small census area, offence group and offence
type are turned into reports: yearly means by district and category, drill-downs into one
district, monthly totals and seasonality, rates per 100 residents, rankings, shares,
data-quality audits, ingestion of raw CSV deliveries, corrections, and streaming versions
of the main reports.

Every report is a lazy function from DataFrames to a DataFrame; the caller owns the
SparkSession. Modules:

- ``sources``: readers for the count, census, month and delivery tables.
- ``sinks``: the single-file CSV report writer and scratch-table helpers.
- ``functions``: column expressions (truncation, percentages, CSV field splitting).
- ``operators``: reusable relational building blocks (yearly means, shares, top-k, calendar windows).
- ``plans``: the reports and jobs themselves.
- ``streaming``: Structured Streaming versions of the reports and loads.
"""

__version__ = "0.1.0"
