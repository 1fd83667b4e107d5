"""macrotide: turn landed economic and market data into clean, queryable time series on Spark.

The package starts from data already in storage (observation tables, price bars, decoded workbook
cells, stored HTML pages and a landing-zone file listing) and expresses every step as a Spark
DataFrame or Structured Streaming job:

* ``functions``  - Column builders: date repair, numeric coercion, HTML and URL helpers.
* ``sources``    - readers for the landed tables, the catalog CSV, workbook files and pages.
* ``operators``  - DataFrame -> DataFrame transformations (catalog, observations, sheets, pages,
                   files and reports).
* ``plans``      - end-to-end jobs: per-publisher normalisers, sinks, the collection run.
* ``streaming``  - incremental ingestion and upserts with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
