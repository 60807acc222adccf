"""fundlytics: mutual-fund analytics on Apache Spark.

The library cleans raw fund, NAV, benchmark, holdings and investor-transaction
feeds, loads them into a star schema, and computes return and risk metrics,
a composite fund scorecard, investor analytics and data profiles.  Every
operator is a DataFrame-to-DataFrame function built from native Spark
expressions, so the same code runs on a laptop or on a large cluster.

Layout:

* ``functions``  - column expressions (text cleanup, rounding, parsing, ranks)
* ``sources``    - raw table readers, CSV ingest, the warehouse (star schema)
* ``operators``  - cleaning, metrics, investor, portfolio, report and profiling
  operators over DataFrames
* ``plans``      - jobs that read a data folder and run whole analyses
* ``streaming``  - incremental (Structured Streaming and merge) ingest jobs
"""

__version__ = "0.1.0"
