"""ledgerflow: bank ledger warehouse jobs on Apache Spark.

The package loads raw account and deal extracts into typed, effective-dated
tables, computes daily account turnover and balances with currency
conversion, rolls them up into the monthly trial balance (Form 101), builds
the loan-holiday mart and runs the data-quality checks around them.

Layout:

* ``functions``  column expressions (date layouts, money, codes)
* ``sources``    table and CSV readers and the CSV exporter
* ``operators``  reusable DataFrame building blocks (temporal lookups,
  posting legs, running balances, deduplication, table writes, run log)
* ``plans``      the marts and reports as DataFrame -> DataFrame functions
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
