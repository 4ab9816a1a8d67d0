"""tidewater: cleaning, summarising and auditing relational data on Spark.

The package is a set of DataFrame functions that compose with ``df.transform``:

* ``tidewater.sources``   - declared table schemas, readers, stores and file listings
* ``tidewater.functions`` - column expressions (money, size text, row images)
* ``tidewater.operators`` - the operators (ETL, analytics, access, audit, schema, backup)
* ``tidewater.plans``     - whole jobs and ready-made queries over a data-set folder
* ``tidewater.streaming`` - Structured Streaming versions of the alert, access and merge jobs
"""

__version__ = "0.1.0"
