"""lendwise: distributed loan-risk analytics on Spark.

The package cleans and labels a raw loan export, profiles it, encodes
features, trains and compares MLlib classifiers, scores loan requests in
batch or with Structured Streaming, and builds reporting tables from the
logged predictions.  Every operator takes and returns a Spark DataFrame, so
the data stays distributed from the first scan to the last write.

Layout:

* ``lendwise.domain``     - business constants (statuses, regions, limits, feature order)
* ``lendwise.schemas``    - declared schemas of the tables the jobs read
* ``lendwise.functions``  - column expressions (lenient parsing, JSON decoding, scoring)
* ``lendwise.sources``    - table, CSV, JDBC and message-feed readers and writers
* ``lendwise.operators``  - DataFrame -> DataFrame building blocks
* ``lendwise.plans``      - the composed jobs: prepare, profile, train, score, report
* ``lendwise.streaming``  - the request-scoring stream and its monitoring feeds
"""

__version__ = "0.1.0"
