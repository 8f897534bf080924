"""txnlake: a card-transaction lake on Spark.

Raw history exports and live event envelopes are landed as bronze, cleaned
into silver and modelled as a star schema (card, merchant and date dimensions
around one transaction fact). Streamed rows are merged insert-only into the
fact, and fraud reports run over the gold tables with Spark SQL.

Subpackages:

* ``functions`` - column expressions (time parsing, keys, names, distances).
* ``sources``   - table, CSV and event-envelope readers and writers.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming consumers, aggregates and merges.
"""

__version__ = "0.1.0"
