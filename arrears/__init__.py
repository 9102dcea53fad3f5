"""arrears: card and personal-loan defaulter detection on Spark.

The package scores monthly card statements against repayment rules, judges
personal-loan instalment histories, and combines both signals per customer and
time window into an append-only defaulter report.  Every rule is a Spark
``Column`` expression, every operator maps DataFrames to DataFrames, and the
same operators run over landed tables in batch and over message feeds in
Structured Streaming.

Layout:

* ``arrears.functions``  column expressions (rules, decoding, labels, encoding)
* ``arrears.operators``  DataFrame -> DataFrame operators
* ``arrears.sources``    table and feed readers, table sinks and merges
* ``arrears.plans``      jobs over a folder of tables, ``(spark, data_dir)``
* ``arrears.streaming``  streaming jobs over message feeds
"""

__version__ = "0.1.0"
