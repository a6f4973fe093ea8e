"""flowsieve: Spark-native preparation, training and evaluation of network-flow attack detectors.

The package is a set of plain functions that take and return Spark DataFrames:

* ``flowsieve.sources``   reading capture folders with mixed stored schemas, writing CSV, models and tables
* ``flowsieve.functions`` column expressions (label normalisation, seeded hashes, rule scores, vectors)
* ``flowsieve.operators`` cleaning, profiling, sampling, features, models and evaluation
* ``flowsieve.plans``     end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``flowsieve.streaming`` Structured Streaming versions of ingest, counting and scoring
"""

__version__ = "0.1.0"
