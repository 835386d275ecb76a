"""tickframe: market time-series analytics on Spark.

Daily bar downloads become a deduplicated price panel, technical indicators,
labelled and chronologically split data sets, principal components, clusters,
classifiers and their evaluation. Every step is a DataFrame transformation that
Spark plans, partitions and shuffles; only bounded summaries (a covariance
matrix, a handful of centroids, fitted model weights) reach the driver.

Layout:

- ``sources``    readers and writers of the stored tables
- ``functions``  column expressions (symbols, labels, safe arithmetic)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      end-to-end jobs and one entry point per report, each taking
                 ``(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the price panel and features
"""

__version__ = "0.1.0"
