"""tabspark: tabular feature engineering, modelling and scoring on Spark.

Every job reads Parquet tables, reshapes and encodes them with DataFrame
operations, trains with ``pyspark.ml`` or with boosting, forest and network
learners written as Spark jobs, and returns a DataFrame.  Nothing passes whole
through the driver: only bounded summaries (level tables, moments, tree
structures, network weights) are collected.
"""

__version__ = "0.1.0"
