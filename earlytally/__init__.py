"""Early and mail voting returns on Apache Spark.

A job is a function of ``(spark, data_dir)`` that reads its input tables from one directory and
returns a DataFrame; `earlytally.catalog` lists them. Jobs are thin wrappers around
DataFrame-to-DataFrame transformations, which accept inputs from any source.
"""

__version__ = "0.2.0"
