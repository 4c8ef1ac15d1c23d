"""tripmart: taxi and for-hire trip records as Spark DataFrame jobs.

The package ingests monthly trip files, cleans them, lays them out in a
Parquet lake and in catalog or JDBC tables, models them as a star schema with
a monthly revenue mart, checks their quality and answers questions about
them.  Every step is a function from DataFrames to a DataFrame, so Catalyst
plans a whole job at once; no function here creates a SparkSession.
"""

__version__ = "0.1.0"
