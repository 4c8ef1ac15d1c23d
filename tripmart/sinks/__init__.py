"""Writers: catalog tables, views, the partitioned Parquet lake and JDBC tables."""
