"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory is a warehouse or contains `<table>.parquet` exports. It is never modified: a query
that runs a job does so on temporary copies and returns the job's output.

Most modules have a companion `_sql` module with equivalent DuckDB SQL, stored under the query's
name in uppercase. The tests compare the results of the two.
"""
