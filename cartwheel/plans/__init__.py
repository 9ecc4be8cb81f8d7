"""The analytics jobs.  Each job is a pure function from DataFrames to a lazy DataFrame, and each
module also offers ``<job>_job(spark, folder)`` to run it over a folder of Parquet tables.
Reference SQL (DuckDB dialect, tables as views under their names) sits beside the jobs it checks.
"""
