"""cartwheel: retail, movie-rating and message analytics on PySpark.

The package is organised the way a data team reads it:

* ``cartwheel.tables``     -- the table names, schemas and a loader for a folder of Parquet tables.
* ``cartwheel.functions``  -- column expressions shared by the jobs (order day, money sums, tokens).
* ``cartwheel.operators``  -- reusable DataFrame building blocks (top-k, per-group top-k, band filters).
* ``cartwheel.plans``      -- the analytics: each job is a pure function from DataFrames to a DataFrame.
* ``cartwheel.sources``    -- readers and writers: delimited text, catalog tables, Parquet/ORC, Avro,
  JDBC and SequenceFile transfer.
* ``cartwheel.streaming``  -- Structured Streaming versions of the jobs that must keep up with arrivals.

Every job is lazy: it returns a DataFrame and leaves the action to the caller.
"""

__version__ = "0.1.0"
