"""Built-in queries over a data directory, each called as `query(spark, data_dir)`.

The directory contains the input tables as `<name>.parquet`. Queries that write tables also accept
an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The `sql` package
contains the reference SQL that the tests compare each query against.
"""
