"""Built-in jobs and reports over a directory of Parquet tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Those
that write data also take an `output` directory, which defaults to a new subdirectory of the
session's checkpoint directory. `retail` defines the tables, keys, rules and dates they are
configured for.

`sql/<function name>.sql` contains the equivalent DuckDB query, where SQL can express it.
"""
