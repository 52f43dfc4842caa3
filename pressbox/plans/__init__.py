"""Ready-to-run jobs that take a session and a directory of Parquet tables and return a DataFrame.

The input directory is never modified. Jobs that write use a new directory under
`spark.checkpoint.dir`. To set the output location or other parameters, call the underlying
functions directly.
"""
