"""Complete jobs: each reads its tables from a folder of Parquet files, runs
the operators and writes what the job produces under the session's checkpoint
folder. Every job is a function of ``(spark, folder)`` returning a DataFrame."""
