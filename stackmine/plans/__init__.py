"""Jobs: compositions of operators over the corpus tables.

Each module offers frame-level functions (DataFrames in, DataFrame out) and
``*_job(spark, folder)`` entry points that read the tables from a folder of
Parquet files and run the same function.
"""
