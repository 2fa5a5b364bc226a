"""The analyses: each is a pure function from raw catalogue DataFrames to a DataFrame.

Every module also offers ``*_job(spark, folder)`` functions that open just the
tables an analysis needs from a folder of Parquet tables and run it with its
default parameters.
"""
