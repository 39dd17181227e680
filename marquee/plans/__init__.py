"""Runnable jobs: each reads the tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``; the folder
holds one ``<table>.parquet`` per table.  Where a job's result can be stated in
SQL, the module beside it carries that SQL as a constant, used by the tests as
an independent statement of the result.
"""
