"""End-to-end jobs: each reads a folder of tables and returns a DataFrame.

Every job has the signature ``job(spark, folder, **params)``.  Where a job's
result can be stated exactly in SQL, the SQL sits beside it as a constant
named ``<JOB>_SQL``; it runs on DuckDB over the same Parquet tables and is
used by the tests as an independent statement of the expected result.
"""
