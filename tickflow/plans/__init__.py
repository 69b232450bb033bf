"""Jobs: read the tables in a folder, run the operators, write results.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that write tables put
them in a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote, read back, so the result does not recompute the job.
"""
