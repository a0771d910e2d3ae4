"""Ready-made jobs over a folder of project tables.

Every query function takes ``(spark, tables_dir)`` and returns a DataFrame;
``run_*`` functions also write the result where a job's output is a file.
"""
