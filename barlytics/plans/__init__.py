"""Jobs: each reads the landed tables in a source folder and returns a DataFrame.

Every job has the signature ``job(spark, source_dir, out_dir=None)``.  Tables
that a job writes go under ``config.table_path``: one folder per source
folder, below the output root named by ``out_dir``, the session option
``spark.barlytics.output.dir``, or the warehouse folder.
"""
