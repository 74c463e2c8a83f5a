"""Ready-to-run jobs. Each is a function ``job(spark, source_dir)`` that reads the shop's exported
tables from ``source_dir``, does its work on Spark and returns the result as a DataFrame. Jobs that
load tables write them into a fresh warehouse in the session's shared folder
(``spark.checkpoint.dir``) and return what they read back."""
