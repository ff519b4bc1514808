"""Jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the defaults
of a daily run, so it can be scheduled as is or composed into larger runs.
"""
