"""Jobs: functions that take ``(spark, data_dir)``, read the input tables and return a DataFrame.

Each subpackage covers one topic and defines its jobs in ``jobs.py``. Where a job can be expressed
in SQL, an adjacent ``<job>.sql`` holds the reference query that the tests compare its output with.
"""
