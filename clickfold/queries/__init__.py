"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a statistics store or a plain folder of ``<table>.parquet``. It is never modified: a query that runs a
job uses a working copy in the session's shared folder, so it acts as a dry run. Each module has a companion
``*_sql`` module with an independent reference implementation in DuckDB SQL, and the tests compare the two.
"""
