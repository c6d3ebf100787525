"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is treated as read-only. A query that runs a job returns the output written under ``job_dir``,
which defaults to a new directory on the cluster's shared storage. Reusing a ``job_dir`` resumes the job.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
