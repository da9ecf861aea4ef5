"""Ready-to-run queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a dataset directory (see :mod:`sproutline.sources.dataset`) and is never modified. A
query that wraps a job runs it in a new scratch directory and returns the output it wrote.

The accompanying ``*_sql.py`` modules provide equivalent DuckDB SQL for independent validation.
"""
