"""Complete jobs and reports, composed from the operators.

A report takes a session and ``data_dir``, the folder that holds the site's Parquet tables. One
that stores something also takes ``output_dir``; without it, it writes to a new scratch folder.
Each ``*_sql`` module states the results of the module beside it in plain DuckDB SQL.
"""
