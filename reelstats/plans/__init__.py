"""Entry points over a directory of input tables (``<dir>/<name>.parquet``): read-only
reports, writing jobs and their reference SQL for DuckDB."""
