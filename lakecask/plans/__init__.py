"""Jobs that read the directory tables from a folder and compose operators.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet table
per name (``listings.parquet``, ``listing_pages.parquet``, ...). Jobs that have
a plain SQL statement of their result carry it beside them as a ``*_SQL``
constant, written for DuckDB over views with the same table names.
"""
