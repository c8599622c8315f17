"""Complete jobs, one per query: ``job(spark, tables_dir)`` returns a DataFrame.

Modules ending in ``_sql`` hold reference SQL for DuckDB that states what the
jobs with exact results return; the tests compare both.
"""
