"""End-to-end reports.

Each module holds DataFrame-level functions (tables in, result out) and job functions
named after the report that take ``(spark, tables_dir)``, read the stored tables and
return the lazy result. Modules also hold reference SQL for DuckDB (constants ending in
``_SQL``) that states the same result over the same tables; the tests compare the two.
"""
