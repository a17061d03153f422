"""The named reports and jobs.

Each plan is a function of ``(spark, base_dir)``: it reads the operational
tables under ``base_dir`` with their declared schemas, applies operators with
the report's parameters, and returns a lazy DataFrame.  Plans with a stated
result also carry reference SQL (DuckDB, over views named after the tables)
as a module constant next to them.
"""
