"""Reports and change sets.

Each module offers DataFrame builders (tables in, DataFrame out) and jobs
named after the report they produce, taking ``(spark, source_dir)``; a job
reads the raw tables under ``source_dir`` with their declared schemas and
returns the report as a lazy DataFrame.
"""
