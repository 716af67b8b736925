"""The study's analyses.

Each module contains DataFrame transformations and jobs that apply them to a data directory. Jobs
that write a data product take an ``out_dir``, which defaults to the shared directory. Modules
ending in ``_sql`` provide DuckDB reference queries for the tests.
"""
