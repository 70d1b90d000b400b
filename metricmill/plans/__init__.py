"""Analysis pipelines, with one package per analysis.

In each package, the topic modules define DataFrame transformations or jobs. ``queries`` and
``explore`` expose them as functions of ``(spark, data_dir)`` that read a directory of input tables.
``sql`` holds the equivalent DuckDB queries, which the tests use as a reference.
"""
