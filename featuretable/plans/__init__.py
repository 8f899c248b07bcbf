"""Jobs for care-facility data, organized into one package per domain.

In each package, ``queries`` contains the entry points that take ``(spark, data_dir)``, and the other modules contain
DataFrame-to-DataFrame transformations. The ``.sql`` files are equivalent DuckDB queries; the tests compare the
results of the two implementations.
"""
