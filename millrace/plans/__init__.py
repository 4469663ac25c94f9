"""End-to-end jobs over the store, log, ad and collector tables.

Each job has a DataFrame-level transform and a function of
``(spark, base_dir, **parameters)`` that reads the tables it needs from a
dataset folder and returns the result DataFrame.  Some modules also carry the
DuckDB SQL that states the same result, used by the tests.
"""
