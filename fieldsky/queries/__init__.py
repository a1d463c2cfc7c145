"""Predefined queries over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write data use a new lakehouse in the session's shared folder. Each module has a
``<module>_sql.py`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
