"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)``.

Queries that write tables use a new lake under the session's shared folder. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL; the tests check that their results match.
"""
