"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries are thin wrappers that pass the tables from :class:`~marginmill.sources.tables.Tables` to the operators and
jobs, with defaults for the current reporting year. Queries that write data do so under ``output``, which
defaults to a new folder in the session's checkpoint directory.

A query's accompanying ``.sql`` file, if any, is an independent reference implementation in DuckDB SQL.
"""
