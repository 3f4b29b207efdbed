"""Batch jobs on transactions and network connections.

Every job is a function ``job(spark, tables, **options) -> DataFrame``. Each ``*_sql`` module
provides DuckDB SQL reference queries that the tests compare with the corresponding job module.
"""
