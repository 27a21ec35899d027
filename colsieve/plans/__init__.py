"""Predefined jobs over the `catalog` tables; each takes a SparkSession and a data directory.

Each module's companion `<module>_sql.py` holds equivalent DuckDB queries for the jobs that can be
expressed in SQL. The tests compare each job's output against its reference query.
"""
