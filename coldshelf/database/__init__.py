"""Archive from and restore to a live relational database.

Spark's JDBC writer supports neither deletes nor per-slice transactions, and its reader loads one table at
a time. Tasks therefore access the database through Python's DB-API. All processing between the reads and
writes uses the same Spark logic as for Parquet tables.
"""
