"""Pure-Python reference implementations of the queries that cannot be expressed in SQL."""
