"""Column expressions for parsing and cleaning raw strings.

All are native Spark expressions. None raises on invalid input: unparseable values become null,
and the caller decides whether to drop, quarantine or keep the row.
"""
