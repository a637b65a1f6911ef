"""Column expressions: parsing, cleaning, dates and exact decimal arithmetic.

Parameters typed ``str`` accept a column name or any SQL expression. Helpers used heavily by the
staging models are built as SQL strings, so each expression needs only a single JVM call.
"""
