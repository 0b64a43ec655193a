"""Expression helpers that use only built-in Spark functions, with no UDFs.

Functions ending in ``_sql`` return SQL strings. These can be embedded in view definitions, and a
large expression reaches the JVM in one call instead of one per operator.
"""
