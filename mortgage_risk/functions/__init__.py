"""Spark SQL expression builders.

Builders take and return SQL strings, so formulas read as they do in the policy documents and are
sent to the JVM in a single call. Escape values from data or arguments with ``sql.literal``.
"""
