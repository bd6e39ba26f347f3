"""Scalar functions for parsing and normalizing values.

Except for the HTML matcher in ``markup``, each function takes Spark SQL expressions, such as a
column name, and returns one: ``df.selectExpr(url_key("href"))``. They use only built-in functions,
so they run in the JVM. Expressions are SQL strings because a cleaning step applies them to about
thirty columns at once, and a string needs one JVM call per column instead of one per operation.
"""
