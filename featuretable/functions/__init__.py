"""Column expressions for parsing messy strings. They run in the JVM and return null on invalid input.

Parsers take a column *name*, not an expression: they reference their input several times, so a nested expression
would be evaluated repeatedly.
"""
