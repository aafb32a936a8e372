"""Column-expression helpers: text classes, time parsing and id codes.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation.
"""
