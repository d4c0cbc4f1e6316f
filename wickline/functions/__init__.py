"""Scalar expression helpers.

These functions take and return Spark SQL expression strings for use in `selectExpr` and `expr`. This keeps formulas
close to their mathematical notation and lets a projection of thirty expressions be planned in a single JVM call.
"""
