"""Spark SQL expression builders. Each takes and returns SQL strings for use with `selectExpr` and `F.expr`."""
