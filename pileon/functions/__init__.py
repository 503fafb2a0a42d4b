"""Row-level SQL expression builders.

Each function takes Spark SQL expressions (often just column names) and returns one. The results are composable,
work in `selectExpr`, `where` and `spark.sql`, and run as generated code in the JVM.
"""
