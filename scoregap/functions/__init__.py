"""Column expressions built as Spark SQL strings.

Each function takes column names or expressions and returns an expression for use in `selectExpr`, `where` or
`pyspark.sql.functions.expr`. A SQL string of any size reaches the JVM in one Py4J call, whereas `Column` objects
need a call per operator. Only built-in functions are used, so rows are never serialised to Python.
"""
