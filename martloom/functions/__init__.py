"""Column-level SQL expression builders.

Each function takes and returns a Spark SQL expression string, so a wide table's entire
projection can be passed to Spark in a single ``selectExpr`` call.
"""
