"""Column-expression builders. Everything here is a native Spark expression;
none is a Python UDF, so it stays inside whole-stage code generation."""
