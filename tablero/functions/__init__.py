"""Column expressions shared by the metrics.  All of them are built-in Spark
expressions, so they run inside whole-stage code generation."""
