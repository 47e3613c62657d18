"""Scalar expressions, built as Spark SQL strings so they are composable and run entirely in the JVM."""
