"""Scalar helper functions, written as Spark SQL expressions to benefit from code generation."""
