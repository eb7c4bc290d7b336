"""Scalar and aggregate expressions, written in Spark SQL to benefit from code generation."""
