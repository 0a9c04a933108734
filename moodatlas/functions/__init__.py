"""Scalar functions: numeric, time and text SQL expressions, and distribution tail probabilities."""
