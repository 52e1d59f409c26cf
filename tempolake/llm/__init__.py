"""Operators for building language-model training data, each one Spark job.

Nothing else in the library imports this package.
"""
