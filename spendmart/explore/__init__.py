"""Diagnostic queries that each expose one build step, for finding the cause of a wrong metric.

Like the predefined queries in other packages, they take a SparkSession and an input directory.
"""
