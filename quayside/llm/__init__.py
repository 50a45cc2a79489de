"""Operators that convert ingested documents, pages and conversations into training data.

Each takes a DataFrame and the names of its input columns. Other columns are ignored, so their
names cannot cause collisions. Nothing else in Quayside depends on this package.
"""
