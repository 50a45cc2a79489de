"""File system operations not covered by Spark's readers and writers."""
