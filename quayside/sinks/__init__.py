"""Sinks: exports, stored tables, database tables, mirrors and landing zones."""
