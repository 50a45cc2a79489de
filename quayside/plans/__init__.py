"""Ingestion jobs. Each combines sources, operators and sinks and is safe to rerun."""
