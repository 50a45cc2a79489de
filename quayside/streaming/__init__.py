"""Continuous ingestion with Structured Streaming.

Each job takes a streaming DataFrame and returns an unstarted writer, so the caller can choose the
trigger. Spark replays a micro-batch after an interruption, so every job is idempotent: its result
does not depend on batch boundaries, input order or duplicate delivery.

Each micro-batch adds a folder to its table, so stop long-running jobs periodically and run
`quayside.plans.compaction.compact`.
"""
