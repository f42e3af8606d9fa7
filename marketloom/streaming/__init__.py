"""Structured Streaming jobs that update tables incrementally as input arrives.

Vendor corrections can be arbitrarily late, so no job uses a watermark. Instead, each row records its source
delivery and is only overwritten by a later one. Merges are therefore independent of arrival order and
micro-batch boundaries, and idempotent when a batch is replayed after a restart.

Each job returns its started query. By default, the query processes the input that arrived since the last run
and then stops; with ``every``, it keeps running at that trigger interval.
"""
