"""Continuous jobs: raw ingestion, clean-layer deduplication and mart refresh.

Each job is a Structured Streaming query with its own checkpoint, so a restart
resumes from the stored offsets.  No watermark is used: a late replay or a
late ping is never dropped.  Clean-layer merges run in ``foreachBatch`` with an
anti-join on the key, so a micro-batch that runs twice changes nothing.
"""
