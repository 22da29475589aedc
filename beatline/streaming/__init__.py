"""Structured Streaming forms: file-stream ingest and running counts.

Incident extract files are read as a file stream with the fixed schema. Each
query keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off: file-sink output is exactly-once, and aggregate snapshots
are rewritten from recovered state, so a restart neither loses nor doubles
rows. Jobs run with ``availableNow`` triggers: process what has arrived, then
stop; scheduling them repeatedly (or using a processing-time trigger) keeps
the outputs current.
"""

from beatline.streaming.ingest import incident_stream, ingest_incidents
from beatline.streaming.running import run_snapshot_query

__all__ = ["incident_stream", "ingest_incidents", "run_snapshot_query"]
