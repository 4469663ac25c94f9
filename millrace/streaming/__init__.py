"""Structured Streaming jobs: ingest, stamping, filtering, routing and export.

Every job is an ordinary streaming query with a checkpoint folder, so a stop
and restart resumes where it left off.  The ``run_*`` helpers drive a query
with ``trigger(availableNow=True)``, which processes what is available and
stops; production deployments pass a processing-time trigger instead.
"""
