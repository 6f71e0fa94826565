"""Batch jobs: ingest, requested and scheduled reports, summaries and rule maintenance."""
