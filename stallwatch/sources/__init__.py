"""Readers and writers: input tables, event files, history, quarantine and outbox."""
