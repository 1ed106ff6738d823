"""Readers and writers: tables, CSV exports, the topic, the changelog, HTTP."""
