"""Readers: stored tables, census CSV, request payloads, landed files, IDX shards."""
