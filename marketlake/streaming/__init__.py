"""Structured Streaming jobs: incremental filing and price loads, traffic monitors."""
