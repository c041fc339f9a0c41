"""Structured Streaming forms of the jobs: file streams in, tables out, resumable."""
