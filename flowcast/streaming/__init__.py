"""Structured Streaming jobs: member rows ingested, classified and folded into the record as files land."""
