"""Structured Streaming jobs: deliveries arrive as files and results stay current."""
