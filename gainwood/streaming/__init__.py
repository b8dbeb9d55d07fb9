"""Structured Streaming jobs: running census counts, live gain ratios, tree refits and scoring.

Every job reads a file stream, keeps its running state in Spark's state
store (recorded in the query's checkpoint), and writes each micro-batch
through an idempotent sink, so a stopped query resumes where it stopped
without losing or double-counting rows.
"""
