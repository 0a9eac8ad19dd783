"""Structured Streaming versions of the silver and landing jobs.

The batch plans are reused unchanged on streaming DataFrames; sinks and
output modes are chosen so that a restart from the checkpoint neither loses
nor doubles rows.
"""
