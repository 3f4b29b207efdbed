"""Structured Streaming jobs for incoming transactions and connections.

Each job processes all available data, stops, and returns its stored result. Rerunning it with the
same ``folder`` resumes from the last checkpoint, whether the previous run succeeded or failed.
With ``every_seconds``, a job keeps running and polls for new data at that trigger interval.
"""
