"""Restartable Structured Streaming jobs.

Each job stores its checkpoint and output in one directory. When restarted with that directory, it
resumes from the checkpoint with exactly-once semantics.
"""
