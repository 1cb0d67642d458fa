"""Structured Streaming jobs that keep tables current while source rows keep arriving.

Each job reads its source as a file stream, keeps its progress in a checkpoint folder so a restart
resumes where it stopped, and maintains its output either as streaming aggregation state or as
versioned snapshots written from foreachBatch, where replaying a batch is a no-op.
"""
