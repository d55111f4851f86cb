"""Structured Streaming versions of the jobs, with checkpoints that survive restarts."""
