"""Scheduled pipelines that take directories as arguments, and failure-recovery drills."""
