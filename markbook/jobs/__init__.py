"""Idempotent batch write jobs: rerunning a job leaves its output unchanged."""
