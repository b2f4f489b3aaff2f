"""Idempotent batch jobs that update a store. Rerunning an interrupted job adds no duplicates."""
