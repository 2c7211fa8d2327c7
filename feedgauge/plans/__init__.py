"""Idempotent batch jobs that combine operators with the tables they maintain."""
