"""Idempotent batch jobs that take directory paths and keep stored tables up to date."""
