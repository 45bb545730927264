"""Readers of stored snapshots and client uploads, and writers of new table versions."""
