"""Readers and writers: stored tables, the transfer topic, snapshots and history."""
