"""Batch jobs that take the locations of stored tables and topics."""
