"""Batch jobs that write data: publishing, analytics cycles and table maintenance."""
