"""Checkpointed streaming queries whose results are independent of micro-batch boundaries and restarts."""
