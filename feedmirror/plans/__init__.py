"""Batch jobs that apply the operators to stored tables. Each is safe to retry after a failure."""
