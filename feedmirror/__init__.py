"""Ingest and pseudonymise a daily XML payment feed on Spark, with change data capture."""
