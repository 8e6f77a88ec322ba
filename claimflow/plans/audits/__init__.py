"""Audit jobs that detect data quality issues and gather evidence for investigators."""
