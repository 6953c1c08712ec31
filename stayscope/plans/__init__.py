"""Batch jobs that load city files into a star schema and keep it up to date."""
