"""Cleaning jobs, analytical queries, report datasets and the pipeline."""
