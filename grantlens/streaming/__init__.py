"""Incremental classification counts over a stream of extract files."""
