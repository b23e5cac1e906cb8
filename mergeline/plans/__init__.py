"""Composed jobs: the registry run, incremental publishing and named reports."""
