"""Runtime utilities for jobs: shared scratch storage, marker files and concurrent actions."""
