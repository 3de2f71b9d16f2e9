"""Whole jobs: ranking runs, restarts, histories and per-table queries."""
