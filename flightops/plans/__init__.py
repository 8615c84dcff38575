"""Composed jobs: stage wiring, per-table jobs and the refresh runner."""
