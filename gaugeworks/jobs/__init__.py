"""Batch jobs: setup, loading, maintenance, training and scoring."""
