"""Batch jobs: each takes paths, runs operators and models, and writes its outputs."""
