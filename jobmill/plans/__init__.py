"""Batch jobs: each reads its inputs, combines operators and writes to an output directory."""
