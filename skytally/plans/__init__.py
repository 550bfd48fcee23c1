"""Batch jobs that read inputs and persist outputs. Each is safe to rerun, including after an interruption."""
