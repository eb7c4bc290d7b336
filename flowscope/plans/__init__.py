"""Idempotent batch jobs from an input path to an output path. Reruns do not duplicate output."""
