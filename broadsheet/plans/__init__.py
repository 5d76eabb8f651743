"""Batch jobs. Each job publishes tables under a `target` directory and returns the `Snapshot` that contains them.

A failed job leaves the previous snapshot intact, and reruns are idempotent.
"""
