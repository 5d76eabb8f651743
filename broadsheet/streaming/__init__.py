"""Structured Streaming jobs. Each returns its running `StreamingQuery` and publishes one snapshot per micro-batch.

Late events are always accepted, so no job uses an event-time watermark. By default, a stream processes all available
data and stops. Restarting it with the same `target` resumes from its checkpoint.
"""
