"""Structured Streaming versions of the live monitors.

Extract rows arrive in micro-batches in any order. Each monitor is a streaming
aggregation that keeps the newest version of every entity in Spark's state
store; its totals are written after each micro-batch under the batch id, so a
restart from the streaming checkpoint neither loses nor double-counts rows.
"""
