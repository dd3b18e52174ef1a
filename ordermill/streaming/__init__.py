"""Structured Streaming jobs over the order feed.

Feed messages can be replayed, arrive out of order or be days late, and must never be dropped as a
result. Jobs therefore set no watermark, and produce the same result regardless of micro-batch
boundaries or restarts.
"""
