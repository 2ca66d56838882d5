"""Structured Streaming jobs that match the batch results regardless of arrival order.

Laps, samples and rulings can arrive days late and must not be dropped, so no watermark can bound a
state store. State is kept in tables instead, and each micro-batch recomputes the part it affects.
"""
