"""Structured Streaming jobs that update the lake layers as raw files arrive.

Late data is always accepted, so there are no watermarks. Results don't depend on micro-batch boundaries or arrival
order, and a stopped or failed job resumes from its checkpoint without losing or duplicating rows.
"""
