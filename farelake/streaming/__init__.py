"""Structured Streaming jobs that apply the batch logic to each micro-batch."""
