"""Structured Streaming jobs: drift monitoring, request scoring and queue intake."""
