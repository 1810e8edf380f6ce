"""Structured Streaming jobs. Each stores its checkpoint and output under one directory."""
