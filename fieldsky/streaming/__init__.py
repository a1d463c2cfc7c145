"""Structured Streaming jobs over sheet downloads, bronze rows and the live logger feed."""
