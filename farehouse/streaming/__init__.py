"""Structured Streaming versions of the load jobs, for deliveries that arrive continuously."""
