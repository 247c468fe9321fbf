"""Change-data-capture and domain event streams on Structured Streaming."""
