"""The delivery job and its running reports as Structured Streaming queries."""
