"""Structured Streaming: message sources, the detection stream and message landing."""
