"""Readers with fixed schemas, and the message-topic record shape."""
