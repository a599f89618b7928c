"""Structured Streaming jobs over the access-log stream.

Each query reads log records with a fixed schema and hands every micro-batch
to a sink that writes first-write-wins tables. Keyed state lives in tables
(the hot tier, the profile table, or a store keyed by batch id), so a replayed
micro-batch after a restart writes exactly what its first attempt wrote.
"""
