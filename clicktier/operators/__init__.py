"""DataFrame transforms; each takes and returns DataFrames and composes with ``transform``."""
