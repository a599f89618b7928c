"""Whole jobs: the warehouse catalog, tiering, tag snapshots, and entry points
that run one job over a folder of input tables."""
