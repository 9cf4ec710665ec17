"""Batch and streaming analytics over a movie catalog, its ratings and its tags.

The analyses are plain DataFrame functions (``reelstats.plans``); the
building blocks they share live in ``functions`` (column expressions),
``operators`` (skew-aware joins, ranking, sessions, similarity) and
``sources`` (typed readers, the CSV sink, persistent tables).  Streaming
ingestion and running aggregates are in ``streaming``.
"""
