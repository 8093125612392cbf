"""Incremental and streaming versions of the counting and evaluation jobs.

Progress lives in Structured Streaming checkpoints and results in versioned
keyed tables (see :mod:`labelscope.sources.keyed_table`); every micro-batch
is applied at most once, so a stopped job restarts without losing or double
counting rows.
"""
