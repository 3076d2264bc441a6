"""Structured Streaming jobs: visit counts and forecast answers maintained from arriving files.

Per-visit memory (which version of a visit is current, whether a visit has
arrived before) lives in Spark's fault-tolerant state store, keyed by
visit_id. Each micro-batch's results are appended through ``foreachBatch``
to a table that records the batch id with every commit, so a batch replayed
after a restart is written once.
"""
