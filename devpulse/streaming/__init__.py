"""Structured Streaming versions of the incremental loads and monitors.

Every stream reads a landing folder with the declared envelope schema, keeps
its progress in a checkpoint folder, and writes through sinks that are safe to
replay: file sinks with their commit log, or ``foreachBatch`` writes into a
folder named after the micro-batch id and overwritten on replay. Stopping and
restarting a stream with the same checkpoint therefore neither loses nor
repeats rows.
"""
