"""Structured Streaming jobs over the order change feed.

The feed is read with a file stream source; every job writes through ``foreachBatch`` into
versioned tables named by batch number (or through the exactly-once file sink), and keeps its
progress in a checkpoint folder, so a restarted query neither loses nor re-applies a batch.
"""
