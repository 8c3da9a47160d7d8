"""Structured Streaming versions of the loads: files in, exactly-once tables out.

Every query keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point; sinks are Spark's file sink (exactly-once through
its commit log) or a ``foreachBatch`` writer whose versions are named by the
micro-batch id, so a replayed batch rewrites rather than duplicates.
"""
