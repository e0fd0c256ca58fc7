"""Operational analytics on Spark: sales exports, incident reports, hospital
visits, message topics and a fraud-alert time series.

Every capability is a ``DataFrame -> DataFrame`` function (``opsledger.plans``)
built from column expressions (``opsledger.functions``) and a few reusable
relational building blocks (``opsledger.operators``). Reading stays at the
edges (``opsledger.sources``), writers sit beside the jobs that produce
tables, and the live forms run the same transforms under Structured
Streaming (``opsledger.streaming``, which also holds the streaming sinks).
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
