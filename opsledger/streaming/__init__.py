"""Structured Streaming forms of the jobs: file and topic sources, running
aggregates, snapshot and topic sinks, checkpointed restarts."""
