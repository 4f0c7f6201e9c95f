"""Structured Streaming versions of the jobs: topic or file sources,
checkpointed sinks and stateful per-server processors."""
