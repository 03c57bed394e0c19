"""Structured Streaming versions of the jobs, for a feed whose files arrive over time."""
