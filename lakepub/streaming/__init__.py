"""Structured Streaming versions of the jobs, for data lakes where files arrive continuously."""
