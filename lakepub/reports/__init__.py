"""Operational reports on the lake, snapshot queues and served features."""
