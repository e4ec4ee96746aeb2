"""Datasets in shared storage: snapshot queues, versioned directories and bucket objects."""
