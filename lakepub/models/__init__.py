"""Learned features, fitted with Spark MLlib."""
