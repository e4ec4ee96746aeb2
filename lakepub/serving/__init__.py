"""Load serving tables from snapshots and switch readers between them by alias."""
