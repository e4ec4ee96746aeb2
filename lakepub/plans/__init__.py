"""Feature jobs that read from the lake and commit snapshots."""
