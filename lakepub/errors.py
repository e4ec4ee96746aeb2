"""Exceptions that jobs raise explicitly, before making any changes visible to readers."""


class JobError(Exception):
    """Base class for lakepub exceptions."""


class InvalidJobError(JobError):
    """A job was started with invalid arguments."""


class SchemaMismatchError(JobError):
    """A required column is missing or has an incompatible type."""


class NullKeyError(JobError):
    """A row to be written to a keyed table has a null in a key column."""


class NoCommittedSnapshotError(JobError):
    """A queue contains no snapshot with a commit marker."""


class MissingTableError(JobError):
    """A table was read before its first commit."""


class ConcurrentUpdateError(JobError):
    """An alias's pointer was modified concurrently by another job."""
