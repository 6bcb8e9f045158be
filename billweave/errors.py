"""Exceptions with actionable messages for operators. Invalid row values raise Spark errors instead."""


class BillweaveError(Exception):
    """Base class for errors that abort a job."""


class SetupError(BillweaveError):
    """A required setting is missing."""


class MissingTableError(BillweaveError):
    """A table has not been published yet."""


class ConcurrentRunError(BillweaveError):
    """Another run is working on the same tables."""


class LateSnapshotError(BillweaveError):
    """A snapshot arrived out of order, and the later snapshots are no longer available to replay."""


class ExportError(BillweaveError):
    """An export file cannot be loaded."""
