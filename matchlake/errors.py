"""Custom exceptions raised by the jobs."""


class MissingSourceError(FileNotFoundError):
    """Raised when a required file, object or table does not exist. An empty source is never an error."""


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class RowCountError(RuntimeError):
    """Raised when a staged copy fails row count validation and is therefore not published."""
