"""Exceptions for user-facing job failures."""


class RoomtallyError(Exception):
    """Base class of the errors raised by this package."""


class MissingInputError(RoomtallyError):
    """A required file, table, column or database is missing."""


class InvalidLocationError(RoomtallyError):
    """A directory or table store cannot be used for the requested operation."""


class RowCountError(RoomtallyError):
    """A table's row count does not match the expected count after a load."""


class TooManyDuplicatesError(RoomtallyError):
    """Deduplication would remove more rows than the threshold allows without approval."""


class ConfigurationError(RoomtallyError):
    """The Spark session is missing a setting that the job requires on this cluster."""


class NotConvergedError(RoomtallyError, ArithmeticError):
    """An iterative fit did not converge within the maximum number of iterations."""
