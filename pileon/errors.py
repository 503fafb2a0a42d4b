"""Exceptions for expected job failures."""


class PileonError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SettingsError(PileonError, ValueError):
    """A setting or argument is missing, unknown or out of range."""


class MissingTableError(PileonError):
    """An input path or a stored table does not exist."""


class MissingColumnsError(PileonError):
    """A table is missing required columns."""


class DataCheckError(PileonError):
    """A data quality check enabled by the caller failed."""


class StoreConflictError(PileonError):
    """A write would overwrite data that must be retained."""
