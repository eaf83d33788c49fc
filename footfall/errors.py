"""Validation errors that jobs raise before modifying any stored table."""


class DataError(Exception):
    """The input violates a validation rule that the job was asked to enforce."""


class ConstraintError(DataError):
    """A required-column, unique-key or foreign-key constraint is violated."""


class IncompleteLoadError(Exception):
    """A job tried to read stored data that has not finished loading."""


class IncompleteFetchError(DataError):
    """Part of the requested time range is not covered by a successful fetch."""
