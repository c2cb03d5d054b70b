"""Exceptions raised by quarterbook jobs."""


class QuarterbookError(Exception):
    """Base class for quarterbook exceptions."""


class MissingInputError(QuarterbookError):
    """A required table or column is missing, or the input has no usable rows."""


class ConstraintError(QuarterbookError):
    """Rows violate a constraint of the target table; nothing was written."""


class ConcurrentWriteError(QuarterbookError):
    """Another writer modified the table before this write could be committed."""
