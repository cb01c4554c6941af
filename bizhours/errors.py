"""Exceptions raised in strict mode."""


class InvalidInputError(ValueError):
    """Raised when the input fails validation and the caller has requested strict mode."""
