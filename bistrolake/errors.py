"""Exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """A table failed a data quality check that downstream steps rely on."""


class InvalidInputError(ValueError):
    """A parameter, an override or a model input is invalid."""
