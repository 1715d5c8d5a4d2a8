"""Exceptions for invalid input, so that a scheduler can distinguish it from cluster failures."""


class InputError(ValueError):
    """The data or settings are invalid for the requested operation. Not retryable."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class AmbiguousDatesError(InputError):
    """A file's dates parse equally well as day-first and month-first."""


class EmptyHistoryError(InputError):
    """No client has a purchase before the cutoff."""


class InvalidTreatmentError(InputError):
    """A treatment flag is neither 0 nor 1."""


class UnusableArmError(InputError):
    """An arm is empty or has only one outcome class, so no response model can be fitted on it."""


class StateMismatchError(InputError):
    """Persisted state was built with settings that differ from the current run's."""


class TooManyGroupsError(InputError):
    """A result expected to have one row per column, arm or category has too high a cardinality."""
