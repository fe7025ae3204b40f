"""Exceptions for problems with job inputs and outputs."""


class DoorplateError(Exception):
    """Base class for data and directory errors that the user can fix."""


class MissingInputError(DoorplateError, FileNotFoundError):
    """A required table, directory or upstream output does not exist."""


class CorruptSupplyError(DoorplateError, ValueError):
    """A checksum mismatch, unreadable archive or malformed line was found in strict mode."""


class ReconciliationError(DoorplateError, ValueError):
    """The rows read back from a written table do not reconcile with the input lines."""


class OutputConflictError(DoorplateError, ValueError):
    """The existing output cannot be resumed or overwritten as requested."""


class ConvergenceError(DoorplateError, ArithmeticError):
    """A model did not converge within tolerance, so its results would be unreliable."""
