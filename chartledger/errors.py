"""Exceptions that abort a job."""


class ChartLedgerError(Exception):
    """Base class of the errors raised by this library."""


class InvalidInputError(ChartLedgerError):
    """A strict load found an invalid response or list element that a non-strict load would quarantine."""


class OutOfOrderLoadError(ChartLedgerError):
    """A date is earlier than one that is already loaded, so loading it would break the version history."""


class IncompleteDayError(ChartLedgerError):
    """A day is still being fetched or has failed requests, so missing data is indistinguishable from chart exits."""


class ConcurrentWriteError(ChartLedgerError):
    """Another job published to the warehouse while this one was writing."""


class UnmanagedFolderError(ChartLedgerError):
    """A folder contains files that this library did not write and that a rerun might overwrite."""


class SchemaMismatchError(ChartLedgerError):
    """A DataFrame's columns do not match the schema of the target table."""


class IncompleteCopyError(ChartLedgerError):
    """A copy does not contain exactly the same rows as its source."""
