"""Exceptions that callers are expected to handle."""


class DataQualityError(RuntimeError):
    """The data failed an enforced data quality check."""


class DuplicateRowsError(DataQualityError):
    """A key that must be unique occurs more than once."""


class MissingQuoteError(DataQualityError):
    """An instrument has no valid closing price on a requested date."""
