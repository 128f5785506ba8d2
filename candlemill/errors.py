"""Exceptions raised by jobs, and the Spark exception types that signal a failed read or write."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_FAILURES = (PySparkException, Py4JJavaError)


class CandlemillError(Exception):
    """Base class for expected job failures. The message fully describes the cause."""


class InvalidOptionError(CandlemillError, ValueError):
    """A setting or option has an invalid value."""


class MissingTableError(CandlemillError):
    """A table was not found in the warehouse or the source folder."""


class MissingColumnsError(CandlemillError):
    """An input is missing required columns."""


class NotEnoughDataError(CandlemillError):
    """An input is empty or too small for training."""


class MissingModelError(CandlemillError):
    """No saved model matches the request."""


def summarize_error(error: BaseException) -> str:
    """Return the first line of the error message without Spark's stack trace, or the type name if it is empty."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
