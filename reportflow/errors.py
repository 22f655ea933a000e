"""Job exceptions and one-line error summaries for the run log."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PythonException


class UnsupportedFileError(ValueError):
    """An input file does not have an Excel workbook file name."""


class UnusableWorkbookError(ValueError):
    """A workbook cannot be decoded or contains no report table."""


class LoadError(RuntimeError):
    """A table could not be written. The message always includes the table name."""

    def __init__(self, table: str, cause: object):
        super().__init__(f"Could not load table {table}: {cause}")
        self.table = table


@contextmanager
def load_errors(table: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a ``LoadError`` for ``table``."""
    try:
        yield
    except Exception as error:
        raise LoadError(table, summarize_error(error)) from error


def summarize_error(error: BaseException) -> str:
    """Return a one-line error message, without the stack trace that Spark errors include."""
    if isinstance(error, PythonException):
        # Python worker errors arrive as a traceback with the message on the last line.
        return str(error).strip().rpartition("\n")[2]
    java_error = getattr(error, "java_exception", None)
    message = java_error.toString() if java_error is not None else str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
