"""Helpers for distinguishing user expression errors from infrastructure failures."""

from pyspark import errors

# Errors that a grouping clause or a model can raise. Lost executors and unreadable files raise
# other types, so they fail the job instead of being attributed to the expression.
EXPRESSION_ERRORS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.PythonException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without Spark's query plan or stack trace."""
    return str(error).strip().partition("\n")[0]
