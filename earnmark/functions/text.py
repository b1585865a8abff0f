"""Parse dates and integers from raw strings.

Spark's casts are too lenient for a payment system (``2024-01`` as a date, tabs around a number)
yet reject formats that partners send (slashes in dates), so a regex validates the input first.
Unparseable text returns null, regardless of the session's ANSI setting.
"""

_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(?:[ T]|\z)"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def read_date(text: str) -> str:
    """Parse a year-month-day date separated by ``-`` or ``/``, ignoring any trailing time."""
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast(replace({text}, '/', '-') AS date), NULL)"


def read_integer(text: str) -> str:
    """Parse a 32-bit integer, allowing an optional sign and surrounding spaces."""
    # Most values are one byte long and safe to cast without the regex, which halves parsing time.
    is_candidate = f"octet_length({text}) = 1 OR {text} RLIKE r'{_INTEGER_PATTERN}'"
    return f"if({is_candidate}, try_cast({text} AS int), NULL)"


def date_of_file(file_name: str) -> str:
    """Parse the date from a file name, used as the fallback for rows with a missing date."""
    return read_date(f"replace({file_name}, '.csv')")
