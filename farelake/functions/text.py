"""Text standardisation. Trimming removes only spaces, so quality rules can still detect tabs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, initcap, lower, trim, upper


def title_case(column: Column | str) -> Column:
    """Trim and convert to title case. Words are delimited by spaces, not hyphens or apostrophes."""
    return initcap(trim(column))


def upper_case(column: Column | str) -> Column:
    """Trim and convert to uppercase."""
    return upper(trim(column))


def lower_case(column: Column | str) -> Column:
    """Trim and convert to lowercase."""
    return lower(trim(column))


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last names, separated by a space."""
    return concat_ws(" ", first_name_col, last_name_col)
