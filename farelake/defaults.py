"""Default arguments for the predefined queries. Callers can override them."""

from datetime import date, datetime, time

RUN_ID = "manual-run"

# Time of the daily extract, in UTC.
LOAD_TIME = time(1, 0)

# Date and timestamp of the latest load.
RUN_DATE = date(2026, 10, 1)
AS_OF = datetime.combine(RUN_DATE, LOAD_TIME)

# Incremental queries run an initial load up to this date, then apply the later loads.
BASELINE_DATE = date(2026, 7, 1)

# Earliest valid trip date.
FIRST_BUSINESS_DAY = date(2015, 1, 1)

# Quality scores below this percentage raise an alert.
QUALITY_THRESHOLD = 95
