"""Default reporting period for jobs that are not given explicit dates.

Jobs that report on a period never read the system clock, so their results are reproducible.
"""

from datetime import datetime, timedelta

# The initial run covers the master loads; the closing run adds all later incremental loads.
INITIAL_RUN = datetime(2026, 2, 15)
INTERIM_REVIEW = datetime(2026, 3, 10)
CLOSING_RUN = datetime(2026, 4, 1)

# Reference date for calculating ages and cohorts.
AS_OF = CLOSING_RUN.date()

# Report time for files that landed after the closing run.
LOAD_REPORT = CLOSING_RUN + timedelta(days=4)
