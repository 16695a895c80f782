"""Default dates for job parameters.

Jobs never read the wall clock, so their results are reproducible. The CLI overrides `NOW` and
`TODAY` with the current time.
"""

from datetime import date, datetime

# First day of early voting and election day of the spring 2026 election.
START_DATE = date(2026, 3, 6)
ELECTION_DAY = date(2026, 4, 21)

NOW = datetime(2026, 4, 25, 7, 0)
TODAY = NOW.date()
