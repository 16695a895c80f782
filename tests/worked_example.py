"""A small synthetic election dataset with manually calculated expected reports."""

from datetime import date, datetime

TODAY = date(2026, 3, 13)


def make_march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2026."""
    return datetime(2026, 3, day, hour, minute)


BALLOTS = [
    # Deduplication ranks by status priority, then by latest receipt time.
    ("v01", "Spring", "Marked", make_march_datetime(10, 9), "False", "ALDER CO", "P1"),
    (
        "v01",
        "Spring",
        "On Machine",
        make_march_datetime(12, 10),
        "False",
        "ALDER CO",
        "P1",
    ),
    (
        "v02",
        "Spring",
        "Pre-Processed",
        make_march_datetime(1, 8),
        "True",
        "ALDER CO",
        "P1",
    ),
    (
        "v02",
        "Spring",
        "Pre-Processed",
        make_march_datetime(4, 8),
        "True",
        "ALDER CO",
        "P1",
    ),
    # In-person ballots; v04 has a null receipt time, so it does not count as voted.
    (
        "v03",
        "Spring",
        "On Machine",
        make_march_datetime(6, 0),
        "False",
        "ALDER CO",
        "P2",
    ),
    ("v04", "Spring", "On Machine", None, "False", "ALDER CO", "P2"),
    # Unreturned ballots count as outstanding only if the ongoing flag is set (v05, not v06).
    # v07 was received but does not count as voted.
    ("v05", "Spring", "Issued", None, "True", "ALDER CO", "P1"),
    ("v06", "Spring", "Issued", None, "False", "BIRCH CITY", "P1"),
    (
        "v07",
        "Spring",
        "Unmarked",
        make_march_datetime(9, 12),
        "True",
        "BIRCH CITY",
        "P1",
    ),
    # Both are filtered out, but v08 still determines the active election.
    ("v08", "Spring", "Deleted", make_march_datetime(20, 12), "True", "ALDER CO", "P1"),
    ("v09", "Spring", None, None, "True", "ALDER CO", "P1"),
    # No match in the voter table; only v10 gets a county from the locality crosswalk.
    (
        "v10",
        "Spring",
        "Marked",
        make_march_datetime(10, 23, 59),
        "False",
        "BIRCH CITY",
        "P1",
    ),
    (
        "v11",
        "Spring",
        "On Machine",
        make_march_datetime(7, 11),
        "False",
        "NOWHERE",
        "P7",
    ),
    # Received today: included in the summary but excluded from the daily trend.
    (
        "v12",
        "Spring",
        "Marked",
        make_march_datetime(13, 0),
        "False",
        "BIRCH CITY",
        "P1",
    ),
    # The record with a null receipt time ranks first and counts as both mail and outstanding.
    ("v13", "Spring", "Marked", None, "True", "ALDER CO", "P1"),
    (
        "v13",
        "Spring",
        "On Machine",
        make_march_datetime(9, 15),
        "True",
        "ALDER CO",
        "P1",
    ),
    # County and precinct from different sources (v14), void record (v15), unknown party code (v17).
    (
        "v14",
        "Spring",
        "On Machine",
        make_march_datetime(7, 16),
        "False",
        "BIRCH CITY",
        "P1",
    ),
    ("v15", "Spring", "Not Issued", None, "True", "ALDER CO", "P1"),
    ("v17", "Spring", "Marked", make_march_datetime(10, 13), "False", "ALDER CO", "P2"),
    # Records with a null voter ID are deduplicated as a single voter.
    (None, "Spring", "Issued", None, "True", "BIRCH CITY", "P1"),
    (None, "Spring", "Issued", None, "True", "BIRCH CITY", "P1"),
    # Records with a different or null election.
    ("v01", "Autumn", "Marked", make_march_datetime(15, 9), "False", "ALDER CO", "P1"),
    ("v16", None, "Marked", datetime(2026, 4, 1, 9), "False", "ALDER CO", "P1"),
]
VOTERS = [
    ("v01", 101, "Alder", "P1", "sd", 10.0),
    ("v02", 102, "Alder", "P1", "sr", 90.0),
    ("v03", 103, "Alder", "P2", "nd", 50.0),
    ("v04", 104, "Alder", "P2", "ld", None),
    ("v05", 105, "Birch", "P1", "U", 49.9),
    ("v06", 106, "Birch", "P1", "sd", 80.0),
    ("v07", None, "Birch", "P1", None, 70.0),
    ("v12", 112, "Birch", "P1", "I", None),
    ("v13", 113, "Alder", "P1", "ld", 60.0),
    ("v14", 114, None, "P9", "lr", 20.0),
    ("v17", 117, "Alder", "P2", "x", 99.0),
    ("v99", 199, "Cedar", "P1", "sd", 90.0),
]
LOCALITIES = [("ALDER CO", "Alder"), ("BIRCH CITY", "Birch")]
INPUT_TABLES = {"ballots": BALLOTS, "voters": VOTERS, "localities": LOCALITIES}

EXPECTED_PRECINCT_ROWS = [
    (None, "P7", 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ("Alder", "P1", 3, 1, 1, 0, 0, 3, 0, 0, 2, 1, 1, 0, 0, 2, 1),
    ("Alder", "P2", 3, 1, 0, 1, 2, 1, 2, 0, 0, 0, 0, 0, 0, 2, 0),
    ("Birch", "P1", 3, 0, 0, 2, 0, 2, 0, 0, 0, 0, 0, 1, 1, 2, 2),
    ("Birch", "P9", 1, 0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0),
]
EXPECTED_COUNTY_ROWS = [
    ("Alder", 6, 2, 1, 1, 2, 4, 2, 0, 2, 1, 1, 0, 0, 4, 1),
    ("Birch", 4, 0, 1, 2, 1, 2, 0, 1, 0, 0, 0, 1, 1, 3, 2),
]
EXPECTED_SUMMARY_ROW = (10, 2, 2, 4, 4, 6, 2, 1, 2, 1, 1, 1, 1, 8, 3, 2, 5)
EXPECTED_DAILY_ROWS = [
    ("2026-03-06", "Friday", 2, 1, 1, 0, 0, 1, 0, 1, 0, 2, 1, 1, 1, 0, 0, 0, 1, 0),
    ("2026-03-07", "Saturday", 2, 2, 0, 1, 1, 0, 0, 0, 0, 4, 3, 1, 1, 1, 1, 0, 1, 0),
    ("2026-03-10", "Tuesday", 3, 0, 0, 0, 0, 3, 1, 0, 2, 7, 3, 4, 1, 1, 1, 1, 1, 2),
]
