"""Small input tables covering edge cases. All IDs, names and export lines are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from earlytally.schemas import INPUT_SCHEMAS

HOT_ID = "000000000"
IDS = [f"{i * 7919:09d}" for i in range(1, 61)]
EDGE_CASE_IDS = [None, "", "PENDING", "7919", " 000015838 ", "0023757", "23757 "]
ELECTIONS = ["Spring"] * 3 + ["SPRING", "Governor's: 3/4", "Autumn", "Winter", "", None]
STATUSES = [
    "Marked",
    "Pre-Processed",
    "On Machine",
    "Unmarked",
    "Issued",
    "Issued",
    "Issued",
]
EDGE_CASE_STATUSES = ["Deleted", "Not Issued", None, "MARKED", "Deleted ", "Late", ""]
FLAGS = ["True", "True", "True", "False", "true", "True ", "", None]
COUNTIES = [
    "Brelamoor",
    "Brelamoor",
    "BRELAMOOR",
    "Peñavorn",
    "O'Tarvley",
    "Orm (City)",
    "",
    None,
]
PRECINCTS = [
    "School",
    "1_1",
    "101",
    "Café",
    'Old "Mill" {\n},\\ ]',
    "😀" * 300,
    "\uffee",
    "",
    None,
]
OFFICES = [
    "BRELAMOOR CO",
    "BRELAMOOR CO",
    "PEÑAVORN CO",
    "ORM CITY",
    "TWICE",
    "NO COUNTY",
]
EDGE_CASE_OFFICES = [
    " brelamoor co ",
    "PENAVORN C",
    "ORM CTY",
    "ELSEWHERE",
    "a",
    "",
    None,
]
PARTY_CODES = ["sd", "ld", "sr", "lr", "nd", "U", "I", "u", "SD ", "", None]
SCORES = [0.0, 29.9, 30.0, 49.9, 50.0, 70.0, 100.0, -1.0, 999.0, float("nan"), None]

LOCALITIES = [
    ("BRELAMOOR CO", "Brelamoor"),
    ("PEÑAVORN CO", "Peñavorn"),
    ("ORM CITY", "Orm (City)"),
    ("ORM CITY", "Orm"),
    ("TWICE", "O'Tarvley"),
    ("TWICE", "O'Tarvley"),
    ("NO COUNTY", None),
    ("ab", ""),
    (None, "Nowhere"),
]
CALENDAR = [
    ("Spring", date(2026, 3, 6), date(2026, 4, 21)),
    ("Autumn", date(2026, 2, 1), date(2026, 3, 25)),
    ("Governor's: 3/4", date(2026, 3, 10), date(2026, 3, 25)),
    ("Unused", date(2025, 1, 1), date(2025, 2, 1)),
]
EXPORT_LINES = [
    "",
    "\ufeff\r",
    "\ufeffIDENTIFICATION_NUMBER,ELECTION_NAME",
    "1,Spring,Marked,2026-03-08 02:30:00,TRUE,ORM CITY,101\r",
    '"2","A, b/c","","2024-02-29","0","say ""hi""",x"y\\',
    "3,spring,Issued,,yes, padded ,",
    ",,,,,,",
    "4,Spring,Marked,2023-02-29,True,ORM CITY,101",
    "5,Spring,Marked,2023-2-3,True,ORM CITY,101",
    "6,Spring,Marked,2023-02-03 24:00:00,True,ORM CITY,101",
    '7,"Spring,Marked,,True,ORM CITY,101',
    '8,"Spring"x,Marked,,True,ORM CITY,101',
    "9,Spring,Marked,,True,ORM CITY",
    "10,Spring,Marked,,True,ORM CITY,101,extra",
    '11,Spring,Marked,,1,ORM CITY,"two\nlines"',
]


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write one Parquet file per table and return the data directory path."""
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def append_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Atomically add a part file to a table directory, simulating an upstream feed."""
    table_dir = folder / f"{table_name}.parquet"
    write_table(table_dir / "_landing", table_name, rows)
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*')))}.parquet"
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all inputs with low cardinality to force ties, duplicates, nulls and hot keys."""
    rng = random.Random(seed)

    def sample_value(common_values: Sequence, edge_cases: Sequence):
        return rng.choice(common_values if rng.random() < 0.8 else edge_cases)

    def random_timestamp() -> datetime:
        day_offset = rng.choice([*range(-12, 56, 2), 2, 21, 26, 49, 50])
        return datetime(2026, 3, 6) + timedelta(
            days=day_offset, hours=rng.choice([0, 2.5, 7, 23.999])
        )

    def random_voter_id() -> str | None:
        return HOT_ID if rng.random() < 0.25 else sample_value(IDS, EDGE_CASE_IDS)

    def make_ballot() -> tuple:
        status = sample_value(STATUSES, EDGE_CASE_STATUSES)
        received_at = sample_value([random_timestamp()], [None, datetime(1900, 1, 1)])
        if status == "Issued":
            received_at = sample_value([None], [received_at])
        location = (sample_value(OFFICES, EDGE_CASE_OFFICES), rng.choice(PRECINCTS))
        return (
            random_voter_id(),
            rng.choice(ELECTIONS),
            status,
            received_at,
            rng.choice(FLAGS),
            *location,
        )

    def make_voter() -> tuple:
        attributes = map(rng.choice, (COUNTIES, PRECINCTS, PARTY_CODES, SCORES))
        return (random_voter_id(), sample_value(range(120), [None]), *attributes)

    def make_change(change_id: int) -> tuple:
        changed_at = random_timestamp()
        arrived_at = changed_at + timedelta(hours=rng.choice([0, 24, 25, 900]))
        record_id = 0 if rng.random() < 0.25 else rng.randrange(200)
        return (
            change_id,
            record_id,
            rng.choice("IIUUUXD"),
            changed_at,
            arrived_at,
            *make_ballot(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    # Although deleted, this ballot has the latest receipt date, making Spring the active election.
    latest_ballot = (
        IDS[0],
        "Spring",
        "Deleted",
        datetime(2026, 7, 1),
        None,
        None,
        None,
    )
    snapshot_rows = [(n, *make_ballot()) for n in (1, 3, 4, 5, 6, 7) for _ in range(90)]
    snapshot_rows += [(n, *latest_ballot) for n in (4, 6)] + [
        (2, IDS[0], None, "Marked", *[None] * 4)
    ]
    snapshot_rows += [(6, *row[1:]) for row in snapshot_rows if row[0] == 4][::2]
    snapshot_times = {
        n: datetime(2026, 3, 1, 6, 5) + timedelta(weeks=n) for n in (1, 2, 3, 4, 6)
    }
    numbered_lines = enumerate(EXPORT_LINES * 2)
    return {
        "ballots": with_duplicates(
            [latest_ballot, *(make_ballot() for _ in range(500))]
        ),
        "voters": with_duplicates([make_voter() for _ in range(130)]),
        "localities": LOCALITIES,
        "elections": CALENDAR,
        "ballot_snapshots": with_duplicates(snapshot_rows),
        "snapshot_manifests": with_duplicates(
            [(n, taken_at, taken_at) for n, taken_at in snapshot_times.items()]
        ),
        "ballot_changes": with_duplicates(
            [make_change(change_id) for change_id in range(600)]
        ),
        "voter_updates": with_duplicates(
            [
                (update_id, rng.choice("UUUD"), random_timestamp(), *make_voter())
                for update_id in range(90)
            ]
        ),
        "ballot_lines": [
            (n, rng.choice(["a.csv", "A.csv", ""]), line) for n, line in numbered_lines
        ],
    }
