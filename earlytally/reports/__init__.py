"""The core reports: returned and outstanding ballots by precinct, county, state and day."""
