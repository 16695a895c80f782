"""History of the ballot list and the voter file, derived from snapshots and change logs."""
