SELECT * FROM {resolved_ballots}
