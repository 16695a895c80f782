"""Models of early-vote propensity, party lean and remaining returns."""
