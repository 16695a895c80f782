"""Business rules for interpreting values in the ballot list and the voter file."""

from dataclasses import dataclass, replace

from earlytally.functions.text import folded_word

PARTIES = ("Dem", "Rep", "Unknown")
CHANNELS = ("InPerson", "Mail")


@dataclass(frozen=True)
class Rules:
    """Classification rules for the ballot statuses and party codes in the input tables."""

    # Ballot statuses: precedence (most resolved first), void statuses, and statuses per channel.
    status_order: tuple[str, ...] = (
        "Marked",
        "Pre-Processed",
        "On Machine",
        "Unmarked",
    )
    void_statuses: tuple[str, ...] = ("Deleted", "Not Issued")
    in_person_statuses: tuple[str, ...] = ("On Machine",)
    mail_statuses: tuple[str, ...] = ("Marked", "Pre-Processed")

    # Values of `ongoing` for voters who get a mail ballot in every election.
    ongoing_flags: tuple[str, ...] = ("True",)

    # Party codes: strong or leaning codes, and undetermined codes classified by support score.
    dem_codes: tuple[str, ...] = ("sd", "ld")
    rep_codes: tuple[str, ...] = ("sr", "lr")
    scored_codes: tuple[str, ...] = ("nd", "U", "I")
    score_cutoff: float = 50.0

    @property
    def decided_codes(self) -> tuple[str, ...]:
        """Party codes that map to a party without using the support score."""
        return self.dem_codes + self.rep_codes

    @property
    def party_codes(self) -> tuple[str, ...]:
        """All recognized party codes."""
        return self.decided_codes + self.scored_codes

    def folded(self) -> "Rules":
        """Return a copy normalized to match lowercased inputs with trailing spaces trimmed."""
        normalized_fields = {
            name: tuple(map(folded_word, value))
            for name, value in vars(self).items()
            if isinstance(value, tuple)
        }
        return replace(self, **normalized_fields)


STANDARD_RULES = Rules()
