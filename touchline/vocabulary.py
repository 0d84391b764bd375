"""Data model constants: source names, event types and match statuses."""

# Source names, as stored in the event log.
LIVE_FEED = "sample"
API_FOOTBALL = "api_football"
FOOTBALL_DATA = "football_data"
SCHEDULE = "openfootball"
ARCHIVE = "archive"
PROVIDERS = (API_FOOTBALL, FOOTBALL_DATA)

# Run log step name for each provider's normalization.
NORMALIZATION_STEPS = {provider: f"{provider}_normalization" for provider in PROVIDERS}

# Match-level event types, in lifecycle order.
LIFECYCLE_TYPES = ("MATCH_SCHEDULED", "MATCH_STARTED", "MATCH_FINISHED")

# Events that happen during a match.
IN_MATCH_TYPES = (
    "MATCH_STARTED",
    "GOAL_SCORED",
    "YELLOW_CARD",
    "RED_CARD",
    "SUBSTITUTION",
    "MATCH_FINISHED",
)

# Events that jobs derive from the state of a tournament.
DERIVED_TYPES = (
    "STANDING_UPDATED",
    "TEAM_QUALIFIED",
    "TEAM_ELIMINATED",
    "BRACKET_UPDATED",
)

# All event types allowed in the event log.
EVENT_TYPES = (
    "TEAM_REGISTERED",
    "PLAYER_REGISTERED",
    "MATCH_SCHEDULED",
    *IN_MATCH_TYPES,
    *DERIVED_TYPES,
)

# The providers' status codes for each canonical status.
STATUS_CODES = {
    "FINISHED": ("FT", "AET", "PEN", "FINISHED", "MATCH FINISHED", "COMPLETED"),
    "SCHEDULED": ("NS", "TIMED", "SCHEDULED", "NOT STARTED"),
    "LIVE": ("1H", "2H", "HT", "LIVE", "IN_PLAY", "ET", "BT", "INT"),
    "POSTPONED": ("PST", "POSTPONED"),
    "CANCELLED": ("CANC", "CANCELLED", "ABD", "ABANDONED", "SUSPENDED"),
}
CANONICAL_STATUSES = (*STATUS_CODES, "UNKNOWN")

# Statuses that mark a stored match as finished.
FINISHED_STATUSES = ("FINISHED", "FT", "AET", "PEN", "COMPLETED")

# Lower-case group labels that mean "not in a group".
NO_GROUP_LABELS = ("", "none", "nan", "null", "n/a", "not applicable")


def id_prefix(provider: str, entity: str) -> str:
    """Return the prefix that namespaces a provider's numeric ids to avoid collisions, e.g. ``API_FOOTBALL_TEAM_``."""
    return f"{provider.upper()}_{entity}_"
