"""Exception types that callers can catch and handle individually."""


class TouchlineError(Exception):
    """Base class for all touchline errors."""


class ConfigurationError(TouchlineError):
    """A setting is missing or invalid."""


class SourceError(TouchlineError):
    """A required input file is missing or has an unexpected structure."""


class OutputNotReady(TouchlineError):
    """An output was read before a job had finished writing or publishing it."""


class ReleaseConflict(TouchlineError):
    """The release number, or a name the release needs, is already in use."""


class TaskOrderError(TouchlineError):
    """A workflow task was started before its upstream task had completed."""


class QualityGateError(TouchlineError):
    """At least one data-quality check failed."""
