"""Apache Spark pipelines that turn raw football tournament feeds into an event log, standings, marts and forecasts."""

from touchline.config import Batch, CatalogLayout, Rules, Settings, SourceLayout

__all__ = ["Batch", "CatalogLayout", "Rules", "Settings", "SourceLayout"]
