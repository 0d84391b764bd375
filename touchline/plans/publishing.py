"""Publish build outputs to the catalog, with or without the quality gate."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from touchline.config import CatalogLayout
from touchline.errors import QualityGateError
from touchline.operators.quality.report import explode_report_checks
from touchline.sources.catalog import TABLE_LAYERS, VIEWS, Catalog
from touchline.sources.outputs import OutputFolder
from touchline.sources.releases import OVERWRITE, ReleaseManifest

_ROW_COUNT_TABLES = {
    "event_log_rows": "event_log",
    "dim_team_rows": "dim_team",
    "fact_match_rows": "fact_match",
    "fact_match_event_rows": "fact_match_event",
    "standings_rows": "state_group_standings",
    "contribution_rows": "source_contribution_report",
}


def isolated_catalog_layout(outputs: OutputFolder) -> CatalogLayout:
    """Return a catalog layout whose schemas are unique to the output folder and store their tables inside it."""
    root_hash = sha256(outputs.root.encode()).hexdigest()[:12]
    return CatalogLayout(
        schema_prefix=f"touchline_{root_hash}_", location=outputs.path("published")
    )


def stage(
    outputs: OutputFolder, catalog: Catalog, mode: str = OVERWRITE
) -> ReleaseManifest:
    """Stage a copy of the twelve build outputs as the next release. It is not current until ``publish`` runs."""
    return catalog.releases.stage(outputs, list(TABLE_LAYERS), VIEWS, mode)


def publish(outputs: OutputFolder, catalog: Catalog, mode: str = OVERWRITE) -> None:
    """Publish the twelve build outputs and the three views as the current release, regardless of quality results.

    Nothing is modified unless all twelve outputs are ready. They are copied, so the next build cannot affect readers.
    In ``append`` mode, each output is appended to its table. An interrupted publish can be completed by rerunning it.
    """
    catalog.releases.switch(stage(outputs, catalog, mode))
    catalog.register()


def restore(catalog: Catalog, release_no: int) -> None:
    """Roll back a bad publish by making an earlier release's tables current again."""
    catalog.releases.restore(release_no)
    catalog.register()


def publish_if_passed(outputs: OutputFolder, catalog: Catalog) -> DataFrame:
    """Publish a build only if its saved quality report passed. Return one row with the decision and check results."""
    report = outputs.read("quality_report")
    passed = report.select("status").first().status == "passed"
    if passed:
        publish(outputs, catalog)
    return report.select(
        "status",
        "summary.*",
        expr(
            "filter(checks, verdict -> NOT verdict.passed).check_name AS failed_names"
        ),
        *[
            col("row_counts")[table].alias(column_name)
            for column_name, table in _ROW_COUNT_TABLES.items()
        ],
        lit(passed).alias("published"),
    )


def require_quality_passed(outputs: OutputFolder) -> None:
    """Raise ``QualityGateError`` with the details of each failed check, if the saved quality report has any."""
    failed_checks = (
        explode_report_checks(outputs.read("quality_report"))
        .filter("NOT passed")
        .collect()
    )
    if failed_checks:
        details = "".join(
            f"\n  {check.check_name}: {check.detail}" for check in failed_checks
        )
        raise QualityGateError(
            f"{len(failed_checks)} of the quality checks failed:{details}"
        )
