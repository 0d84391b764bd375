"""Queries that build and publish all outputs from the stored event log.

Without a ``layout``, they publish to isolated schemas so that existing tables are never overwritten.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.config import DEFAULT_RULES, Batch, CatalogLayout, Rules
from touchline.operators.core.relational import union_all
from touchline.plans import publishing, stages
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lookups import Lookups
from touchline.sources.catalog import Catalog, count_rows_per_object
from touchline.sources.outputs import OutputFolder
from touchline.sources.releases import ReleaseStore
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table, read_tables


def _build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rules: Rules,
    layout: CatalogLayout | None,
) -> tuple[OutputFolder, Catalog]:
    inputs = {
        name: read_table(spark, data_dir, name)
        for name in ("event_log", "ingestion_runs")
    }
    outputs = OutputFolder(spark, output_dir, inputs)
    stages.build_from_log(outputs, rules)
    return outputs, Catalog(
        spark, layout or publishing.isolated_catalog_layout(outputs)
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: CatalogLayout | None = None,
) -> DataFrame:
    """Publish twelve tables and three views regardless of check results, and list them with their row counts."""
    outputs, catalog = _build(spark, data_dir, output_dir, rules, layout)
    publishing.publish(outputs, catalog)
    return catalog.inventory()


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: CatalogLayout | None = None,
) -> DataFrame:
    """Publish only if every check passes, and return the decision with the failed checks and the row counts."""
    return publishing.publish_if_passed(
        *_build(spark, data_dir, output_dir, rules, layout)
    )


def serving_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: CatalogLayout | None = None,
) -> DataFrame:
    """Publish the outputs and return the summary metrics that an application reads from them."""
    outputs, catalog = _build(spark, data_dir, output_dir, rules, layout)
    publishing.publish(outputs, catalog)
    return Lookups(catalog).summary().drop("finished_group_stage_matches_used")


def release_switch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate an interrupted publish in a new location and return the row counts a new reader sees after each phase.

    Phase 1 publishes the build as of ``cutoff``. Phase 2 stages the build of the full log without switching the
    current release. Phase 3 reruns that publish to completion. Use this to validate a new storage backend.
    """
    root = OutputFolder(spark, output_dir).path(f"drill-{Batch.now().stamp}")
    event_log, ingestion_runs = read_tables(
        spark, data_dir, "event_log", "ingestion_runs"
    )
    cutoff_inputs = {
        "event_log": event_log.filter(col("ingestion_timestamp") < cutoff),
        "ingestion_runs": ingestion_runs.filter(col("started_at") < cutoff),
    }
    cutoff_build = OutputFolder(spark, f"{root}/earlier", cutoff_inputs)
    full_build = OutputFolder(
        spark,
        f"{root}/later",
        {"event_log": event_log, "ingestion_runs": ingestion_runs},
    )
    run_concurrently(
        spark,
        *[
            partial(stages.build_from_log, build, rules)
            for build in (cutoff_build, full_build)
        ],
    )

    layout = publishing.isolated_catalog_layout(OutputFolder(spark, root))
    phase_counts = []
    for step, build in (
        (publishing.publish, cutoff_build),
        (publishing.stage, full_build),
        (publishing.publish, full_build),
    ):
        step(build, Catalog(spark, layout))
        release = ReleaseStore(spark, layout.location).current()
        phase = lit(len(phase_counts) + 1).alias("phase")
        release_no = lit(release.record.number).alias("release_no")
        phase_counts.append(
            materialize(
                count_rows_per_object(release.read).select(
                    phase, "object_name", release_no, "row_count"
                )
            )
        )
    return union_all(phase_counts)
