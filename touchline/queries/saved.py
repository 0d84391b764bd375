"""Example calls of the parameterized queries with preset arguments. Each takes only ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import SOURCE_FILE_NAMES, SourceLayout
from touchline.plans.lookups import FILTER_COLUMNS
from touchline.queries import feeds, serving


def standings_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group A standings for all 2024 tournaments, passing the year as a spreadsheet might export it."""
    return serving.standings_listing(
        spark, data_dir, competition_year=" 2024.0 ", group_id="A"
    )


def match_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished matches of the first host team."""
    return serving.match_listing(spark, data_dir, team_id="ORV0", status="FINISHED")


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of the rehearsal match, ``M-0``."""
    return serving.match_detail(spark, data_dir, match_id="M-0")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return options for the default filter columns plus ``referee``, which no source provides yet."""
    return serving.filter_options(spark, data_dir, columns=(*FILTER_COLUMNS, "referee"))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the landing zone, accepting only the file names that the sources publish."""
    return feeds.landed_file_audit(
        spark, data_dir, sources=SourceLayout(file_names=SOURCE_FILE_NAMES)
    )
