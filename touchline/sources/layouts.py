"""Physical file layouts for the serving tables, designed to minimize the data scanned by a lookup."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

from touchline.operators.serving import filter_key, with_filter_keys

ROWS_PER_PAGE = 2_000
# ID lookups read whole row groups and sort-key lookups read whole pages, so both are smaller than the defaults.
# Adaptive Bloom filters are sized to their row group instead of taking a fixed 1 MB.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    "parquet.bloom.filter.adaptive.enabled": True,
}
# At Parquet's default false positive rate, every lookup would read 1% of the table's row groups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled": True,
    "parquet.bloom.filter.fpp": 0.0001,
}
# A row group is read by a single task regardless of the split size. Parquet's default row group size is 128 MB.
SMALL_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class TableLayout:
    """Data-skipping configuration for a table. It does not affect the table's rows or published columns.

    Attributes:
        partition_by: Partition columns, with one directory per value.
        filters: String columns that are also stored as normalized filter keys, so that equality predicates can be
            pushed down to Parquet.
        order: Columns to range-partition and sort by, so that min/max statistics prune most files.
        ids: Columns used for random point lookups. Each gets a Bloom filter per row group. Setting this also enables
            small row groups and pages.
        is_looked_up: Use small row groups and pages for lookups on a sort order that the caller applies itself.
        is_split_finely: Use small row groups to increase read parallelism.
    """

    partition_by: Sequence[str] = ()
    filters: Sequence[str] = ()
    order: Sequence[str] = ()
    ids: Sequence[str] = ()
    is_looked_up: bool = False
    is_split_finely: bool = False

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the filter keys and range-partition the rows if the layout has a sort order.

        The sort order ends with the row key, so a large tournament is spread across several files.
        """
        df = with_filter_keys(df, self.filters)
        return (
            df.repartitionByRange(*self.partition_by, *self.order) if self.order else df
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        # This sort must come last. Otherwise Spark re-sorts by the partition columns alone and the order is lost.
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by, *self.order)
            if self.order
            else df
        )
        writer = sorted_df.write.partitionBy(*self.partition_by)
        if self.is_split_finely:
            writer = writer.option("parquet.block.size", SMALL_ROW_GROUP_BYTES)
        bloom_options = {
            f"{option}#{name}": value
            for name in self.ids
            for option, value in _BLOOM_FILTER_OPTIONS.items()
        }
        return (
            writer.options(**_LOOKUP_WRITE_OPTIONS, **bloom_options)
            if self.ids or self.is_looked_up
            else writer
        )


DEFAULT_LAYOUT = TableLayout()

_YEAR_PARTITION_COLUMNS = ["competition_year"]
_TOURNAMENT, _GROUP, _TEAM = map(filter_key, ("tournament_id", "group_id", "team_id"))
_MATCH_ID_COLUMNS = ["match_id", "home_team_id", "away_team_id"]

LAYOUTS = {
    "dim_team": TableLayout(ids=["team_id"]),
    "fact_match": TableLayout(ids=_MATCH_ID_COLUMNS),
    "state_qualification_status": TableLayout(
        filters=["group_id", "team_id"], ids=[_TEAM]
    ),
    "mart_group_standings": TableLayout(
        _YEAR_PARTITION_COLUMNS,
        ["tournament_id", "group_id", "team_id"],
        order=[_TOURNAMENT, _GROUP, _TEAM],
        ids=[_TEAM],
    ),
    "mart_match_center": TableLayout(
        _YEAR_PARTITION_COLUMNS,
        ["tournament_id", "group_id", "status", "source_name"],
        order=[_TOURNAMENT, _GROUP, "match_id"],
        ids=_MATCH_ID_COLUMNS,
    ),
    "mart_team_performance": TableLayout(
        _YEAR_PARTITION_COLUMNS,
        ["tournament_id", "team_id"],
        order=[_TOURNAMENT, _TEAM],
        ids=["team_id"],
    ),
}
