"""Schema definitions for the input tables and the output tables published by the batch jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import DOWNLOAD_TIERS
from tagshelf.operators.ranking import first_per_group


class SchemaMismatchError(ValueError):
    """Raised when a table is missing a required column or a column has the wrong type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark SQL types, key and partition column.

    Attributes:
        optional: Columns that may be missing from the input, in which case they are filled with nulls.
        combine: For a table stored as an append-only changelog, merges the changes into one row per key.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    optional: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins and unions with it."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their declared types."""
        missing_optional = set(self.optional) - {
            column.lower() for column in df.columns
        }
        exprs = {
            column: "NULL" if column in missing_optional else f"`{column}`"
            for column in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def check(self, actual_types: dict[str, str]) -> None:
        """Raise ``SchemaMismatchError`` if a required column is missing or a declared column has the wrong type."""
        errors = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column, dtype if column in self.optional else None)
            != dtype
        ]
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")


# Column names for the funnel steps in the tracking table, the seven-day counters and the report totals.
FUNNEL_STEPS = ("impression", "detail", "market", "install", "samedayuninstall")
COUNTER_COLUMNS = (
    "impression_7d",
    "detail_7d",
    "market_7d",
    "install_7d",
    "uninstall_7d",
)
TOTAL_COLUMNS = ("impressions", "details", "markets", "installs", "uninstalls")

# Maps each download tier to the column holding the day an app was first seen in that tier.
TIER_DAY_COLUMNS = {tier: f"day_{tier}" for tier in DOWNLOAD_TIERS}

APPS = Table(
    "apps",
    {
        "id": "bigint",
        "packagename": "string",
        "apptype": "string",
        "category": "string",
        "internalrating": "decimal(6,3)",
        "rating": "decimal(6,3)",
        "size": "bigint",
        "price": "decimal(10,2)",
        "downloadcounttext": "string",
        "status": "int",
    },
    key=("id",),
)

LINKS = Table(
    "tlink",
    {
        "target_id": "bigint",
        "node_id": "bigint",
        "update_date": "timestamp_ntz",
        "updated_by": "string",
        "loaded_day": "int",
    },
    optional=("loaded_day",),
)

TRACKING = Table(
    "tracking",
    {
        "app": "string",
        "day": "int",
        **dict.fromkeys(FUNNEL_STEPS, "bigint"),
        "loaded_day": "int",
    },
    partition_by="day",
    optional=("loaded_day",),
)

DOWNLOAD_COUNTS = Table(
    "download_counts",
    {"server_day": "int", "package_name": "string", "downloads": "bigint"},
    partition_by="server_day",
)

PUBLICATIONS = Table(
    "publications", {"package_name": "string", "publication_date": "date"}
)

QUEUE = Table(
    "editor_tag_queue",
    {"package_name": "string", "sheet": "string", "added_on": "string"},
)

SHEET_EXPORTS = Table(
    "sheet_exports",
    {"export_id": "bigint", "worklist": "string", "content": "string"},
    key=("export_id",),
)

INPUT_TABLES = (
    APPS,
    LINKS,
    TRACKING,
    DOWNLOAD_COUNTS,
    PUBLICATIONS,
    QUEUE,
    SHEET_EXPORTS,
)

# The columns of editor_tags that are known on the tag day. The rest are backfilled later.
TAG_DAY_COLUMNS = {
    "server_day": "int",
    "date": "date",
    "weekday": "string",
    "in_playstore": "int",
    "app_type": "string",
    "package_name": "string",
    "play_category": "string",
    "internal_rating": "decimal(3,1)",
    "play_rating": "decimal(3,1)",
    "size": "bigint",
    "price": "decimal(10,2)",
    "min_downloads": "bigint",
    "number_of_tags": "bigint",
    "tagged_by": "string",
}

EDITOR_TAGS = Table(
    "editor_tags",
    {
        **TAG_DAY_COLUMNS,
        **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
        "pie": "int",
        "hot": "int",
        "publication_date": "date",
    },
    key=("package_name",),
)

# Tagged packages as maintained by the streaming job. New links only add to a day's tags, so each package is
# deduplicated by earliest day, with ties broken by lowest app ID, highest tag count and then editor name.
LIVE_EDITOR_TAGS = Table(
    "live_editor_tags",
    {**TAG_DAY_COLUMNS, "app_id": "bigint", "week_start": "date"},
    key=("package_name",),
    partition_by="week_start",
    combine=lambda df: first_per_group(
        df,
        ["package_name"],
        ["server_day", "app_id", df["number_of_tags"].desc(), "tagged_by"],
    ),
)

EDITOR_TAG_REPORT = Table(
    "editor_tag_report",
    {
        "server_day": "int",
        "date": "date",
        "weekday": "string",
        "tagged_by": "string",
        "total_tags": "bigint",
        "apps_tagged": "bigint",
        "games_tagged": "bigint",
        "rating_1to6": "bigint",
        "rating_7to8": "bigint",
        "rating_9to10": "bigint",
    },
    key=("server_day", "tagged_by"),
)

SEGMENT_METRICS = Table(
    "segment_metrics",
    {
        "server_day": "int",
        "date": "date",
        "tag_segment": "string",
        "avg_rating": "double",
        "tag_count": "bigint",
        "impression_7d": "bigint",
        "install_7d": "bigint",
    },
    key=("server_day", "tag_segment"),
)

DOWNLOAD_TRENDS = Table(
    "download_trends",
    {"package_name": "string", **dict.fromkeys(TIER_DAY_COLUMNS.values(), "int")},
    key=("package_name",),
)

RESULT_TABLES = (EDITOR_TAGS, EDITOR_TAG_REPORT, SEGMENT_METRICS, DOWNLOAD_TRENDS)
