"""Reports on the tagging queue and on quality assurance of completed tagging."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.days import server_day_to_date, to_server_day
from tagshelf.functions.values import ratio, total, parse_date
from tagshelf.operators.ranking import first_per_group, rank_in_bands
from tagshelf.operators.typos import join_within_one_edit
from tagshelf.operators.worklists import export_records, worklist_rows
from tagshelf.sources.files import exists
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store

# Space, tab and no-break space: the whitespace left around names pasted into a spreadsheet.
_TRIM_CHARS = " \t\N{NO-BREAK SPACE}"

# Spreadsheet-compatible CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
SPREADSHEET_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SAMPLE_BAND_BITS = 10


def queue_backlog(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Count queue entries and summarize wait times by worksheet and state (tagged, unknown, delisted or waiting).

    Wait time runs from an entry's earliest parseable date to its tag day, or to the current day if it is untagged.
    """
    store = Store(spark, data, **options)
    entries = (
        store.inputs.queue.filter("package_name != ''")
        .groupBy("sheet", "package_name")
        .agg(F.min(to_server_day(parse_date(F.col("added_on")))).alias("added_day"))
    )
    entry_state = F.expr("""CASE WHEN server_day IS NOT NULL THEN 'tagged'
                WHEN delisted IS NULL THEN 'unknown'
                WHEN delisted THEN 'delisted'
                ELSE 'waiting' END AS entry_state""")
    return (
        entries.join(
            store.tags.select("package_name", "server_day"), "package_name", "left"
        )
        .join(store.packages.select("package_name", "delisted"), "package_name", "left")
        .withColumn(
            "wait",
            F.expr(f"coalesce(server_day, {store.rules.current_day}) - added_day"),
        )
        .groupBy("sheet", entry_state)
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count(wait) AS dated_entries"),
            F.expr("avg(wait) AS mean_wait_days"),
            F.expr("max(wait) AS max_wait_days"),
        )
    )


def queue_name_repair(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Suggest a catalog package for each unmatched queue name, which would otherwise never be flagged.

    Matching ignores case and surrounding whitespace, and allows an edit distance of 1. ``candidates`` is the
    number of packages at the same distance as the suggestion; values above 1 need manual review.
    """
    inputs = Store(spark, data, **options).inputs
    catalog_names = inputs.apps.select("packagename").dropna()
    unmatched_df = materialize(
        inputs.queue.selectExpr("package_name AS typed_name")
        .dropna()
        .distinct()
        .join(catalog_names, F.expr("typed_name = packagename"), "left_anti")
        .withColumn("typed_text", F.lower(F.btrim("typed_name", F.lit(_TRIM_CHARS))))
    )
    normalized_names = catalog_names.groupBy(
        F.expr("lower(packagename) AS known_text")
    ).agg(F.expr("min(packagename) AS spelling"), F.expr("count(*) AS packages"))
    matches_by_distance = (
        join_within_one_edit(
            unmatched_df.select("typed_text").distinct(), normalized_names
        )
        .groupBy("typed_text", "edit_distance")
        .agg(F.expr("min(spelling) AS suggested_package"), total("packages"))
    )
    best_matches = first_per_group(
        matches_by_distance, ["typed_text"], ["edit_distance"]
    )
    return unmatched_df.join(best_matches, "typed_text", "left").selectExpr(
        "typed_name",
        "suggested_package",
        "edit_distance",
        "coalesce(packages, 0) AS candidates",
    )


def qa_pass_rates(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compute each editor's pass rate and number of checked packages from the QA spreadsheets."""
    store = Store(spark, data, **options)
    checks = (
        worklist_rows(export_records(store.inputs.sheet_exports), "qa")
        .withColumn("verdict", F.expr("lower(trim(verdict))"))
        .groupBy("package_name")
        .agg(
            F.expr("count(*) AS checks"),
            F.expr("count_if(verdict = 'pass') AS passed"),
            F.expr("count_if(verdict = 'fail') AS failed"),
        )
    )
    return (
        store.tags.join(checks, "package_name", "left")
        .groupBy("tagged_by")
        .agg(
            F.expr("count(*) AS packages"),
            F.expr("count(checks) AS checked_packages"),
            total("passed", "passes"),
            total("failed", "fails"),
            total("checks - passed - failed", "undecided"),
        )
        .withColumn("pass_rate", ratio("passes", F.expr("passes + fails")))
    )


def qa_sample(
    spark: SparkSession,
    data: InputSource,
    csv_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Sample one in ``one_in`` packages for the QA worksheet, stratified by editor and app type.

    Each stratum contributes exactly ``ceil(stratum_size / one_in)`` packages, so at least one. Packages are
    ordered by a seeded hash of their names, so the sample is reproducible. It is written as CSV to ``csv_dir``,
    which must not already exist. The default is ``qa_sample/<current date>/draw_<number>`` in the warehouse,
    numbered from 1 each day.
    """
    store = Store(spark, data, **options)
    tags = store.stored_tags.select(
        "package_name", "tagged_by", "app_type", "server_day"
    )
    ranked_df = rank_in_bands(
        tags.withColumn("lot", F.xxhash64(F.lit(seed), "package_name")),
        group=["tagged_by", "app_type"],
        band=F.shiftright("lot", 64 - _SAMPLE_BAND_BITS),
        order=["lot", "package_name"],
    )
    sample_df = materialize(
        ranked_df.filter(f"(rank_no - 1) * {one_in} < group_size").selectExpr(
            *tags.columns, "group_size AS stratum_size"
        )
    )
    date_dir = f"{store.warehouse.root}/qa_sample/{server_day_to_date(store.rules.current_day)}"
    unused_dirs = (
        path
        for number in count(1)
        if not exists(spark, path := f"{date_dir}/draw_{number}")
    )
    sample_df.write.csv(str(csv_dir or next(unused_dirs)), **SPREADSHEET_CSV_OPTIONS)
    return sample_df
