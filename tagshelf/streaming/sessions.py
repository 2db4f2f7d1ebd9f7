"""Streaming sessionization of each editor's link events.

Events are bucketed into time slots the length of the session gap. All of an editor's links in one slot belong
to the same session, so sessions are built from slots rather than individual events. This limits skew: even a
high-volume shared account has at most 48 slots per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagshelf.config import Rules, resolve_rules
from tagshelf.functions.days import to_server_day, to_week_start
from tagshelf.operators.joins import join_lookup
from tagshelf.operators.links import filter_human_links
from tagshelf.operators.ranking import first_per_group
from tagshelf.sources.scratch import materialize
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.streaming.runner import collect_partition_values, start
from tagshelf.tables import Table

_SESSION_GAP = "INTERVAL '30' MINUTE"
_SESSION_COLUMNS = {
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "links": "bigint",
}

# Metadata key for the longest session duration in days, which bounds the lookback for sessions a link could extend.
_MAX_SESSION_DAYS_MARK = "longest session"

# Sessions only grow, so the latest version of a session has the most links. A session that is merged into another
# gets a tombstone row with a null link count.
EDITOR_SESSIONS = Table(
    "editor_sessions",
    {"editor": "string", **_SESSION_COLUMNS, "targets": "bigint", "week_start": "date"},
    key=("editor", "session_start"),
    partition_by="week_start",
    combine=lambda df: first_per_group(
        df, EDITOR_SESSIONS.key, [F.desc_nulls_first("links")]
    ).filter("links > 0"),
)

# Each batch's links, aggregated by editor, slot and app. Used to count the distinct apps in a session.
EDITOR_VISITS = Table(
    "editor_visits",
    {
        "editor": "string",
        "slot": "bigint",
        "app_id": "bigint",
        **_SESSION_COLUMNS,
        "week_start": "date",
    },
    partition_by="week_start",
)


def stream_editor_sessions(
    links: DataFrame,
    warehouse: Warehouse,
    rules: Rules | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``editor_sessions``. A gap of more than 30 minutes starts a new session.

    Open sessions are also stored. A late-arriving link may extend a stored session or merge two sessions.
    """
    rules = resolve_rules(rules)
    return start(
        "editor_sessions",
        links,
        warehouse,
        lambda batch_df, release: _upsert_sessions(
            filter_human_links(batch_df, rules), release
        ),
        every,
    )


def _upsert_sessions(editor_links: DataFrame, release: Release) -> None:
    visits = release.append(EDITOR_VISITS, _aggregate_visits(editor_links))
    if _MAX_SESSION_DAYS_MARK not in release.marks:
        release.marks[_MAX_SESSION_DAYS_MARK] = _max_session_days(
            release.read(EDITOR_SESSIONS)
        )
    earliest_start = f"session_start - {_SESSION_GAP} - INTERVAL {release.marks[_MAX_SESSION_DAYS_MARK]} DAYS"
    candidates = release.read(
        EDITOR_SESSIONS,
        _collect_weeks_between(visits, earliest_start, f"session_end + {_SESSION_GAP}"),
    )
    candidates = materialize(
        join_lookup(
            candidates, visits.select("editor").distinct(), ["editor"], "left_semi"
        )
    )
    sessions = materialize(_merge_sessions(candidates, visits))

    join_keys = list(EDITOR_SESSIONS.key)
    changed = sessions.filter("changed")
    target_counts = _recount_targets(
        changed,
        release.read(
            EDITOR_VISITS,
            _collect_weeks_between(changed, "session_start", "session_end"),
        ),
    )
    tombstones = candidates.join(sessions, join_keys, "left_anti").select(
        *join_keys, "week_start"
    )
    release.append(
        EDITOR_SESSIONS,
        changed.join(target_counts, join_keys).unionByName(
            tombstones, allowMissingColumns=True
        ),
    )
    release.marks[_MAX_SESSION_DAYS_MARK] = max(
        release.marks[_MAX_SESSION_DAYS_MARK], _max_session_days(changed)
    )


def _max_session_days(sessions: DataFrame) -> int:
    return (
        sessions.selectExpr("max(datediff(session_end, session_start)) + 1").first()[0]
        or 0
    )


def _collect_weeks_between(df: DataFrame, start_expr: str, end_expr: str) -> list:
    """Collect the start dates of all weeks that overlap any row's ``start_expr`` to ``end_expr`` timestamp range."""
    week_starts = F.sequence(
        *(
            to_week_start(to_server_day(F.expr(bound)))
            for bound in (start_expr, end_expr)
        ),
        F.expr("INTERVAL 7 DAYS"),
    )
    return collect_partition_values(
        df.select(F.explode(week_starts).alias("week")), "week"
    )


def _recount_targets(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    slots = sessions.selectExpr(
        *EDITOR_SESSIONS.key,
        f"explode(sequence({_time_slot_sql('session_start')}, {_time_slot_sql('session_end')})) AS slot",
    )
    return (
        join_lookup(
            visits.select("editor", "slot", "app_id"), slots, ["editor", "slot"]
        )
        .groupBy(*EDITOR_SESSIONS.key)
        .agg(F.expr("count(DISTINCT app_id) AS targets"))
    )


def _time_slot_sql(timestamp_expr: str) -> str:
    return f"({timestamp_expr} - TIMESTAMP_NTZ '0001-01-01') DIV {_SESSION_GAP}"


def _aggregate_visits(editor_links: DataFrame) -> DataFrame:
    return (
        editor_links.filter("update_date IS NOT NULL")
        .groupBy("editor", F.expr(f"{_time_slot_sql('update_date')} AS slot"), "app_id")
        .agg(
            F.expr("min(update_date) AS session_start"),
            F.expr("max(update_date) AS session_end"),
            F.expr("count(*) AS links"),
        )
        .withColumn("week_start", to_week_start(to_server_day("session_start")))
    )


def _merge_sessions(stored_sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Merge stored sessions and new visits that fall within the session gap, flagging the ``changed`` sessions."""
    session_aggs = [
        F.expr("min(session_start) AS session_start"),
        F.expr("max(session_end) AS session_end"),
        F.expr("sum(links) AS links"),
    ]
    new_slots = visits.groupBy("editor", "slot").agg(*session_aggs)
    editor_window = Window.partitionBy("editor").orderBy("session_start")
    return (
        stored_sessions.unionByName(new_slots, allowMissingColumns=True)
        .withColumn(
            "busy_until",
            F.max("session_end").over(
                editor_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "session_no",
            F.count_if(F.expr(f"session_start > busy_until + {_SESSION_GAP}")).over(
                editor_window
            ),
        )
        .groupBy("editor", "session_no")
        .agg(*session_aggs, F.expr("count(slot) > 0 AS changed"))
        .withColumn("week_start", to_week_start(to_server_day("session_start")))
    )
