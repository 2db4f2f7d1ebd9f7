"""Reports on a few made-up rows that sit on the edges of their rules, with results worked out by hand."""

from datetime import date
from typing import NamedTuple

import pytest

from tagshelf.analytics import (
    coverage,
    downloads,
    editors,
    impact,
    quality,
    tags,
    traffic,
    workflow,
)
from tagshelf.plans import milestones, performance
from tests.support import (
    make_app_row,
    assert_same_rows,
    make_tracking_row,
    links,
    collect_sorted_rows,
    run_checks_concurrently,
    write_inputs,
)

# The Mondays that are days 5280, 5287, 5294 and 5371. Day 5290 is June 26.
JUNE_16 = date(2014, 6, 16)
JUNE_23 = date(2014, 6, 23)
JUNE_30 = date(2014, 6, 30)
SEPTEMBER_15 = date(2014, 9, 15)


class Example(NamedTuple):
    inputs: dict
    expected: list
    shown: str = "true"


def package(name, day=None, nodes=(1, 2, 3), editor="ann", **catalog_values):
    """An app, and the links that it gets on ``day``."""
    return lambda app_id: (
        make_app_row(app_id, name, **catalog_values),
        links(app_id, nodes, day, editor) if day else [],
    )


def make_input_tables(*packages, tlink=(), **tables):
    """Input tables for ``packages``, whose ids count from 1."""
    built = [build(app_id) for app_id, build in enumerate(packages, 1)]
    return {
        "apps": [row for row, _ in built],
        "tlink": [*(link for _, own in built for link in own), *tlink],
        **tables,
    }


def make_download_count_rows(name, by_day):
    return [(day, name, number) for day, number in by_day.items()]


CORE_EXAMPLES = {
    performance.daily_funnel: Example(
        make_input_tables(
            *[package("a", 5290), package("due", 5366), package("too recent", 5367)],
            tracking=[
                *[
                    make_tracking_row("a", 5290),
                    make_tracking_row("a", 5291, 5, None),
                    make_tracking_row("a", 5291, 5, None),
                    make_tracking_row("A", 5292),
                ],
                *[
                    make_tracking_row("a", 5297, -2, install=1),
                    make_tracking_row("a", 5298),
                    make_tracking_row("due", 5373, 3),
                    make_tracking_row("too recent", 5368),
                ],
            ],
        ),
        [
            ("a", 5290, 5291, 10, None, 0, 0, 0),
            ("a", 5290, 5297, -2, 0, 0, 1, 0),
            ("due", 5366, 5373, 3, 0, 0, 0, 0),
        ],
    ),
    milestones.prune_delisted: Example(
        make_input_tables(
            *[
                package("gone", status=2),
                package(None, status=2),
                package("unsure", status=None),
                package("listed"),
            ],
            download_counts=[
                (5290, name, 500) for name in ("gone", "GONE", "unsure", "listed")
            ],
        ),
        [
            (name, 5290, 0, 0, 0, 0, 0, 0, 0, 0, 0)
            for name in ("GONE", "listed", "unsure")
        ],
    ),
    quality.late_arrival_profile: Example(
        make_input_tables(
            tlink=[
                *links(1, [1, 1], 5290, clock="23:59:59"),
                *links(1, [2], 5290, "ALGO_x", loaded=5293),
                *links(None, [None], 5290, loaded=5289),
                (1, 1, None, "ann", 5290),
            ],
            tracking=[
                make_tracking_row(None, 5290, loaded=5291),
                make_tracking_row("a", None),
            ],
        ),
        [
            ("tlink", -1, 1, 0.25),
            ("tlink", 0, 2, 0.75),
            ("tlink", 3, 1, 1.0),
            ("tracking", 1, 1, 1.0),
        ],
    ),
}

COVERAGE_EXAMPLES = {
    coverage.tagging_rejections: Example(
        make_input_tables(
            package(None, 5290, kind="WIDGET"),
            package("lower case", 5290, kind="game", editors=None),
            package("rounds to 0", 5290, editors="0.049"),
            package("two equal days", 5290, range(5), kind="GAME"),
            package("null tag", 5290, [None]),
            package("rounds to 0.1", 5290, editors="0.05"),
            package("today", 5375, [1]),
            tlink=links(4, range(3, 8), 5291),
        ),
        [
            (1, None, "no_package", 5290, 3, 3, None),
            (2, "lower case", "other_type", 5290, 3, 3, None),
            (3, "rounds to 0", "unrated", 5290, 3, 3, None),
            (4, "two equal days", "too_few_tags", 5290, 5, 8, 7),
            (5, "null tag", "too_few_tags", 5290, 0, 0, 3),
        ],
    ),
    coverage.cumulative_qualification: Example(
        make_input_tables(
            *[
                package("slow", 5290, [1, 2]),
                package("later", 5300, [4, 5, 6]),
                package("today", 5374, [1, 2]),
            ],
            tlink=[
                *links(1, [9], 5284)
                + links(1, [2, None], 5291)
                + links(1, [3, 4], 5292),
                *links(2, [1, 2], 5290) + links(2, [3], 5291) + links(3, [3], 5375),
            ],
        ),
        [("later", 5291, 3, 5300), ("slow", 5292, 4, None)],
    ),
    coverage.threshold_sweep: Example(
        make_input_tables(
            package("a", 5290, [1]),
            tlink=links(1, [1, 2], 5300) + links(1, [1, 2, 3], 5367),
            tracking=[
                make_tracking_row("a", 5291, 5, install=1),
                make_tracking_row("a", 5301, 7),
                make_tracking_row("a", 5368, 100),
            ],
        ),
        [
            *[
                ("APPLICATION", 1, 1, 1, 5, 1),
                ("APPLICATION", 2, 1, 1, 7, 0),
                ("APPLICATION", 3, 1, 0, 0, 0),
            ],
            *(("APPLICATION", threshold, 0, 0, 0, 0) for threshold in range(4, 21)),
            *(("GAME", threshold, 0, 0, 0, 0) for threshold in range(1, 21)),
        ],
    ),
    coverage.catalog_coverage: Example(
        make_input_tables(
            package("a", 5290),
            package("b", 5290, editor="ALGO_x", kind=None, category="Tools"),
            package("gone", 5290, status=2),
            tlink=links(1, [7], 5290, "ALGO_x"),
        ),
        [
            *[
                (0, "APPLICATION", "TOOLS", 100, 1, 1, 0, 1.0),
                (0, None, "TOOLS", 100, 1, 0, 1, 0.0),
            ],
            *[
                (1, "APPLICATION", "TOOLS", None, 1, 1, 0, 1.0),
                (1, None, "TOOLS", None, 1, 0, 1, 0.0),
            ],
            *[
                (2, "APPLICATION", None, 100, 1, 1, 0, 1.0),
                (2, None, None, 100, 1, 0, 1, 0.0),
            ],
            *[
                (3, "APPLICATION", None, None, 1, 1, 0, 1.0),
                (3, None, None, None, 1, 0, 1, 0.0),
            ],
            *[
                (4, None, "TOOLS", 100, 2, 1, 1, 0.5),
                (5, None, "TOOLS", None, 2, 1, 1, 0.5),
            ],
            *[(6, None, None, 100, 2, 1, 1, 0.5), (7, None, None, None, 2, 1, 1, 0.5)],
        ],
    ),
    coverage.untagged_top_apps: Example(
        make_input_tables(
            *map(package, ("a", "b", "C", "reversed", "outside")),
            *[
                package("alone", category=None),
                package("tagged", 5290),
                package("gone", status=2),
            ],
            tracking=[
                *(
                    make_tracking_row(name, 5347, install=2)
                    for name in ("a", "C", "reversed", "alone", "tagged", "gone")
                ),
                *[
                    make_tracking_row("b", 5374, 5, install=2),
                    make_tracking_row("reversed", 5348, install=-2),
                ],
                *[
                    make_tracking_row("outside", 5346, install=9),
                    make_tracking_row("outside", 5375, install=9),
                ],
            ],
            editor_tag_queue=[("a", None, None), ("a", None, None), ("c", None, None)],
        ),
        [
            *[
                ("b", "TOOLS", 1, 2, 5, False),
                ("C", "TOOLS", 2, 2, 1, False),
                ("a", "TOOLS", 3, 2, 1, True),
            ],
            ("alone", None, 1, 2, 1, False),
        ],
    ),
}

EDITOR_EXAMPLES = {
    editors.editor_weekly_leaderboard: Example(
        make_input_tables(
            *(
                package(name, 5293, range(4 if name == "f" else 3), name)
                for name in "abcdefghijk"
            ),
            *[
                package("k2", 5294, editor="k"),
                package("k3", 5300, editor="k"),
                package("n", 5294, range(9), "new"),
            ],
        ),
        [
            (JUNE_23, "f", 1, 1, 4, None, 1 / 11),
            *(
                (JUNE_23, name, place, 1, 3, None, 1 / 11)
                for place, name in enumerate("abcdeghij", 2)
            ),
            *[
                (JUNE_30, "k", 1, 2, 6, 11, 2 / 3),
                (JUNE_30, "new", 2, 1, 9, None, 1 / 3),
            ],
        ],
    ),
    editors.editor_rolling_output: Example(
        make_input_tables(
            package("a", 5346),
            package("b", 5367),
            package("c", 5367),
            package("d", 5368),
            package("e", 5374),
        ),
        [
            ("ann", 5346, 1, 1, 1, 1),
            *(("ann", day, 0, 1, 1, 0) for day in range(5347, 5353)),
            *(("ann", day, 0, 0, 1, 0) for day in range(5353, 5367)),
            *[("ann", 5367, 2, 2, 3, 1), ("ann", 5368, 1, 3, 4, 2)],
            *(("ann", day, 0, 3, 4, 0) for day in range(5369, 5374)),
            ("ann", 5374, 1, 2, 4, 1),
        ],
    ),
    editors.editor_credit_split: Example(
        make_input_tables(
            *[package("shared", 5290, [1, 2, 2]), package("own", 5290, editor="bob")],
            tlink=links(1, [2, 3], 5290, "bob")
            + links(1, [None], 5290, "cy")
            + links(1, [4], 5291, "dan"),
        ),
        [("ann", 0.5, 1, 0, 1), ("bob", 1.5, 2, 1, 1)],
    ),
    editors.editor_agreement: Example(
        make_input_tables(
            tlink=[
                *links(1, [1, 2, 2], 5290)
                + links(1, [2, 3, None], 5200, "bob")
                + links(1, [1], 5290, "ALGO_x"),
                *links(2, [1], 5290)
                + links(2, [2], 5290, "bob")
                + [(2, 1, None, "Ann", 5290)],
                *links(None, [1], 5290) + links(None, [1], 5290, "bob"),
            ]
        ),
        [
            ("Ann", "ann", 1, 1, 1.0),
            ("Ann", "bob", 1, 0, 0.0),
            ("ann", "bob", 2, 1, 1 / 6),
        ],
    ),
    # Both effects settle where 6 * effect = 2 - effect.
    editors.editor_rating_bias: Example(
        make_input_tables(
            package("a", 5290, editors="9"),
            package("b", 5290, editor="bob", editors="5", category=None),
        ),
        [
            ("a", "ann", 2 / 7, 2 / 7, 9 - 2 / 7),
            ("b", "bob", -2 / 7, -2 / 7, 5 + 2 / 7),
        ],
    ),
    workflow.queue_backlog: Example(
        make_input_tables(
            *[
                package("a", 5290, status=2),
                package("b"),
                package("c", status=None),
                package("gone", status=2),
            ],
            editor_tag_queue=[
                *[
                    ("a", "s", "2014-06-28"),
                    ("a", "s", "6/27/2014"),
                    ("b", "s", "2014-09-09"),
                    ("c", "s", "2/30/2014"),
                ],
                *[
                    ("gone", "s", None),
                    ("A", None, "2014-9-1"),
                    ("", "s", None),
                    (None, "s", None),
                ],
            ],
        ),
        [
            *[("s", "tagged", 1, 1, -1.0, -1), ("s", "waiting", 2, 1, 10.0, 10)],
            *[("s", "delisted", 1, 0, None, None), (None, "unknown", 1, 0, None, None)],
        ],
    ),
    workflow.qa_pass_rates: Example(
        make_input_tables(
            *[package("a", 5290), package("b", 5290), package("c", 5290, editor="bob")],
            sheet_exports=[
                (
                    1,
                    "qa",
                    "package_name,verdict\na, PASS \na,pass\na,fail\na,\nA,fail\nb,pass,extra\n",
                ),
                (2, "queue", "package_name,verdict\nc,pass\n"),
            ],
        ),
        [("ann", 2, 1, 2, 1, 1, 2 / 3), ("bob", 1, 0, 0, 0, 0, None)],
    ),
}

TAG_EXAMPLES = {
    tags.automatic_tagger_precision: Example(
        make_input_tables(
            *[
                package("a", 5290, [1, 2, 3, 4]),
                package("no editor", 5290, editor="ALGO_x"),
            ],
            tlink=links(1, [1, 1, 9, None], 5290, "ALGO_x")
            + links(1, [2], 5375, "algo_x"),
        ),
        [("ALGO_x", 1, 2, 1, 4, 0.5, 0.25), ("algo_x", 1, 1, 1, 4, 1.0, 0.25)],
    ),
    tags.tag_node_performance: Example(
        make_input_tables(
            *[
                package("a", 5290),
                package("b", 5290, [2, 3, 4]),
                package("c", 5366, [3, 5, 6]),
                package("d", 5367),
            ],
            tracking=[
                make_tracking_row("a", 5291, 100, install=10),
                make_tracking_row("b", 5291, 100, install=30),
                make_tracking_row("d", 5368, 999),
            ],
        ),
        [
            *[
                (1, 1, 100, 10, 10.0, 0.1, 0.5),
                (2, 2, 200, 40, 20.0, 0.2, 1.0),
                (3, 3, 200, 40, 10.0, 0.2, 1.0),
            ],
            *[
                (4, 1, 100, 30, 30.0, 0.3, 1.5),
                (5, 1, 0, 0, 0.0, None, None),
                (6, 1, 0, 0, 0.0, None, None),
            ],
        ],
    ),
    # Twins receive a half each, whatever they sent.
    tags.hot_affinity_rank: Example(
        make_input_tables(
            *[
                package("hot", 5290),
                package("twin", 5290),
                package("apart", 5290, [9]),
                package("no tags"),
            ],
            download_counts=make_download_count_rows("hot", {5276: 500, 5290: 1000})
            + make_download_count_rows("twin", {5275: 500, 5290: 1000}),
        ),
        [
            ("hot", True, 0.15 + 0.85 / 2),
            ("twin", False, 0.85 / 2),
            ("apart", False, 0.0),
        ],
    ),
}

IMPACT_EXAMPLES = {
    impact.tagging_lift: Example(
        make_input_tables(
            *[package("a", 5290), package("quiet", 5366), package("too recent", 5367)],
            tracking=[
                *[
                    make_tracking_row("a", 5283, 4, install=-1),
                    make_tracking_row("a", 5297, 10, install=3),
                ],
                *(
                    make_tracking_row("a", day, 100, install=100)
                    for day in (5282, 5290, 5298)
                ),
            ],
        ),
        [("a", 5290, 4, 10, -1, 3, 2.5, None), ("quiet", 5366, 0, 0, 0, 0, None, None)],
    ),
    impact.tagging_lift_vs_control: Example(
        make_input_tables(
            *[
                package("a", 5290),
                package("b", category="Tools"),
                package("quiet"),
                package("gone", status=2),
            ],
            *[
                package("c", 5290, category=None),
                package("d", category=None),
                package("e", 5290, category="tools "),
            ],
            tracking=[
                *[
                    make_tracking_row("a", 5289, install=1),
                    make_tracking_row("a", 5291, install=7),
                    make_tracking_row("b", 5297, install=2),
                ],
                *[
                    make_tracking_row("b", 5290, install=50),
                    make_tracking_row("gone", 5291, install=50),
                    make_tracking_row("d", 5283, install=3),
                ],
            ],
        ),
        [
            (5290, "TOOLS", 1, 2, 6.0, 1.0, 5.0),
            (5290, None, 1, 1, 0.0, -3.0, 3.0),
            (5290, "TOOLS ", 1, 0, 0.0, None, None),
        ],
    ),
    impact.cohort_curves: Example(
        make_input_tables(
            *[package("a", 5373), package("b", 5374)],
            tracking=[
                *[
                    make_tracking_row("a", 5365),
                    make_tracking_row("a", 5366, 2, install=1),
                    make_tracking_row("a", 5366),
                ],
                *[make_tracking_row("a", 5374, None), make_tracking_row("b", 5375)],
            ],
        ),
        [
            (SEPTEMBER_15, -7, 2, 1, 3, 1, 0.5),
            *((SEPTEMBER_15, offset, 2, 0, 0, 0, 0.0) for offset in range(-6, 1)),
            (SEPTEMBER_15, 1, 1, 1, 0, 0, 0.0),
        ],
    ),
    impact.hidden_gems: Example(
        make_input_tables(
            *(
                package(name, 5290)
                for name in (
                    "gem",
                    "seen more",
                    "seen little",
                    "14 days old",
                    "undated",
                )
            ),
            *[
                package("popular", 5290, downloads="1,000+"),
                package("gone", 5290, status=2),
            ],
            tracking=[
                *[
                    make_tracking_row("seen more", 5291, 200, install=16),
                    make_tracking_row("seen little", 5291, 99, install=99),
                ],
                *(
                    make_tracking_row(name, 5291, 100, 0, 0, 10, 2)
                    for name in ("gem", "14 days old", "undated", "popular", "gone")
                ),
            ],
            publications=[
                *(
                    (name, date(2014, 6, 11))
                    for name in ("gem", "seen more", "seen little", "popular", "gone")
                ),
                *[
                    ("gem", date(2014, 6, 25)),
                    ("14 days old", date(2014, 6, 12)),
                    ("undated", None),
                ],
            ],
        ),
        [
            ("seen more", "TOOLS", 1, 100, 200, 16, 0.08),
            ("gem", "TOOLS", 2, 100, 100, 8, 0.08),
        ],
    ),
    impact.segment_weekly_trend: Example(
        make_input_tables(
            *[
                package("a", 5286),
                package("queued", 5287),
                package("b", 5287),
                package("too recent", 5367),
            ],
            tracking=[
                make_tracking_row(name, 5290, 100, install=n)
                for name, n in {"a": 10, "queued": 30, "b": 10}.items()
            ],
            editor_tag_queue=[("queued", None, None)],
        ),
        [
            *[
                (JUNE_16, "Total", 1, 100, 10, 0.1, 1.0, None),
                (JUNE_23, "Total", 2, 200, 40, 0.2, 1.0, 2.0),
            ],
            *[
                (JUNE_16, "Editor", 1, 100, 10, 0.1, 1.0, None),
                (JUNE_23, "Editor", 1, 100, 10, 0.1, 0.5, 1.0),
            ],
            *[
                (JUNE_16, "PIE", 0, 0, 0, None, None, None),
                (JUNE_23, "PIE", 1, 100, 30, 0.3, 1.5, None),
            ],
        ],
        shown="tag_count > 0 OR tag_segment = 'PIE' AND week_start = '2014-06-16'",
    ),
}

TRAFFIC_EXAMPLES = {
    traffic.funnel_rollup: Example(
        make_input_tables(
            package("a"),
            tracking=[
                make_tracking_row("a", 5287, 10, 5, 2, 1),
                make_tracking_row("unknown", 5293, -2, None),
                make_tracking_row("a", None),
            ],
        ),
        [
            (0, JUNE_23, "APPLICATION", "TOOLS", 10, 5, 2, 1, 0, 0.5, 0.1),
            (0, JUNE_23, None, None, -2, 0, 0, 0, 0, None, None),
            (1, JUNE_23, "APPLICATION", None, 10, 5, 2, 1, 0, 0.5, 0.1),
            (1, JUNE_23, None, None, -2, 0, 0, 0, 0, None, None),
            (2, JUNE_23, None, None, 8, 5, 2, 1, 0, 0.625, 0.125),
            (3, None, None, None, 8, 5, 2, 1, 0, 0.625, 0.125),
        ],
    ),
    traffic.traffic_spikes: Example(
        make_input_tables(
            tracking=[
                *(
                    make_tracking_row(name, day, 2)
                    for name in ("spike", "fivefold", "short history")
                    for day in range(5290, 5296)
                ),
                *[
                    make_tracking_row("spike", 5286, 2),
                    make_tracking_row("spike", 5299, None),
                    make_tracking_row("spike", 5300, 5),
                    make_tracking_row("spike", 5300, 6),
                ],
                *[
                    make_tracking_row("fivefold", 5286, 2),
                    make_tracking_row("fivefold", 5300, 10),
                ],
                *[
                    make_tracking_row("short history", 5285, 2),
                    make_tracking_row("short history", 5300, 99),
                ],
            ]
        ),
        [("spike", 5300, 11, 7, 2.0, 5.5)],
    ),
    traffic.traffic_concentration: Example(
        make_input_tables(
            *[package("a", 5286), package("b", 5287)],
            tracking=[
                make_tracking_row("a", 5287, 6),
                make_tracking_row("b", 5293, 2),
                make_tracking_row("c", 5290, 2),
                make_tracking_row("d", 5290, -1),
                make_tracking_row("d", 5294, 0),
            ],
        ),
        [(JUNE_23, 3, 10, 0.6, (-2 * 2 + 0 * 2 + 2 * 6) / 30, 0.6)],
    ),
    traffic.approx_heavy_apps: Example(
        make_input_tables(
            tracking=[
                *[
                    make_tracking_row("big", 5287, 986),
                    make_tracking_row("big", 5288, -500),
                    make_tracking_row("edge", 5293, 5),
                    make_tracking_row("edge", 5293, 5),
                ],
                *[
                    make_tracking_row("small", 5290, 4),
                    make_tracking_row(None, 5290, 99),
                    make_tracking_row("small", 5294, 1),
                ],
            ]
        ),
        [
            (JUNE_23, "big", 986, 1000),
            (JUNE_23, "edge", 10, 1000),
            (JUNE_30, "small", 1, 1),
        ],
    ),
}

DOWNLOAD_EXAMPLES = {
    downloads.downloads_at_tagging: Example(
        make_input_tables(
            *(
                package(name, 5290, downloads="1,000+")
                for name in ("grown", "same day", "unseen")
            ),
            download_counts=[
                *make_download_count_rows(
                    "grown", {5000: 100, 5100: 500, 5290: None, 5291: 1000}
                ),
                *make_download_count_rows("same day", {5289: 500, 5290: 1000}) * 2,
                *make_download_count_rows("unseen", {5291: 5}),
            ],
        ),
        [
            *[
                ("grown", 5290, 1000, 5100, 500, True),
                ("same day", 5290, 1000, 5290, 1000, False),
            ],
            ("unseen", 5290, 1000, None, None, False),
        ],
    ),
    downloads.download_spells: Example(
        make_input_tables(
            download_counts=[
                *make_download_count_rows("a", {10: 5, 20: 5, 40: 5, 50: 7, 60: 5}) * 2,
                *make_download_count_rows("b", {40: None, 50: None, 60: None}),
                (30, None, 1),
            ]
        ),
        [
            *[
                ("a", 10, 20, 30, 5, 2),
                ("a", 40, 40, 50, 5, 1),
                ("a", 50, 50, 60, 7, 1),
                ("a", 60, 60, None, 5, 1),
            ],
            ("b", 40, 60, None, None, 3),
        ],
    ),
    downloads.snapshot_changes: Example(
        make_input_tables(
            *map(package, ("new", "same", "up", "down")),
            *[package("gone", status=2), package("unsure", status=None)],
            *[package("blank", downloads=None), package("still blank", downloads=None)],
            download_counts=[
                *(
                    (5372, name, 100)
                    for name in ("same", "gone", "gone", "unsure", "blank", None)
                ),
                *[
                    (5371, "new", 100),
                    (5372, "up", 50),
                    (5372, "down", 500),
                    (5372, "still blank", None),
                ],
            ],
        ),
        [
            *[
                ("new", "added", None, 100),
                ("gone", "delisted", 100, None),
                ("unsure", "missing", 100, None),
            ],
            *[
                ("blank", "unreadable", 100, None),
                ("up", "up", 50, 100),
                ("down", "down", 500, 100),
            ],
        ],
    ),
    downloads.tier_climb_times: Example(
        make_input_tables(
            *[package("tagged before", 5290), package("tagged that day", 5291)],
            download_counts=[
                *make_download_count_rows("tagged before", {5280: 500, 5291: 1000}),
                *make_download_count_rows("tagged that day", {5289: 500, 5291: 1000}),
                *make_download_count_rows("slow", {5280: 500, 5281: 500, 5290: 1000}),
                *make_download_count_rows("fell", {5280: 1000, 5290: 500}),
                *make_download_count_rows("skipped", {5280: 500, 5290: 5000}),
            ],
        ),
        [(500, 1000, True, 1, 11.0, 11, 11), (500, 1000, False, 2, 6.0, 2, 10)],
    ),
    downloads.hot_untagged_apps: Example(
        make_input_tables(
            *(
                package(name, downloads="1,000+")
                for name in ("hot", "a day too early", "fell")
            ),
            *[
                package("tagged", 5290, downloads="1,000+"),
                package("gone", downloads="1,000+", status=2),
            ],
            download_counts=[
                *((5360, name, 500) for name in ("hot", "hot", "tagged", "gone")),
                *[
                    (5359, "a day too early", 500),
                    (5365, "fell", 5000),
                    (5365, "gone", 1000),
                ],
            ],
            editor_tag_queue=[("hot", None, None)] * 2,
        ),
        [("hot", 2, 1000, 5374, True), ("fell", 2, 5000, 5365, False)],
    ),
    downloads.next_tier_survival: Example(
        make_input_tables(
            *(
                package(name, 5290)
                for name in (
                    "soon",
                    "leaves",
                    "late",
                    "never",
                    "no base",
                    "no follow-up",
                )
            ),
            download_counts=[
                *make_download_count_rows(
                    "soon", {5280: 50, 5290: 5, 5292: 10, 5299: 50}
                )
                + make_download_count_rows("leaves", {5280: 5, 5292: 5}),
                *make_download_count_rows("late", {5290: 5, 5292: 1, 5295: 10})
                + make_download_count_rows("never", {5290: 5, 5299: 5, 5300: None}),
                *make_download_count_rows("no base", {5290: None, 5292: 10})
                + make_download_count_rows("no follow-up", {5290: 5}),
            ],
        ),
        [
            ("APPLICATION", 2, 4, 1, 1, 0.75),
            ("APPLICATION", 5, 2, 1, 0, 0.375),
            ("APPLICATION", 9, 1, 0, 1, 0.375),
        ],
    ),
}

EXAMPLES = (
    CORE_EXAMPLES
    | COVERAGE_EXAMPLES
    | EDITOR_EXAMPLES
    | TAG_EXAMPLES
    | IMPACT_EXAMPLES
    | TRAFFIC_EXAMPLES
    | DOWNLOAD_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def compute(function):
        data = write_inputs(
            tmp_path_factory.mktemp(function.__name__), **EXAMPLES[function].inputs
        )
        return collect_sorted_rows(
            function(spark, data).filter(EXAMPLES[function].shown)
        )

    return run_checks_concurrently(request, compute)


@pytest.mark.parametrize("function", EXAMPLES)
def test_gives_the_rows_worked_out_by_hand(results, function):
    assert_same_rows(results[function].result(), EXAMPLES[function].expected)
