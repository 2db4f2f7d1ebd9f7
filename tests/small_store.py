"""Synthetic app store data with eight apps, each covering an edge case of a business rule."""

import datetime

from tests.support import make_app_row, make_tracking_row, links

TODAY = 5296

SMALL_STORE = {
    "apps": [
        make_app_row(1, "a.note", "APPLICATION", "7.00", "4.125", "1,000 - 5,000"),
        make_app_row(2, "g.race", "GAME", "8.50", "4.5", "500 - 1,000"),
        make_app_row(3, "g.short", "GAME", "9.00", "4", "10,000+"),
        make_app_row(4, "a.zero", "APPLICATION", "0.04", "3", "n/a"),
        make_app_row(5, "a.bot", "APPLICATION", "6.00", "3.5", None, status=None),
        make_app_row(6, "a.gone", "APPLICATION", "8.95", None, "100 - 500", status=2),
        make_app_row(
            7, "a.fresh", "APPLICATION", "6.94", "2", "50,000,000 - 100,000,000"
        ),
        make_app_row(8, "w.clock", "WIDGET", "9.00", "5", "5,000 - 10,000"),
    ],
    "tlink": [
        # Two editors add three distinct tags in total. The next day also qualifies but is ignored.
        *links(1, [1, 2], 5285, "bob", "00:00:00"),
        *links(1, [2, 3], 5285, "ann", "23:59:59.999999"),
        *links(1, [4, 5, 6], 5286, "bob"),
        # A game needs twelve tags on a single day; counts do not accumulate across days.
        *links(2, range(12), 5285),
        *links(3, range(11), 5285),
        *links(3, [11], 5286),
        # The rating is treated as 0.0.
        *links(4, range(3), 5285, "bob"),
        # ALGO_v1, algorithm and null do not count as editors, but the exact name ALGO does.
        *links(5, [1, 2, 3], 5285, "ALGO_v1"),
        *links(5, [4, 5, 6], 5285, "algorithm"),
        *links(5, [7, 8, 9], 5285, None),
        *links(6, range(3), 5286, "ALGO"),
        # Tagged one day too recently for metrics to be computed.
        *links(7, range(3), 5288, "bob"),
        # Widgets are never recorded.
        *links(8, range(12), 5285, "bob"),
    ],
    "tracking": [
        # The tagging day and the eighth day after it fall outside the measurement window.
        make_tracking_row("a.note", 5285, 1000, 100, 10, 10, 10),
        make_tracking_row("a.note", 5286, 10, 5, 3, 2, 1),
        make_tracking_row("a.note", 5292, 20, None, 1, 1, 0),
        make_tracking_row("a.note", 5293, 1000, 100, 10, 10, 10),
        make_tracking_row("g.race", 5290, 7, None),
        make_tracking_row("a.fresh", 5289, 50, 5, 5, 5, 5),
    ],
    "editor_tag_queue": [
        (name, "sponsors", None)
        for name in ("a.note", "a.note", "x.unknown", "G.RACE", None)
    ],
    "publications": [
        # Age when tagged: 14 days, 15 days, and not yet released.
        ("a.note", datetime.date(2014, 6, 7)),
        ("g.race", datetime.date(2014, 6, 6)),
        ("a.gone", datetime.date(2014, 6, 23)),
    ],
    "download_counts": [
        (5283, "a.note", 500),
        (5284, "a.note", 500),
        (5285, "a.note", 1000),
        (5284, "g.race", 100),
        (5285, "g.race", 500),
        (5284, "g.short", 500),
        (5285, "g.short", 10000),
    ],
}
