"""Business rules shared by all jobs and reports."""

from dataclasses import dataclass, replace

# Download milestones. The first time an app is observed at each one is recorded.
DOWNLOAD_TIERS = (
    500,
    1_000,
    5_000,
    10_000,
    50_000,
    100_000,
    500_000,
    1_000_000,
    5_000_000,
    10_000_000,
)

# Length in days of the post-tagging window over which the ``*_7d`` counters are summed.
FUNNEL_DAYS = 7


@dataclass(frozen=True)
class Rules:
    """Thresholds and dates for a run. All days are server days: days since 2000-01-01, in UTC.

    Attributes:
        current_day: The current, incomplete day. It is never read from the system clock, so runs are
            reproducible.
        first_day: The first day of the reporting period.
        application_tags: Distinct tags required within one day for an application to count as tagged.
        game_tags: Distinct tags required within one day for a game to count as tagged.
        automatic_tagger: Regular expression matching the account names of automatic taggers.
        delisted_status: Catalog status of an app that has been removed from the store.
        wait_days: Days from tagging until an app's first week is measured, to allow for late-arriving rows.
        new_app_days: Maximum age at tagging for an app to count as new.
        hidden_downloads: An older app with fewer downloads than this counts as hidden.
        hot_tiers: Number of download tiers an app must reach within ``hot_days`` to count as hot.
        hot_days: Lookback window, in days, for counting those tiers.
    """

    current_day: int
    first_day: int = 5285
    application_tags: int = 3
    game_tags: int = 12
    automatic_tagger: str = "(?is)^algo."
    delisted_status: int = 2
    wait_days: int = 9
    new_app_days: int = 14
    hidden_downloads: int = 1000
    hot_tiers: int = 2
    hot_days: int = 14

    def __post_init__(self) -> None:
        if min(self.application_tags, self.game_tags) < 1:
            raise ValueError("an app needs at least one tag to count as tagged")
        if self.wait_days <= FUNNEL_DAYS:
            raise ValueError(
                f"wait_days must exceed the {FUNNEL_DAYS} days that are measured"
            )

    @property
    def last_day(self) -> int:
        """The latest complete day."""
        return self.current_day - 1

    @property
    def last_measurable_day(self) -> int:
        """The latest tag day whose waiting period has elapsed."""
        return self.current_day - self.wait_days

    @property
    def reporting_days(self) -> range:
        """All complete days since reporting began."""
        return range(self.first_day, self.current_day)

    @property
    def measurable_days(self) -> range:
        """The reporting days whose waiting period has elapsed."""
        return range(self.first_day, self.last_measurable_day + 1)


_standing_rules: Rules | None = None


def use_rules(rules: Rules | None) -> None:
    """Set the process-wide default rules for jobs and reports that are called without explicit rules."""
    global _standing_rules
    _standing_rules = rules


def resolve_rules(rules: Rules | None = None, current_day: int | None = None) -> Rules:
    """Return ``rules`` or the ``use_rules`` default, overriding ``current_day`` if given. The day is never inferred."""
    rules = rules or _standing_rules
    if current_day is not None:
        return replace(rules, current_day=current_day) if rules else Rules(current_day)
    if rules is None:
        raise ValueError(
            "the current day is unknown: pass rules=Rules(current_day=...), or call use_rules first"
        )
    return rules
