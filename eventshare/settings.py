"""Analysis settings: calendar, event codes, countries and ranking table layout."""

from dataclasses import dataclass
from datetime import date, timedelta

from eventshare.spans import Span

# Event codes that indicate a meeting.
MEETING_CODES = ("036", "038", "043", "044")

# Countries analysed by default.
ANALYSED_COUNTRIES = ("NZL", "AUS", "GBR", "USA", "CAN")

CALENDAR_SIZES = ("slice_days", "slices_per_block", "block_every_days", "block_count")


@dataclass(frozen=True)
class Calendar:
    """Blocks of equal-length time slices, counted backwards from ``anchor_day``, the latest day.

    Block ``b`` ends ``b * block_every_days`` days before the anchor. Its slice ``s`` ends another
    ``s * slice_days`` days earlier and is identified by its start date. Offsets are fixed day
    counts, so leap years shift the blocks, and blocks may overlap.
    """

    anchor_day: date = date(2020, 5, 30)
    slice_days: int = 5
    slices_per_block: int = 36
    block_every_days: int = 365
    block_count: int = 2

    def __post_init__(self) -> None:
        for name in CALENDAR_SIZES:
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )

    @property
    def block_days(self) -> int:
        return self.slice_days * self.slices_per_block

    def spans(self) -> list[Span]:
        """Return the inclusive start and end of each contiguous date range, oldest first."""
        block_ends = [
            self.anchor_day - timedelta(block * self.block_every_days)
            for block in reversed(range(self.block_count))
        ]
        start_offset = timedelta(self.block_days - 1)
        if self.block_every_days <= self.block_days:
            return [(block_ends[0] - start_offset, self.anchor_day)]
        return [(end - start_offset, end) for end in block_ends]

    def days(self) -> list[date]:
        """Return the distinct days in the calendar, oldest first."""
        return [
            start + timedelta(offset)
            for start, end in self.spans()
            for offset in range((end - start).days + 1)
        ]


@dataclass(frozen=True)
class Study:
    """Configuration for one analysis. ``countries=None`` includes every country in the feed."""

    calendar: Calendar = Calendar()
    codes: tuple[str, ...] = MEETING_CODES
    countries: tuple[str, ...] | None = ANALYSED_COUNTRIES


@dataclass(frozen=True)
class RankingLayout:
    """Layout of a ranking table. Cell indexes are zero-based and count only ``td`` elements."""

    heading_span: int = 5
    name_cell: int = 2
    score_cell: int = 3

    def __post_init__(self) -> None:
        if min(self.name_cell, self.score_cell) < 0:
            raise ValueError("name_cell and score_cell must not be negative")

    @property
    def entry_width(self) -> int:
        """Minimum number of cells a row needs to be a ranking entry."""
        return max(self.name_cell, self.score_cell) + 1


DEFAULT_CALENDAR = Calendar()
DEFAULT_STUDY = Study()
EVERY_COUNTRY = Study(countries=None)
DEFAULT_LAYOUT = RankingLayout()
