"""Settings for a single ingest run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from landfall.functions.times import DateWindow, as_utc
from landfall.lake.landing import check_format
from landfall.sources.scan import DEFAULT_PAGE_SIZE


@dataclass(frozen=True)
class IngestSettings:
    """Ingest settings, validated on construction so that an invalid value fails the run before its first request.

    Attributes:
        output: the base directory; each dataset is written to its own subdirectory.
        start_date: the first day to search; defaults to the day before `run_ts`.
        end_date: the last day to search; defaults to the day of `run_ts`.
        output_format: exactly `parquet` or `json`.
        page_size: records per page, clamped to each endpoint's limits.
        max_pages: the maximum number of search pages per org and day; unlimited by default.
        fetch_lead_details: whether to also land each lead's document.
        lead_limit: for trial runs, the number of leads to keep per org; 0 or less keeps all.
        run_ts: the run timestamp, added to every row the run writes.
        max_rows_per_file: the row limit per output file; defaults to 10,000 activities or 1,000 leads.
    """

    output: str
    start_date: date | None = None
    end_date: date | None = None
    output_format: str = "parquet"
    page_size: int = DEFAULT_PAGE_SIZE
    max_pages: int | None = None
    fetch_lead_details: bool = False
    lead_limit: int = 0
    run_ts: datetime = field(default_factory=lambda: datetime.now(UTC))
    max_rows_per_file: int | None = None

    def __post_init__(self) -> None:
        check_format(self.output_format)
        if not self.output:
            raise ValueError("output must name a folder")
        if self.max_pages is not None and self.max_pages <= 0:
            raise ValueError(f"max_pages must be above 0, not {self.max_pages}")
        for day in (self.start_date, self.end_date):
            if day is not None and type(day) is not date:
                raise TypeError(f"start_date and end_date must be dates, not {day!r}")

    @property
    def window(self) -> DateWindow:
        run_date = as_utc(self.run_ts).date()
        return DateWindow(
            self.start_date or run_date - timedelta(days=1), self.end_date or run_date
        )
