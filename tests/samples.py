"""Builders for small XML samples of the three feeds. All names and values are synthetic."""

from tests.odd_data import element


def book(book_id: str | None, **children: str) -> str:
    return element(
        "book", "".join(element(*child) for child in children.items()), id=book_id
    )


def catalog(*books: str) -> str:
    return element("catalog", "\n".join(books))


def interval_set(day: int, *values: object, status: str = "2") -> str:
    """Build an interval set for one day in November 2024, starting at 04:00 UTC."""
    start, end = (
        f"2024-11-{day_of_month:02}T00:00:00-04:00" for day_of_month in (day, day + 1)
    )
    readings = "".join(
        element("Reading", VALUE=str(value), STATUSREF=status) for value in values
    )
    content = element("TimePerod", StartTime=start, EndTime=end) + element(
        "Readings", readings
    )
    return element("ContiguousIntervalSet", content, NumberOfReadings="96")


def channel(channel_id: str, *interval_sets: str) -> str:
    return element(
        "Channel",
        element("ChannelID", ServicePointChannelID=channel_id)
        + element("ContiguousIntervalSets", "".join(interval_sets)),
        StartDate="2024-11-01T00:00:00-04:00",
        EndDate="2024-11-09T00:00:00-05:00",
        TimeZone="East",
    )


def channels(*records: str) -> str:
    return element("Channels", "\n".join(records))
