"""Definitions of the three standard feeds, and helpers for reading their records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagmill.functions.fields import Field, at_path, count, each_child, struct_of
from tagmill.operators.lateral import unnest
from tagmill.sources.deliveries import read_deliveries
from tagmill.sources.documents import FILE_KEY, good, parse_files


@dataclass(frozen=True)
class Feed:
    """A feed of XML documents with the root element `root`, whose `record` children become rows.

    A raw table stores each record's index in the `position` column and its tree in `raw_column`.
    `declared` lists the dotted paths agreed with senders, relative to the root. `repeats_rows`
    means the delivery table may contain duplicate rows for a file. For records that are not direct
    children of the root, `under` names the intermediate elements.
    """

    name: str
    root: str
    record: str
    position: str
    raw_column: str = "RECORD"
    declared: tuple[str, ...] = ()
    repeats_rows: bool = False
    under: tuple[str, ...] = ()

    def location(self, data_dir: str) -> str:
        """Return the path of the feed's delivery table under `data_dir`."""
        return f"{data_dir}/{self.name}_files.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's delivery table."""
        return read_deliveries(spark, self.location(data_dir))

    def once_per_file(self, df: DataFrame) -> DataFrame:
        """Deduplicate file-level rows by file key if the feed can contain duplicates."""
        return df.dropDuplicates(list(FILE_KEY)) if self.repeats_rows else df

    def parse(self, files_df: DataFrame, **fields: Field) -> DataFrame:
        """Return one row per file, valid or invalid, with `fields` extracted from its root.

        Deduplication runs after parsing, so only the extracted fields need to be shuffled.
        """
        return self.once_per_file(parse_files(files_df, self.root, **fields))

    def for_records(self, field: Field) -> Field:
        """Build a root-level field that collects `field` from every record into an array."""
        return at_path(self.under, each_child(self.record, field))

    def each_record(self, **fields: Field) -> Field:
        """Build a root-level field that collects a struct of `fields` from every record."""
        return self.for_records(struct_of(**fields))

    def record_count(self) -> Field:
        """Build a root-level field that counts the records."""
        return at_path(self.under, count(self.record))

    def records(self, files_df: DataFrame, **fields: Field) -> DataFrame:
        """Return one row per record in the valid files: file columns, position and `fields`."""
        parsed_df = self.parse(files_df, records=self.each_record(**fields))
        return unnest(good(parsed_df).drop("root_name"), "records", self.position)

    def declared_paths(self) -> list[str]:
        """Return the full path of every declared attribute and element, including ancestors."""
        leaf_paths = [[self.root, *path.split(".")] for path in self.declared]
        return sorted(
            {
                ".".join(segments[: i + 1])
                for segments in leaf_paths
                for i in range(len(segments))
            }
        )


_SET_PATH = "Channel.ContiguousIntervalSets.ContiguousIntervalSet"

# Element and attribute names match the senders' spelling, including `TimePerod`.
METER = Feed(
    name="meter",
    root="Channels",
    record="Channel",
    position="channel_pos",
    raw_column="CHANNELS_CHANNEL",
    declared=(
        "Channel.@StartDate",
        "Channel.@EndDate",
        "Channel.@TimeZone",
        "Channel.@IsRegister",
        "Channel.ChannelID.@ServicePointChannelID",
        f"{_SET_PATH}.@NumberOfReadings",
        f"{_SET_PATH}.TimePerod.@StartTime",
        f"{_SET_PATH}.TimePerod.@EndTime",
        f"{_SET_PATH}.Readings.Reading.@VALUE",
        f"{_SET_PATH}.Readings.Reading.@STATUSREF",
    ),
)
CATALOG = Feed(
    name="catalog",
    root="catalog",
    record="book",
    position="book_pos",
    raw_column="CATALOG_BOOK",
    declared=(
        "book.@id",
        "book.author",
        "book.title",
        "book.genre",
        "book.price",
        "book.publish_date",
        "book.description",
    ),
)
PORTFOLIO = Feed(
    name="portfolio",
    root="portfolio",
    record="stock",
    position="stock_pos",
    raw_column="PORTFOLIO_STOCK",
    declared=(
        "@xmlns:dt",
        "stock.@exchange",
        "stock.name",
        "stock.symbol",
        "stock.price.@dt:dt",
    ),
    repeats_rows=True,
)
FEEDS = (METER, CATALOG, PORTFOLIO)


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the delivery table of every feed."""
    return {feed: feed.read(spark, data_dir) for feed in FEEDS}


def union_across_feeds(
    deliveries: Mapping[Feed, DataFrame],
    transform: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to each feed's files and union the results, adding a `feed` column."""
    feed_dfs = [
        transform(feed, files_df).select(lit(feed.name).alias("feed"), "*")
        for feed, files_df in deliveries.items()
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
