"""Tests for file validation and path profiling. Error wording and example values may vary."""

from tagmill.plans.intake.validation import validate
from tagmill.queries import intake
from tagmill.sources.feeds import read_feeds
from tests.brute_force import intake as brute_force
from tests.brute_force.documents import ROOTS, all_files
from tests.helpers import assert_rows_equal, run_with_schema_check, collect_rows

INTERVAL_SET_PATH = "Channels.Channel.ContiguousIntervalSets.ContiguousIntervalSet"
DECLARED_FIELDS = {
    "Channels.Channel": "@StartDate @EndDate @TimeZone @IsRegister ContiguousIntervalSets",
    "Channels.Channel.ChannelID": "@ServicePointChannelID",
    INTERVAL_SET_PATH: "@NumberOfReadings Readings",
    f"{INTERVAL_SET_PATH}.TimePerod": "@StartTime @EndTime",
    f"{INTERVAL_SET_PATH}.Readings.Reading": "@VALUE @STATUSREF",
    "catalog.book": "@id author title genre price publish_date description",
    "portfolio": "@xmlns:dt",
    "portfolio.stock": "@exchange name symbol price price.@dt:dt",
}


def test_validation_quarantines_invalid_files_unchanged(spark, data_dir, database):
    verdicts_df = validate(read_feeds(spark, data_dir), f"{database}.quarantine")
    assert_rows_equal(verdicts_df.drop("detail"), brute_force.verdicts(data_dir))

    quarantine_df = spark.table(f"{database}.quarantine").filter(
        "verdict != '' AND detail != ''"
    )
    invalid_files = [
        (feed, f.id, f.text)
        for feed in ROOTS
        for f in all_files(data_dir, feed)
        if not f.good
    ]
    assert_rows_equal(
        quarantine_df.select("feed", "file_id", "xml_text"), invalid_files
    )


def test_unmapped_fields_match_reference(spark, data_dir):
    declared_paths = {
        f"{path}.{name}"
        for path, names in DECLARED_FIELDS.items()
        for name in names.split()
    }
    declared_paths |= {*DECLARED_FIELDS, *ROOTS.values()}
    entries_by_path = brute_force.values_by_path(data_dir)
    expected = [
        (
            *key,
            len(entries),
            len({file.id for file, _ in entries}),
            min(file.arrived for file, _ in entries),
        )
        for key, entries in entries_by_path.items()
        if key[1] not in declared_paths
    ]
    result_df = run_with_schema_check(intake.unmapped_fields, spark, data_dir)
    assert_rows_equal(result_df.drop("example_value"), expected)
    for feed, path, example in collect_rows(
        result_df.select("feed", "path", "example_value")
    ):
        assert example in {value for _, value in entries_by_path[feed, path]}


def test_file_validation_returns_documented_schema(spark, supplied_dir):
    assert not run_with_schema_check(
        intake.file_validation, spark, supplied_dir
    ).isEmpty()
