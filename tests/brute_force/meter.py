"""Reference implementations of the meter jobs."""

import json
import math
from collections import Counter, namedtuple
from datetime import timedelta
from functools import cache
from itertools import pairwise, zip_longest
from statistics import mean, median, median_low

from tests.brute_force.documents import (
    Node,
    all_files,
    as_json,
    valid_files,
    group_by,
    truncate_to_hour,
    number,
    records,
    table,
    time,
    total,
    parse_utc,
    wall,
)

SECOND = timedelta(seconds=1)
Reading = namedtuple("Reading", "set pos start end value status")


def channel_id(channel):
    return channel.one("ChannelID").get("ServicePointChannelID")


def get_sets(channel):
    return channel.one("ContiguousIntervalSets").all("ContiguousIntervalSet")


def get_readings(interval_set):
    return interval_set.one("Readings").all("Reading")


def get_periods(interval_set):
    return [child for child in interval_set.children if "StartTime" in child.attributes]


class IntervalSet:
    def __init__(self, file, channel_pos, channel, set_pos, node):
        self.file = file
        self.channel = channel
        self.node = node
        self.place = file.id, channel_pos, set_pos
        self.id = channel_id(channel)
        self.zone = channel.get("TimeZone")
        self.register = channel.get("IsRegister") == "true"
        self.period = (get_periods(node) or [Node()])[0]
        self.start, self.end = parse_utc(self.period.get("StartTime")), parse_utc(
            self.period.get("EndTime")
        )
        self.readings = get_readings(node)
        self.values = [number(reading.get("VALUE")) for reading in self.readings]
        self.sound_period = bool(self.start and self.end and self.start < self.end)
        self.timed = bool(self.id and self.readings and self.sound_period)


@cache
def all_sets(data_dir):
    return [
        IntervalSet(file, channel_pos, channel, set_pos, node)
        for file, channel_pos, channel in records(data_dir, "meter")
        for set_pos, node in enumerate(get_sets(channel))
    ]


def set_versions_by_key(data_dir):
    return group_by(
        [s for s in all_sets(data_dir) if s.timed], lambda s: (s.id, s.start)
    )


def current_sets(data_dir):
    """Return the latest version of each interval set, sorted by channel and period start."""
    return [
        versions[-1] for _, versions in sorted(set_versions_by_key(data_dir).items())
    ]


@cache
def interval_readings(data_dir):
    readings = []
    for s in current_sets(data_dir):
        count, seconds = len(s.readings), (s.end - s.start) // SECOND
        bounds = [s.start + pos * seconds // count * SECOND for pos in range(count + 1)]
        for pos, node in enumerate([] if s.register else s.readings):
            interval = bounds[pos : pos + 2]
            readings.append(
                Reading(s, pos, *interval, s.values[pos], node.get("STATUSREF"))
            )
    return readings


def numeric_readings(data_dir, channel_suffix=""):
    readings = interval_readings(data_dir)
    return [
        r for r in readings if r.value is not None and r.set.id.endswith(channel_suffix)
    ]


def group_by_channel_day(readings):
    return group_by(readings, lambda r: (r.set.id, r.start.date()))


def usage(readings):
    return total(reading.value for reading in readings)


def covered_seconds(readings):
    return sum((reading.end - reading.start) // SECOND for reading in readings)


def complete_day_usage(readings):
    """Return usage by channel and day, for days whose intervals total exactly 24 hours."""
    usage_by_channel = {}
    for (channel, day), day_readings in group_by_channel_day(readings).items():
        if covered_seconds(day_readings) == 86400:
            usage_by_channel.setdefault(channel, {})[day] = usage(day_readings)
    return usage_by_channel


def round_kwh(kwh):
    return kwh and round(kwh, 6)


def iter_cast_errors(channel):
    def get_timestamp_errors(node, *names):
        attributes = [
            (name, node.get(name)) for name in names if name in node.attributes
        ]
        return [
            (name, text, "timestamp") for name, text in attributes if not time(text)
        ]

    for error in get_timestamp_errors(channel, "StartDate", "EndDate"):
        yield None, None, *error
    for set_pos, interval_set in enumerate(get_sets(channel)):
        for child in interval_set.children:
            for error in get_timestamp_errors(child, "StartTime", "EndTime"):
                yield set_pos, None, *error
        for reading_pos, reading in enumerate(get_readings(interval_set)):
            for name, text in reading.attributes.items():
                if number(text) is None:
                    yield set_pos, reading_pos, name, text, "double"


def is_rejected(channels):
    return any(any(iter_cast_errors(channel)) for channel in channels)


def measures(channel):
    for interval_set in get_sets(channel):
        for period in get_periods(interval_set):
            times = wall(period.get("StartTime")), wall(period.get("EndTime"))
            for reading in get_readings(interval_set):
                for value in map(number, reading.attributes.values()):
                    if value < 2:
                        yield channel.get("TimeZone"), channel_id(
                            channel
                        ), value, *times


def staged(file):
    return (
        []
        if is_rejected(file.records)
        else [row for c in file.records for row in measures(c)]
    )


def meter_load(data_dir):
    return [row for file in valid_files(data_dir, "meter") for row in staged(file)]


def staged_by_file(data_dir):
    return [
        (file.id, *row)
        for file in valid_files(data_dir, "meter")
        for row in staged(file)
    ]


def meter_load_restart(data_dir):
    for file in valid_files(data_dir, "meter"):
        if values := [row[2] for row in staged(file)]:
            yield file.id, len(values), sum(values), min(values), max(values)


def dropped_readings(files):
    distinct_channels = {
        (
            channel_id(channel),
            as_json(channel.one("ContiguousIntervalSets").tree()),
        ): channel
        for file in files
        if not is_rejected(file.records)
        for channel in file.records
        if any(measures(channel))
    }
    for channel in distinct_channels.values():
        for set_pos, node in enumerate(get_sets(channel)):
            start = min(
                (wall(child.get("StartTime")) for child in get_periods(node)),
                default=None,
            )
            attribute_values = [
                number(text)
                for r in get_readings(node)
                for text in r.attributes.values()
            ]
            for pos, reading in enumerate(get_readings(node)):
                if (value := number(reading.get("VALUE")) or 0) >= 2:
                    is_staged = start is not None and min(attribute_values) < 2
                    yield channel_id(channel), start, set_pos, pos, value, is_staged


def channel_dates(channel):
    return wall(channel.get("StartDate")), wall(channel.get("EndDate"))


def meter_channel_table(data_dir):
    for file in valid_files(data_dir, "meter"):
        if any(
            error[0] is None
            for channel in file.records
            for error in iter_cast_errors(channel)
        ):
            continue
        for channel_pos, channel in enumerate(file.records):
            header = (
                *channel_dates(channel),
                channel.get("TimeZone"),
                channel_id(channel),
            )
            for set_pos, node in enumerate(get_sets(channel) or [Node()]):
                counts = len(get_sets(channel)), len(get_readings(node))
                yield file.id, channel_pos, set_pos, *header, *counts


def meter_reading_rows(data_dir):
    for s in all_sets(data_dir):
        for pos, reading in enumerate(s.readings):
            yield *s.place, pos, s.id, s.values[pos], reading.get("STATUSREF")


def meter_low_values(data_dir):
    for s in all_sets(data_dir):
        times = wall(s.period.get("StartTime")), wall(s.period.get("EndTime"))
        for value in s.values:
            if s.start and value is not None and value < 2:
                yield s.zone, s.id, value, *times


def reading_attribute_unpivot(data_dir):
    for s in all_sets(data_dir):
        for pos, reading in enumerate(s.readings):
            for name, text in reading.attributes.items():
                yield *s.place, pos, name, text, number(text)


def channel_time_casts(data_dir):
    for file, pos, channel in records(data_dir, "meter"):
        start = time(channel.get("StartDate"))
        end = time(channel.get("EndDate"))
        offset_minutes = start and start.utcoffset() // timedelta(minutes=1)
        elapsed_seconds = start and end and (end - start) // SECOND
        yield file.id, pos, *channel_dates(
            channel
        ), start, end, offset_minutes, elapsed_seconds


def meter_set_audit(data_dir):
    for s in all_sets(data_dir):
        declared_count = s.node.get("NumberOfReadings")
        channel_start = parse_utc(s.channel.get("StartDate"))
        channel_end = parse_utc(s.channel.get("EndDate"))
        findings = {
            "count_mismatch": number(declared_count) != len(s.readings),
            "no_readings": not s.readings,
            "no_channel_id": not s.id,
            "bad_period": not s.sound_period,
            "outside_channel": s.sound_period
            and (
                channel_start
                and s.start < channel_start
                or channel_end
                and s.end > channel_end
            ),
        }
        for finding in filter(findings.get, findings):
            yield *s.place, finding, s.id, declared_count, len(s.readings)


def meter_load_reconciliation(data_dir):
    sets_by_file = group_by(all_sets(data_dir), lambda s: s.file.id)
    for file in valid_files(data_dir, "meter"):
        outcome_counts, extra_row_count = Counter(), 0
        for s in sets_by_file[file.id]:
            if not get_periods(s.node):
                outcome_counts["no_period"] += len(s.values)
                continue
            for value in s.values:
                outcome_counts[
                    "no_value" if value is None else "kept" if value < 2 else "too_high"
                ] += 1
            attributes = [
                item for reading in s.readings for item in reading.attributes.items()
            ]
            extra_values = [
                number(text) for name, text in attributes if name != "VALUE"
            ]
            extra_row_count += sum(v is not None and v < 2 for v in extra_values)
        source_counts = (
            len(file.records),
            len(sets_by_file[file.id]),
            outcome_counts.total(),
        )
        counts = [
            outcome_counts[name]
            for name in ("no_period", "no_value", "too_high", "kept")
        ]
        yield file.id, *source_counts, *counts, extra_row_count, is_rejected(
            file.records
        )


def sender_scorecard(data_dir):
    first_file_by_text = {
        file.text: file for file in reversed(all_files(data_dir, "meter"))
    }
    valid_sets_by_sender = group_by(
        [s for s in all_sets(data_dir) if s.timed], lambda s: s.file.sender
    )
    for sender, files in group_by(
        all_files(data_dir, "meter"), lambda file: file.sender
    ).items():
        delays = [
            (s.file.arrived - s.end) // SECOND for s in valid_sets_by_sender[sender]
        ]
        yield (
            sender,
            len(files),
            sum(not file.good for file in files),
            sum(
                file.good and first_file_by_text[file.text] is not file
                for file in files
            ),
            len(delays),
            sum(delay > 86400 for delay in delays),
            median_low(delays) if delays else None,
            max(delays, default=None),
        )


def meter_corrections_merge(data_dir):
    for s in current_sets(data_dir):
        yield s.id, s.start, s.end, s.file.id, len(s.values), total(s.values)


def meter_restatements(data_dir):
    for key, versions in set_versions_by_key(data_dir).items():
        original, latest = versions[0], versions[-1]
        for pos, (old, new) in enumerate(zip_longest(original.values, latest.values)):
            if old != new:
                yield *key, pos, old, new, original.file.id, latest.file.id


def meter_interval_series(data_dir):
    return [(r.set.id, r.set.start, *r[1:]) for r in interval_readings(data_dir)]


def meter_daily_usage(data_dir):
    for key, readings in group_by_channel_day(numeric_readings(data_dir)).items():
        peak_kw = max(
            (
                r.value * 3600 / covered_seconds([r])
                for r in readings
                if covered_seconds([r])
            ),
            default=None,
        )
        flagged_count = sum(reading.status != "2" for reading in readings)
        yield *key, len(readings), usage(readings), covered_seconds(
            readings
        ), peak_kw, flagged_count


def meter_hourly_load(data_dir):
    readings_by_zone_hour = dict(
        group_by(
            numeric_readings(data_dir, ":1"),
            lambda r: (r.set.zone, truncate_to_hour(r.start)),
        )
    )
    hourly_load = {
        key: usage(readings) for key, readings in readings_by_zone_hour.items()
    }
    for (zone, hour), readings in readings_by_zone_hour.items():
        window = [(zone, hour - timedelta(hours=lag)) for lag in range(24)]
        rolling_avg = mean(hourly_load[key] for key in window if key in hourly_load)
        yield zone, hour, hourly_load[zone, hour], len(
            {r.set.id for r in readings}
        ), rolling_avg


def meter_peak_share(data_dir):
    for day_readings in group_by(
        numeric_readings(data_dir, ":1"), lambda r: r.start.date()
    ).values():
        readings_by_hour = group_by(day_readings, lambda r: truncate_to_hour(r.start))
        peak_hour = min(
            readings_by_hour,
            key=lambda hour: (-round_kwh(usage(readings_by_hour[hour])), hour),
        )
        system_kwh = round_kwh(usage(readings_by_hour[peak_hour]))
        kwh_by_channel = {
            c: round_kwh(usage(rs))
            for c, rs in group_by(
                readings_by_hour[peak_hour], lambda r: r.set.id
            ).items()
        }
        for rank, channel in enumerate(
            sorted(kwh_by_channel, key=lambda c: (-kwh_by_channel[c], c))[:10], 1
        ):
            share = kwh_by_channel[channel] / system_kwh if system_kwh else None
            yield peak_hour, rank, channel, kwh_by_channel[channel], system_kwh, share


def service_point_net_usage(data_dir):
    readings = numeric_readings(data_dir, (":1", ":2"))
    for key, day_readings in group_by(
        readings, lambda r: (r.set.id[:-2], r.start.date())
    ).items():
        import_kwh, export_kwh = (
            usage(r for r in day_readings if r.set.id.endswith(suffix))
            for suffix in (":1", ":2")
        )
        yield *key, round_kwh(import_kwh), round_kwh(export_kwh), round_kwh(
            (import_kwh or 0.0) - (export_kwh or 0.0)
        )


def meter_usage_outliers(data_dir):
    for channel, daily_usage in complete_day_usage(numeric_readings(data_dir)).items():
        rounded_usage = {day: round_kwh(kwh) for day, kwh in daily_usage.items()}
        median_kwh = median(rounded_usage.values())
        median_abs_deviation = median(
            abs(kwh - median_kwh) for kwh in rounded_usage.values()
        )
        for day, kwh in rounded_usage.items():
            if (
                len(daily_usage) >= 7
                and abs(kwh - median_kwh) > 5 * median_abs_deviation + 0.000001
            ):
                yield channel, day, kwh, median_kwh, median_abs_deviation


def meter_coverage_gaps(data_dir):
    for channel, sets in group_by(current_sets(data_dir), lambda s: s.id).items():
        for index, s in enumerate(sets[1:], 1):
            max_prev_end = max(earlier.end for earlier in sets[:index])
            if s.start > max_prev_end:
                yield channel, "gap", max_prev_end, s.start, (
                    s.start - max_prev_end
                ) // SECOND
            elif s.start < max_prev_end:
                end = min(max_prev_end, s.end)
                yield channel, "overlap", s.start, end, (end - s.start) // SECOND


def meter_gap_fill(data_dir):
    for channel, readings in group_by(
        interval_readings(data_dir), lambda r: r.set.id
    ).items():
        readings.sort(key=lambda r: (r.start, r.set.start, r.pos))
        for index, gap in enumerate(readings):
            if gap.value is not None:
                continue
            before = next(
                (r for r in reversed(readings[:index]) if r.value is not None), None
            )
            after = next((r for r in readings[index:] if r.value is not None), None)
            interpolated = before and after and before.value
            if before and after and before.start != after.start:
                fraction = (gap.start - before.start) / (after.start - before.start)
                interpolated += (after.value - before.value) * fraction
            adjacent_values = before and before.value, after and after.value
            yield channel, gap.set.start, gap.pos, gap.start, *adjacent_values, interpolated


def meter_stuck_runs(data_dir):
    runs = []
    for r in interval_readings(data_dir):
        prev = runs and runs[-1][-1]
        if prev and (prev.set.id, prev.end, prev.value) == (r.set.id, r.start, r.value):
            runs[-1].append(r)
        else:
            runs.append([r])
    for run in runs:
        if run[0].value is not None and len(run) >= 2 and covered_seconds(run) >= 64800:
            yield run[0].set.id, run[0].start, run[-1].end, run[0].value, len(run)


def meter_register_check(data_dir):
    readings_by_channel = group_by(numeric_readings(data_dir), lambda r: r.set.id)
    register_sets = [
        s for s in current_sets(data_dir) if s.register and total(s.values) is not None
    ]
    for register_id, sets in group_by(register_sets, lambda s: s.id).items():
        import_readings = (
            readings_by_channel[register_id.rpartition(":")[0] + ":1"]
            if ":" in register_id
            else []
        )
        for prev, curr in pairwise(sorted(sets, key=lambda s: (s.end, s.start))):
            prev_value, curr_value = (
                [v for v in s.values if v is not None][-1] for s in (prev, curr)
            )
            register_delta = round_kwh(curr_value - prev_value)
            interval_kwh = round_kwh(
                usage(r for r in import_readings if prev.end <= r.start < curr.end)
            )
            if register_delta < 0 or interval_kwh is None:
                status = "reset" if register_delta < 0 else "no_data"
            else:
                status = (
                    "match"
                    if abs(register_delta - interval_kwh) < 0.00055
                    else "mismatch"
                )
            yield register_id, curr.start, prev.end, curr.end, register_delta, interval_kwh, status


def get_load_profiles(data_dir):
    """Return `(total usage, normalised hourly profile)` by channel."""
    profiles = {}
    for channel, readings in group_by(
        numeric_readings(data_dir, ":1"), lambda r: r.set.id
    ).items():
        sets = {reading.set for reading in readings}
        offsets = {s: time(s.period.get("StartTime")).utcoffset() for s in sets}
        readings_by_hour = group_by(readings, lambda r: (r.start + offsets[r.set]).hour)
        total_kwh = usage(readings)
        if len(readings_by_hour) == 24 and 0 < total_kwh < math.inf:
            profiles[channel] = total_kwh, [
                usage(readings_by_hour[hour]) / total_kwh for hour in range(24)
            ]
    return profiles


def corrected_usage(data_dir):
    import_sets = [
        s for s in current_sets(data_dir) if s.id.endswith(":1") and not s.register
    ]
    sets_by_zone_day = group_by(
        import_sets, lambda s: (s.zone, wall(s.period.get("StartTime")).date())
    )
    for key, sets in sets_by_zone_day.items():
        values = [value for s in sets for value in s.values]
        yield *key, len(sets), len(values), total(values)


def sender_sessions(data_dir):
    files_by_sender = group_by(all_files(data_dir, "meter"), lambda file: file.sender)
    files_by_sender.pop(None, None)
    for sender, files in files_by_sender.items():
        sessions = [files[:1]]
        for prev_file, file in pairwise(files):
            if file.arrived - prev_file.arrived > timedelta(hours=36):
                sessions.append([])
            sessions[-1].append(file)
        for session in sessions:
            channel_count = sum(len(file.records) for file in session)
            yield sender, session[0].arrived, session[-1].arrived, len(
                session
            ), channel_count


def parse_landed_json(data_dir):
    for row in table(data_dir, "landed_channels"):
        try:
            yield row["run_id"], json.loads(row["channels_channel"] or "null")
        except json.JSONDecodeError:
            yield row["run_id"], None


def as_list(value):
    return value if isinstance(value, list) else [value]


def as_node(tree, name=""):
    """Convert a parsed JSON tree to a Node, storing the original tree in `data`."""
    node = Node(name, data=tree)
    for key, member in tree.items() if isinstance(tree, dict) else ():
        if key.startswith("@"):
            node.attributes[key[1:]] = member
        elif key != "#text":
            node.children += [as_node(item, key) for item in as_list(member)]
    return node


def get_by_path(tree, *keys):
    for key in keys:
        tree = tree.get(key) if isinstance(tree, dict) else None
    return tree


def get_json_type(tree):
    return {dict: "object", list: "array", str: "scalar"}.get(type(tree))


def meter_stage_from_raw(data_dir):
    for run_id, rows in group_by(
        parse_landed_json(data_dir), lambda row: row[0]
    ).items():
        channels = [as_node(tree) for _, tree in rows]
        for channel in [] if is_rejected(channels) else channels:
            for row in measures(channel):
                yield run_id, *channel_dates(channel), *row


def landed_path_extract(data_dir):
    for run_id, tree in parse_landed_json(data_dir):
        sets = get_by_path(tree, "ContiguousIntervalSets", "ContiguousIntervalSet")
        reading = get_by_path(sets, "Readings", "Reading")
        channel = get_by_path(tree, "ChannelID", "@ServicePointChannelID")
        declared_count = get_by_path(sets, "@NumberOfReadings")
        yield run_id, channel, get_json_type(sets), declared_count, get_json_type(
            reading
        ), as_json(reading)


def landed_set_members(data_dir):
    for run_id, tree in parse_landed_json(data_dir):
        channel = as_node(tree)
        for set_pos, node in enumerate(get_sets(channel)):
            for key, member in node.data.items() if isinstance(node.data, dict) else ():
                start = get_by_path(member, "@StartTime")
                text = member if get_json_type(member) == "scalar" else None
                location = run_id, channel_id(channel), set_pos, key
                yield *location, get_json_type(
                    member
                ) or "empty", text, start is not None, wall(start)
