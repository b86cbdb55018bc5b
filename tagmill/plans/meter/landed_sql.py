"""DuckDB reference queries for independently verifying the `landed_channels` jobs."""

_TREES_SQL = """
    SELECT run_id,
           CASE WHEN json_valid(channels_channel) THEN channels_channel::JSON END AS tree
    FROM landed_channels"""


def _as_array(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN ({json_expr})::JSON[] ELSE [{json_expr}] END"


def _first_item(json_expr: str) -> str:
    return f"({_as_array(json_expr)})[1]"


def _node_kind(json_expr: str) -> str:
    return f"""
        CASE json_type({json_expr}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                               WHEN 'VARCHAR' THEN 'scalar' END"""


def _wall_time(text_expr: str) -> str:
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""
        CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(Z|[+-]{hh_mm_pattern})')
             THEN try_cast(left({text_expr}, 19) AS TIMESTAMP) END"""


def _is_invalid_time(text_expr: str) -> str:
    return f"(({text_expr}) IS NOT NULL AND {_wall_time(text_expr)} IS NULL)"


_SETS_SQL = f"""
    SELECT run_id, tree,
           {_first_item("tree -> 'ChannelID'")} ->> '@ServicePointChannelID' AS servicepointchannelid,
           CAST(generate_subscripts(sets, 1) - 1 AS INTEGER) AS set_pos, unnest(sets) AS set_tree
    FROM (SELECT *, {_first_item("tree -> 'ContiguousIntervalSets'")} AS container,
                 {_as_array("container -> 'ContiguousIntervalSet'")} AS sets
          FROM ({_TREES_SQL}))"""

NESTED_PATHS_SQL = f"""
    SELECT run_id, tree -> 'ChannelID' ->> '@ServicePointChannelID' AS servicepointchannelid,
           {_node_kind("sets")} AS set_kind, sets ->> '@NumberOfReadings' AS declared_count,
           {_node_kind("reading")} AS reading_kind,
           CASE WHEN reading_kind IS NOT NULL THEN json_normalize(reading) END AS reading_json
    FROM (SELECT *, tree -> 'ContiguousIntervalSets' -> 'ContiguousIntervalSet' AS sets,
                 sets -> 'Readings' -> 'Reading' AS reading
          FROM ({_TREES_SQL}))"""

SET_MEMBERS_SQL = f"""
    SELECT run_id, servicepointchannelid, set_pos, member.key AS member_key,
           coalesce({_node_kind("member.value")}, 'empty') AS member_kind,
           CASE WHEN member_kind = 'scalar' THEN member.value ->> '$' END AS member_text,
           (member.value ->> '@StartTime') IS NOT NULL AS has_start,
           {_wall_time("member.value ->> '@StartTime'")} AS mon_start
    FROM ({_SETS_SQL}), json_each(set_tree) AS member
    WHERE json_type(set_tree) = 'OBJECT'"""

STAGED_MEASURES_SQL = rf"""
    WITH sets AS MATERIALIZED (SELECT row_number() OVER () AS set_no, * FROM ({_SETS_SQL})),
    children AS (
        SELECT set_no, run_id, unnest({_as_array("member.value")}) AS child
        FROM sets, json_each(set_tree) AS member),
    readings AS (
        SELECT set_no, run_id, unnest({_as_array("container -> 'Reading'")}) AS reading
        FROM (SELECT *, {_first_item("set_tree -> 'Readings'")} AS container FROM sets)),
    numbers AS (
        SELECT set_no, run_id, trim(attribute.value ->> '$', E' \t\r\n') AS text,
               CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS the_measure
        FROM readings, json_each(reading) AS attribute
        WHERE attribute.key LIKE '@%'),
    rejected AS (
        SELECT run_id FROM ({_TREES_SQL})
        WHERE {_is_invalid_time("tree ->> '@StartDate'")} OR {_is_invalid_time("tree ->> '@EndDate'")}
        UNION SELECT run_id FROM children
        WHERE {_is_invalid_time("child ->> '@StartTime'")} OR {_is_invalid_time("child ->> '@EndTime'")}
        UNION SELECT run_id FROM numbers WHERE the_measure IS NULL)
    SELECT run_id,
           {_wall_time("tree ->> '@StartDate'")} AS reading_startdate,
           {_wall_time("tree ->> '@EndDate'")} AS reading_enddate,
           tree ->> '@TimeZone' AS ch_timezone, servicepointchannelid, the_measure,
           {_wall_time("child ->> '@StartTime'")} AS mon_start,
           {_wall_time("child ->> '@EndTime'")} AS mon_end
    FROM sets JOIN children USING (set_no, run_id) JOIN numbers USING (set_no, run_id)
    WHERE mon_start IS NOT NULL AND the_measure < 2 AND run_id NOT IN (FROM rejected)"""
