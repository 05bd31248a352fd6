"""DuckDB SQL equivalents of the ``ingest`` queries."""

from collections.abc import Mapping

from touchline.plans.sql_fragments import VALID_UPDATES, PACKED_COLUMNS, PLAYER_COLUMNS
from touchline.schema import PLAYER_TYPES

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPES = ", ".join(f"('{name}', '{dtype}')" for name, dtype in PLAYER_TYPES.items())

_SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM player_files
)"""
_HEADERS = f"""(
    SELECT file_name, line AS header, fields AS names FROM {_SPLIT_LINES}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
)"""
_DATA_LINES = f"""(
    SELECT * FROM {_SPLIT_LINES} JOIN {_HEADERS} USING (file_name)
    WHERE line != '' AND line != header
)"""
# One row per data line and column, with the field parsed as each candidate type.
_FIELDS = f"""(
    SELECT *,
        IF(regexp_full_match(as_string, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(as_string AS DOUBLE)),
            TRY_CAST(as_string AS DOUBLE), NULL) AS as_double,
        IF(as_double = floor(as_double), TRY_CAST(trim(as_string) AS BIGINT), NULL) AS as_bigint,
        TRY_CAST(as_bigint AS INT) AS as_int,
        IF(regexp_full_match(as_string, '{_DATE_PATTERN}') AND as_string NOT LIKE '0000%',
            TRY_CAST(as_string AS DATE), NULL) AS as_date
    FROM (
        SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS as_string
        FROM {_DATA_LINES}
    )
)"""


def typed_lines(column_types: Mapping[str, str]) -> str:
    """Build a subquery with one row per data line: ``file_name`` and the given typed columns."""
    columns = (
        f"max(as_{dtype}) FILTER (name = '{n}') AS {n}"
        for n, dtype in column_types.items()
    )
    return f"(SELECT file_name, {', '.join(columns)} FROM {_FIELDS} GROUP BY file_name, line_no)"


ROSTER_AFTER_CSV_ROUND_TRIP = "SELECT * FROM players"

INFERRED_FILE_SCHEMA = f"""
WITH fits AS (
    SELECT name, count(*) AS value_count, CASE
        WHEN bool_and(digits AND as_int IS NOT NULL) THEN 'int'
        WHEN bool_and(digits AND as_bigint IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(as_string, '{_NUMBER_PATTERN}|NaN')) THEN 'double'
        WHEN bool_and(as_date IS NOT NULL) THEN 'date'
    END AS kind
    FROM (SELECT *, regexp_full_match(as_string, '[+-]?[0-9]+') AS digits FROM {_FIELDS})
    WHERE as_string IS NOT NULL GROUP BY name
), named AS (
    SELECT name, count(DISTINCT file_name) AS file_count
    FROM (SELECT file_name, unnest(names) AS name FROM {_HEADERS})
    WHERE name IS NOT NULL GROUP BY name
)
SELECT name AS column_name, coalesce(kind, 'string') AS inferred_type, file_count,
    coalesce(value_count, 0) AS value_count
FROM named LEFT JOIN fits USING (name)
"""

FILE_VALIDATION = f"""
WITH faults AS (
    SELECT file_name, line_no,
        count(*) FILTER (name IN ('player_id', 'fifa_version') AND NOT lost) < 2 AS bad_key,
        bool_or(lost AND as_string IS NOT NULL) AS malformed
    FROM (
        SELECT *, CASE kind
            WHEN 'int' THEN as_int IS NULL WHEN 'bigint' THEN as_bigint IS NULL
            WHEN 'double' THEN as_double IS NULL WHEN 'date' THEN as_date IS NULL
        END AS lost
        FROM {_FIELDS} LEFT JOIN (VALUES {_TYPES}) known(name, kind) USING (name)
    ) GROUP BY ALL
)
SELECT file_name, count(line) AS data_lines,
    count(*) FILTER (len(fields) != len(h.names)) AS ragged_lines,
    count(*) FILTER (bad_key) AS bad_key_lines,
    count(*) FILTER (malformed) AS malformed_lines,
    count(line) - count(DISTINCT line) AS repeated_lines,
    ({len(PLAYER_TYPES)} - len(list_intersect(any_value(h.names), {list(PLAYER_TYPES)})))::INT
        AS missing_columns
FROM {_HEADERS} h
LEFT JOIN (SELECT * FROM {_DATA_LINES} JOIN faults USING (file_name, line_no)) USING (file_name)
GROUP BY file_name
"""

LOADED_RECORDS = f"""
SELECT DISTINCT {PACKED_COLUMNS} FROM {typed_lines(PLAYER_TYPES)}
WHERE player_id IS NOT NULL AND fifa_version IS NOT NULL
"""

MERGED_ROSTER = f"""
SELECT {PACKED_COLUMNS}, update_id, CASE
    WHEN update_id IS NULL THEN 'kept'
    WHEN bool_or(update_id IS NULL) OVER edition THEN 'updated'
    ELSE 'inserted'
END AS action
FROM (
    SELECT {PLAYER_COLUMNS}, NULL AS update_id FROM players
    UNION ALL SELECT {PLAYER_COLUMNS}, update_id FROM {VALID_UPDATES}
)
WINDOW edition AS (PARTITION BY player_id, fifa_version)
QUALIFY row_number() OVER (edition ORDER BY fifa_update DESC, update_id DESC NULLS LAST) = 1
"""
