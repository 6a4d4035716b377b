"""Shared fragments of the DuckDB reference SQL that sits beside each report.

The reports' reference statements (constants ending in ``_SQL`` in
:mod:`tallyworks.tables`) are written independently of the Spark plans, in
DuckDB's dialect over views named after the tables, and the tests compare the
two. These fragments are the input rules every report shares.
"""

from tallyworks.functions.numbers import decimal_digit_map

_DIGITS_FROM, _DIGITS_TO = decimal_digit_map()

VISIBLE = "NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))"

# Visible log lines, one row per (file_name, offset): copies are identical rows.
LOG_CTE = f"""log AS (
  SELECT DISTINCT file_name, "offset", line FROM log_lines WHERE {VISIBLE}
), log3 AS (
  SELECT file_name, "offset", line, split_part(line, ',', 1) AS ip, split_part(line, ',', 3) AS t
  FROM log WHERE regexp_matches(line, '(?s)^[^,]*,[^,]*,.*[^,]')
)"""

STRICT_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"


def ts_24h(text: str) -> str:
    """DuckDB expression: strict 24-hour reading of ``text``."""
    parts = f"regexp_split_to_array({text}, '[-: ]')"
    return (
        f"CASE WHEN regexp_matches({text}, '{STRICT_TIME}') THEN try(make_timestamp("
        f"CAST({parts}[1] AS BIGINT), CAST({parts}[2] AS BIGINT), CAST({parts}[3] AS BIGINT), "
        f"CAST({parts}[4] AS BIGINT), CAST({parts}[5] AS BIGINT), CAST({parts}[6] AS DOUBLE))) END"
    )


LEGACY_TIME = r"^[ \t]*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)"


def ts_legacy(text: str) -> str:
    """DuckDB expression: lenient 12-hour reading with roll-over."""
    def g(i):
        return f"CAST(regexp_extract({text}, '{LEGACY_TIME}', {i}) AS INTEGER)"

    hour = f"CASE WHEN {g(4)} = 12 THEN 0 ELSE {g(4)} END"
    return (
        f"CASE WHEN regexp_matches({text}, '{LEGACY_TIME}') AND {g(1)} >= 1583 THEN "
        f"make_timestamp({g(1)}, 1, 1, 0, 0, 0) + to_months({g(2)} - 1) + to_days({g(3)} - 1) "
        f"+ to_hours({hour}) + to_minutes({g(5)}) + to_seconds({g(6)}) END"
    )


HITS_CTE = f"""{LOG_CTE}, hits AS (
  SELECT file_name, "offset", ip, ts FROM (SELECT *, {ts_24h('t')} AS ts FROM log3) WHERE ts IS NOT NULL
)"""

LEGACY_HITS_CTE = f"""{LOG_CTE}, hits AS (
  SELECT file_name, "offset", ip, ts FROM (SELECT *, {ts_legacy('t')} AS ts FROM log3) WHERE ts IS NOT NULL
)"""

DEFAULT_RANGE = "ts BETWEEN TIMESTAMP '2016-09-27 12:10:27' AND TIMESTAMP '2016-09-27 16:10:27'"
# '2016-9-27 12:10:27' read on the legacy clock is 00:10:27.
LEGACY_RANGE = "ts BETWEEN TIMESTAMP '2016-09-27 00:10:27' AND TIMESTAMP '2016-09-27 16:10:27'"

# Text lines without a byte-order mark at offset 0 and one trailing CR.
TEXT_CTE = f"""txt0 AS (
  SELECT file_name, "offset",
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM text_lines WHERE {VISIBLE}
), txt AS (
  SELECT file_name, "offset",
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM txt0
)"""

WHITESPACE_WORDS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
SPACE_WORDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
# Unicode lower-casing turns U+0130 into 'i' and a combining dot (U+0307).
LOWER_LINE = "lower(replace(line, chr(304), 'i' || chr(775)))"
NORMALIZED_WORDS = f"regexp_extract_all({LOWER_LINE}, '[a-z0-9_]+')"

PAIRS_CTE = f"""pairs AS (
  SELECT file_name, "offset",
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS value
  FROM pair_lines WHERE {VISIBLE} AND line IS NOT NULL
)"""

COUNT_TEXT = (
    f"regexp_extract(translate(split_part(line, ',', 2), '{_DIGITS_FROM}', '{_DIGITS_TO}'), "
    r"'^[ \t]*([+-]?[0-9]+)[ \t]*$', 1)"
)
COUNTS_CTE = f"""cl AS (
  SELECT file_name, "offset", line,
         regexp_matches(line, '(?s)^[^,]*,.*[^,]') AS two,
         split_part(line, ',', 1) AS key,
         TRY_CAST(NULLIF({COUNT_TEXT}, '') AS BIGINT) AS count
  FROM count_lines WHERE {VISIBLE}
), counts AS (
  SELECT file_name, "offset", key, count FROM cl WHERE two AND count IS NOT NULL
), merged AS (
  SELECT key, CAST(sum(count) AS BIGINT) AS count FROM counts GROUP BY key
)"""

WINDOWS_CTE = f"""win AS (
  SELECT window_id, label, {ts_24h('begin_text')} AS b, {ts_24h('end_text')} AS e FROM time_windows
), per_window AS (
  SELECT window_id, label, ip, count(*) AS count
  FROM hits JOIN win ON hits.ts BETWEEN win.b AND win.e
  GROUP BY window_id, label, ip
)"""
