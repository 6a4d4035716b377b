"""The jobs over a folder of line tables, one function per report.

Each function takes a Spark session and a folder holding the Parquet tables
``log_lines``, ``text_lines``, ``pair_lines``, ``count_lines`` and
``time_windows`` (see the README for their columns) and returns the report as a
DataFrame without running it. Shared input rules:

* rows of files whose names start with '_' or '.' are skipped, as a folder
  reader skips temporary and hidden files;
* a (file_name, offset) pair is one line: re-delivered copies in ``log_lines``
  count once. ``text_lines``, ``pair_lines`` and ``count_lines`` are recorded
  with one row per pair, so their jobs skip that shuffle;
* text lines lose a byte-order mark at offset 0 and one trailing CR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.fields import field, field_or_null, has_fields
from tallyworks.functions.files import file_stem
from tallyworks.functions.times import format_stamp, legacy_fields, legacy_time, parse_time_24h
from tallyworks.operators.aggregate import item_multiplicities
from tallyworks.operators.ranking import DEFAULT_LEVELS, sort_by_count
from tallyworks.plans import access, citations, counts, index, visits, words
from tallyworks.reference_sql import (
    COUNTS_CTE,
    DEFAULT_RANGE,
    HITS_CTE,
    LEGACY_HITS_CTE,
    LEGACY_RANGE,
    LOG_CTE,
    LOWER_LINE,
    NORMALIZED_WORDS,
    PAIRS_CTE,
    SPACE_WORDS,
    TEXT_CTE,
    VISIBLE,
    WHITESPACE_WORDS,
    WINDOWS_CTE,
    ts_24h,
    ts_legacy,
)
from tallyworks.sinks.sequence import read_sequence_counts, write_sequence_counts
from tallyworks.sinks.text import read_by_stem, write_by_stem, write_lines
from tallyworks.sources.counts import parse_counts as parse_count_lines
from tallyworks.sources.counts import rejected_count_lines
from tallyworks.sources.generator import generate_access_log
from tallyworks.sources.lines import (
    distinct_lines,
    read_line_table,
    read_lines,
    read_table,
    text_of_lines,
    visible_lines,
)
from tallyworks.sources.logs import log_hits, rejected_log_lines
from tallyworks.sources.pairs import parse_pairs as parse_pair_lines
from tallyworks.sources.pairs import swap_pairs as swap_pair_columns
from tallyworks.storage import checkpoint, remove_path, scratch_path

# Inputs ---------------------------------------------------------------------


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible log lines, copies not yet removed (callers remove them after filtering)."""
    return read_line_table(spark, tables_dir, "log_lines", distinct=False)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text lines, cleaned of byte-order marks and trailing CRs."""
    return text_of_lines(read_line_table(spark, tables_dir, "text_lines", distinct=False))


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "pair_lines", distinct=False)


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "count_lines", distinct=False)


def hits(spark, tables_dir, *, clock="24h", begin=None, end=None, ranged=True, on_malformed="drop", distinct=True):
    """Parsed hits, by default without re-delivered copies; ``ranged`` fills in bounds that aren't given."""
    if ranged:
        begin, end = access.time_range(clock, begin, end)
    return log_hits(
        log_lines(spark, tables_dir), clock=clock, begin=begin, end=end, on_malformed=on_malformed, distinct=distinct
    )


# Counts files -----------------------------------------------------------------


PARSE_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT file_name, \"offset\", key, count FROM counts"


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, offset, key, count) of every valid ``key,count`` line."""
    return parse_count_lines(count_lines(spark, tables_dir))


MERGE_COUNT_FILES_SQL = f"WITH {COUNTS_CTE} SELECT key, count FROM merged"


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, count): partial counts summed per key."""
    return counts.merged_counts(parse_counts(spark, tables_dir))


TOP_COUNT_LEVELS_FROM_FILES_SQL = f"WITH {COUNTS_CTE} SELECT key, count FROM merged QUALIFY dense_rank() OVER (ORDER BY count DESC) <= 11"


def top_count_levels_from_files(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """(key, count) for keys among the 11 highest merged totals."""
    return counts.top_merged_counts(parse_counts(spark, tables_dir), levels)


RANK_COUNT_FILES_SQL = f"WITH {COUNTS_CTE} SELECT count, key FROM merged"


def rank_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(count, key) of all merged totals, highest first."""
    return sort_by_count(counts.ranked_counts(parse_counts(spark, tables_dir)), "count", "key")


MALFORMED_COUNT_LINES_SQL = f"""WITH {COUNTS_CTE}
SELECT file_name, "offset", line, reason FROM (
  SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN NOT two THEN 'fields' WHEN count IS NULL THEN 'count' END AS reason
  FROM cl) WHERE reason IS NOT NULL"""


def malformed_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, offset, line, reason) of lines that are not ``key,count``."""
    return rejected_count_lines(count_lines(spark, tables_dir))


def count_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parse_counts, but any null or malformed line fails the run."""
    return parse_count_lines(count_lines(spark, tables_dir), on_malformed="fail")


# Word counts --------------------------------------------------------------------


WORD_COUNT_SQL = f"WITH {TEXT_CTE} SELECT word, count(*) AS count FROM (SELECT unnest({WHITESPACE_WORDS}) AS word FROM txt) GROUP BY word"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(text_lines(spark, tables_dir), "whitespace")


WORD_COUNT_SPACE_SQL = f"WITH {TEXT_CTE} SELECT word, count(*) AS count FROM (SELECT unnest({SPACE_WORDS}) AS word FROM txt WHERE line IS NOT NULL) GROUP BY word"


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(text_lines(spark, tables_dir), "space")


WORD_FREQUENCY_RANKING_SQL = f"WITH {TEXT_CTE} SELECT count(*) AS count, word FROM (SELECT unnest({NORMALIZED_WORDS}) AS word FROM txt) GROUP BY word"


def word_frequency_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_count(words.word_frequency_ranking(text_lines(spark, tables_dir)), "count", "word")


WORD_COUNT_BY_FILE_SQL = f"WITH {TEXT_CTE} SELECT file_name, word, count(*) AS count FROM (SELECT file_name, unnest({WHITESPACE_WORDS}) AS word FROM txt) GROUP BY file_name, word"


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_by_file(text_lines(spark, tables_dir), "whitespace")


TOP_WORDS_SQL = f"WITH {TEXT_CTE} SELECT word, count(*) AS count FROM (SELECT unnest({NORMALIZED_WORDS}) AS word FROM txt) GROUP BY word QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 11"


def top_words(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    return words.top_words(text_lines(spark, tables_dir), levels)


WORD_RELEVANCE_BY_FILE_SQL = f"""WITH {TEXT_CTE}, counts AS (
  SELECT file_name, word, count(*) AS count FROM (SELECT file_name, unnest({NORMALIZED_WORDS}) AS word FROM txt) GROUP BY ALL)
SELECT file_name, word, count,
       count / sum(count) OVER (PARTITION BY file_name) * ln((SELECT count(DISTINCT file_name) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
FROM counts"""


def word_relevance_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file is about: its words, weighed against how many files use them."""
    return words.word_relevance_by_file(text_lines(spark, tables_dir))


WORD_NEIGHBOURS_SQL = f"""WITH {TEXT_CTE}, pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second, count(*) AS count
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM (SELECT {NORMALIZED_WORDS} AS w FROM txt)) GROUP BY ALL)
SELECT first, second, count, sum(count) OVER (PARTITION BY first) * sum(count) OVER (PARTITION BY second) / (SELECT sum(count) FROM pairs) AS expected
FROM pairs"""


def word_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words, how often they stand together and how often chance would put them there."""
    return words.word_neighbours(text_lines(spark, tables_dir))


TOKENIZE_WHITESPACE_SQL = f"WITH {TEXT_CTE} SELECT file_name, \"offset\", CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS position, unnest(w) AS word FROM (SELECT file_name, \"offset\", {WHITESPACE_WORDS} AS w FROM txt)"


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.words(text_lines(spark, tables_dir), "whitespace", positions=True)


TOKENIZE_SPACE_SQL = f"WITH {TEXT_CTE} SELECT file_name, \"offset\", CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS position, unnest(w) AS word FROM (SELECT file_name, \"offset\", {SPACE_WORDS} AS w FROM txt WHERE line IS NOT NULL)"


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.words(text_lines(spark, tables_dir), "space", positions=True)


TOKENIZE_NORMALIZED_SQL = f"WITH {TEXT_CTE} SELECT file_name, \"offset\", CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS position, unnest(w) AS word FROM (SELECT file_name, \"offset\", {NORMALIZED_WORDS} AS w FROM txt)"


def tokenize_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.words(text_lines(spark, tables_dir), "normalized", positions=True)


NORMALIZE_LINES_SQL = f"WITH {TEXT_CTE} SELECT file_name, \"offset\", regexp_replace({LOWER_LINE}, '[^a-z0-9_]', ' ', 'g') AS text FROM txt WHERE line IS NOT NULL"


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.normalized_lines(text_lines(spark, tables_dir))


SEQUENCE_COUNTS_ROUND_TRIP_SQL = WORD_COUNT_SQL


def sequence_counts_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts handed over through a binary (Text, IntWritable) file and read back.

    The read-back rows are checkpointed before the hand-over file is deleted,
    so the result outlives it.
    """
    path = scratch_path(spark, "word-counts-seq")
    try:
        write_sequence_counts(word_count(spark, tables_dir), path)
        return checkpoint(read_sequence_counts(spark, path))
    finally:
        remove_path(spark, path)


# Access logs ---------------------------------------------------------------------


PARSE_ACCESS_LOG_SQL = f"WITH {HITS_CTE} SELECT file_name, \"offset\", ip, ts FROM hits"


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(spark, tables_dir, ranged=False)


PARSE_ACCESS_LOG_LEGACY_SQL = f"WITH {LEGACY_HITS_CTE} SELECT file_name, \"offset\", ip, ts FROM hits"


def parse_access_log_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(spark, tables_dir, clock="legacy", ranged=False)


def access_log_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parse_access_log, but a null or short line fails the run."""
    return hits(spark, tables_dir, ranged=False, on_malformed="fail")


MALFORMED_LOG_LINES_SQL = f"""WITH {LOG_CTE}
SELECT file_name, "offset", line, reason FROM (
  SELECT *, CASE WHEN line IS NULL THEN 'null'
                 WHEN NOT regexp_matches(line, '(?s)^[^,]*,[^,]*,.*[^,]') THEN 'fields'
                 WHEN ({ts_24h("split_part(line, ',', 3)")}) IS NULL THEN 'time' END AS reason
  FROM log) WHERE reason IS NOT NULL"""


def malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_log_lines(log_lines(spark, tables_dir))


SPLIT_LOG_FIELDS_SQL = f"""WITH {LOG_CTE}
SELECT file_name, "offset", f[1] AS f0, f[2] AS f1, f[3] AS f2 FROM (
  SELECT file_name, "offset",
         CASE WHEN strpos(line, ',') = 0 THEN [line] WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM log WHERE line IS NOT NULL)"""


def split_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, offset, f0, f1, f2) with Java split rules; null past the last field."""
    line = F.col("line")
    fields = log_lines(spark, tables_dir).where(line.isNotNull()).select(
        "file_name", "offset", *[field_or_null(line, i).alias(f"f{i}") for i in range(3)]
    )
    return distinct_lines(fields)


HITS_IN_RANGE_SQL = f"WITH {HITS_CTE} SELECT file_name, \"offset\", ip, ts FROM hits WHERE {DEFAULT_RANGE}"


def hits_in_range(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    return hits(spark, tables_dir, begin=begin, end=end)


IP_HITS_ALL_TIME_SQL = f"WITH {HITS_CTE} SELECT ip, count(*) AS count FROM hits GROUP BY ip"


def ip_hits_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.ip_counts_total(hits(spark, tables_dir, ranged=False))


IP_COUNTS_BY_DAY_SQL = f"WITH {HITS_CTE} SELECT CAST(ts AS DATE) AS day, ip, count(*) AS count FROM hits GROUP BY ALL"


def ip_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per calendar day (24-hour clock, no range) and client address."""
    return access.ip_counts_by_day(hits(spark, tables_dir, ranged=False))


IP_COUNTS_BY_FILE_SQL = f"WITH {HITS_CTE} SELECT file_name, ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY file_name, ip"


def ip_counts_by_file(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    return access.ip_counts_by_file(hits(spark, tables_dir, begin=begin, end=end))


IP_COUNTS_TOTAL_SQL = f"WITH {HITS_CTE} SELECT ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY ip"


def ip_counts_total(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    return access.ip_counts_total(hits(spark, tables_dir, begin=begin, end=end))


TOP_IPS_SQL = f"WITH {HITS_CTE} SELECT ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY ip QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 11"


def top_ips(spark: SparkSession, tables_dir: str, begin=None, end=None, levels: int = DEFAULT_LEVELS) -> DataFrame:
    return access.top_ips(hits(spark, tables_dir, begin=begin, end=end), levels)


IP_COUNTS_BY_FILE_LEGACY_SQL = f"WITH {LEGACY_HITS_CTE} SELECT file_name, ip, count(*) AS count FROM hits WHERE {LEGACY_RANGE} GROUP BY file_name, ip"


def ip_counts_by_file_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.ip_counts_by_file(hits(spark, tables_dir, clock="legacy"))


IP_COUNTS_TOTAL_LEGACY_SQL = f"WITH {LEGACY_HITS_CTE} SELECT ip, count(*) AS count FROM hits WHERE {LEGACY_RANGE} GROUP BY ip"


def ip_counts_total_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.ip_counts_total(hits(spark, tables_dir, clock="legacy"))


TOP_IPS_LEGACY_SQL = f"WITH {LEGACY_HITS_CTE} SELECT ip, count(*) AS count FROM hits WHERE {LEGACY_RANGE} GROUP BY ip QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 11"


def top_ips_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.top_ips(hits(spark, tables_dir, clock="legacy"))


IP_COUNTS_ROLLUP_SQL = f"""WITH {HITS_CTE}
SELECT file_name, ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY file_name, ip
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS file_name, ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY ip"""


def ip_counts_rollup(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    return access.ip_counts_rollup(hits(spark, tables_dir, begin=begin, end=end))


TOP_IPS_BY_FILE_SQL = f"""WITH {HITS_CTE}
SELECT file_name, ip, count(*) AS count FROM hits WHERE {DEFAULT_RANGE} GROUP BY file_name, ip
QUALIFY dense_rank() OVER (PARTITION BY file_name ORDER BY count(*) DESC) <= 11"""


def top_ips_by_file(spark: SparkSession, tables_dir: str, begin=None, end=None, levels: int = DEFAULT_LEVELS) -> DataFrame:
    return access.top_ips_by_file(hits(spark, tables_dir, begin=begin, end=end), levels)


IP_COUNTS_PER_WINDOW_SQL = f"WITH {HITS_CTE}, {WINDOWS_CTE} SELECT window_id, label, ip, count FROM per_window"


def ip_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.ip_counts_per_window(
        hits(spark, tables_dir, ranged=False, distinct=False), read_table(spark, tables_dir, "time_windows")
    )


TOP_IPS_PER_WINDOW_SQL = f"WITH {HITS_CTE}, {WINDOWS_CTE} SELECT window_id, label, ip, count FROM per_window QUALIFY dense_rank() OVER (PARTITION BY window_id ORDER BY count DESC) <= 11"


def top_ips_per_window(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    return access.top_ips_per_window(
        hits(spark, tables_dir, ranged=False, distinct=False), read_table(spark, tables_dir, "time_windows"), levels
    )


FILE_STEMS_SQL = f"SELECT DISTINCT file_name, regexp_replace(file_name, '\\.[^.]*$', '') AS stem FROM log_lines WHERE {VISIBLE}"


def file_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "log_lines").select("file_name")
    return visible_lines(names).distinct().select("file_name", file_stem(F.col("file_name")).alias("stem"))


PARSE_LOG_TIMES_SQL = f"WITH {LOG_CTE} SELECT t AS time_text, {ts_24h('t')} AS ts_24h, {ts_legacy('t')} AS ts_legacy FROM (SELECT DISTINCT t FROM log3)"


def parse_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct time text with its 24-hour and legacy readings."""
    line = F.col("line")
    texts = (
        log_lines(spark, tables_dir)
        .where(has_fields(line, 3))
        .select(field(line, 2).alias("time_text"))
        .distinct()
    )
    staged = texts.select("time_text", legacy_fields(F.col("time_text")).alias("_legacy"))
    return staged.select(
        "time_text",
        parse_time_24h(F.col("time_text")).alias("ts_24h"),
        legacy_time(F.col("_legacy")).alias("ts_legacy"),
    )


FORMAT_LOG_TIME_SQL = f"WITH {HITS_CTE} SELECT file_name, \"offset\", strftime(ts, '%Y%m%d%I%M%S') AS stamp FROM hits"


def format_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(spark, tables_dir, ranged=False).select(
        "file_name", "offset", format_stamp(F.col("ts")).alias("stamp")
    )


WRITE_COUNTS_BY_STEM_SQL = f"""WITH {HITS_CTE}
SELECT regexp_replace(file_name, '\\.[^.]*$', '') AS stem, ip || ',' || count(*) AS line
FROM hits WHERE {DEFAULT_RANGE} GROUP BY file_name, ip"""


def write_counts_by_stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ip_counts_by_file written as ``ip,count`` lines per stem folder, then read back."""
    path = scratch_path(spark, "counts-by-stem")
    write_by_stem(ip_counts_by_file(spark, tables_dir), path, "ip", "count")
    return read_by_stem(spark, path)


VISITS_CTE = """visited AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts, file_name, "offset" ROWS UNBOUNDED PRECEDING) AS visit FROM (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, file_name, "offset") <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM hits))"""
IP_VISITS_SQL = f"WITH {HITS_CTE}, {VISITS_CTE} SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits FROM visited GROUP BY ip, visit"


def ip_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = visits.VISIT_GAP_MINUTES) -> DataFrame:
    """Each address's hits grouped into visits, which end when it stays silent for longer than the gap."""
    return visits.visits(hits(spark, tables_dir, ranged=False), gap_minutes)


VISITORS_BY_DAY_SQL = f"""WITH {HITS_CTE}, daily AS (
  SELECT DISTINCT CAST(ts AS DATE) AS day, ip, count(*) OVER (PARTITION BY CAST(ts AS DATE)) AS hits,
         min(CAST(ts AS DATE)) OVER (PARTITION BY ip) AS first_day FROM hits)
SELECT day, any_value(hits) AS hits, count(*) AS ips, count(*) FILTER (WHERE day = first_day) AS new_ips FROM daily GROUP BY day"""


def visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, addresses and addresses seen for the first time, per day."""
    return visits.visitors_by_day(hits(spark, tables_dir, ranged=False))


PEAK_RATE_BY_IP_SQL = f"""WITH {HITS_CTE}, seconds AS (SELECT ip, ts, count(*) AS n FROM hits GROUP BY ip, ts), spans AS (
  SELECT ip, ts, sum(n) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS hits FROM seconds)
SELECT ip, CAST(hits AS BIGINT) AS peak_hits, ts AS peak_at FROM spans QUALIFY row_number() OVER (PARTITION BY ip ORDER BY hits DESC, ts) = 1"""


def peak_rate_by_ip(spark: SparkSession, tables_dir: str, span_seconds: int = visits.SPAN_SECONDS) -> DataFrame:
    """Each address's busiest minute, as a basis for rate limits."""
    return visits.peak_rates(hits(spark, tables_dir, ranged=False), span_seconds)


def page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with the page, status and sent bytes of their lines, as texts; a missing field is empty."""
    def part(i: int):
        return F.split_part("line", F.lit(","), F.lit(i))

    fields = {"page": visits.requested_page(part(4)), "status": part(5), "sent": part(6)}
    return log_hits(log_lines(spark, tables_dir).withColumns(fields), keep=tuple(fields))


REQUESTS_CTE = r"""requests AS (
  SELECT hits.*, regexp_extract(regexp_replace(split_part(line, ',', 4), '^[^ ]* ', ''), '^[^ ?]*') AS page,
         split_part(line, ',', 5) AS status, split_part(line, ',', 6) AS sent
  FROM hits JOIN log USING (file_name, "offset"))"""
PAGE_REPORT_SQL = f"""WITH {HITS_CTE}, {REQUESTS_CTE}
SELECT page, count(*) AS hits, count(DISTINCT ip) AS ips, count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9][0-9]')) AS errors,
       CAST(sum(CASE WHEN regexp_full_match(sent, '[0-9]{{1,15}}') THEN CAST(sent AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM requests GROUP BY page"""


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand, audience, errors and bytes sent of every requested page."""
    return visits.page_demand(page_requests(spark, tables_dir))


PAGE_FLOW_SQL = f"""WITH {HITS_CTE}, {REQUESTS_CTE}, following AS (
  SELECT page, ts, lead(page) OVER w AS next_page, lead(ts) OVER w AS next_ts FROM requests
  WINDOW w AS (PARTITION BY ip ORDER BY ts, file_name, "offset"))
SELECT page AS from_page, next_page AS to_page, count(*) AS steps FROM following WHERE next_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL"""


def page_flow(spark: SparkSession, tables_dir: str, gap_minutes: int = visits.VISIT_GAP_MINUTES) -> DataFrame:
    """How often each page is followed by each other within a visit."""
    return visits.page_steps(page_requests(spark, tables_dir).drop("status", "sent"), gap_minutes)


LOAD_TEST_LOG_SQL = f"WITH {LOG_CTE} SELECT '192.168.0.' || i || ' 20160927041027' AS line FROM (SELECT unnest(range(1, count(*) + 1)) AS i FROM log)"


def load_test_log(spark: SparkSession, tables_dir: str, n: int | None = None, ts: str = "2016-09-27 16:10:27") -> DataFrame:
    """Load-test lines, one made-up client each; by default as many as the collected logs have."""
    if n is None:
        n = distinct_lines(log_lines(spark, tables_dir).select("file_name", "offset")).count()
    return generate_access_log(spark, n, ts)


# Pairs -----------------------------------------------------------------------------


PARSE_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT file_name, \"offset\", key, value FROM pairs"


def parse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_pair_lines(pair_lines(spark, tables_dir))


SWAP_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT file_name, \"offset\", value AS key, key AS value FROM pairs"


def swap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return swap_pair_columns(parse_pairs(spark, tables_dir))


INVERTED_INDEX_SQL = f"WITH {PAIRS_CTE} SELECT value, coalesce(string_agg(nullif(key, ''), ',' ORDER BY key), '') AS keys FROM pairs GROUP BY value"


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.inverted_index(parse_pairs(spark, tables_dir))


POSTING_LISTS_SQL = f"WITH {PAIRS_CTE} SELECT value, coalesce(list(key ORDER BY key) FILTER (WHERE key <> ''), CAST([] AS VARCHAR[])) AS keys FROM pairs GROUP BY value"


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.posting_list_index(parse_pairs(spark, tables_dir))


POSTING_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT value, key, count(*) AS multiplicity FROM pairs WHERE key <> '' GROUP BY value, key"


def posting_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value, key, multiplicity): the index for values whose list is too long for one row."""
    return item_multiplicities(parse_pairs(spark, tables_dir))


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, its day by name, its hits, and those of an earlier day.

    The day is the first run of exactly eight digits that is a real yyyymmdd
    date; a file without one has no late lines to count (null).
    """
    day = F.expr(
        "filter(transform(regexp_extract_all(file_name, '(?<![0-9])[0-9]{8}(?![0-9])', 0), "
        "d -> try_to_date(d, 'yyyyMMdd')), d -> d is not null)"
    )
    files = log_lines(spark, tables_dir).select("file_name").distinct()
    per_day = hits(spark, tables_dir, ranged=False).groupBy("file_name", F.to_date("ts").alias("day")).count()
    joined = files.withColumn("file_day", F.get(day, F.lit(0))).join(per_day, "file_name", "left")
    late = F.sum(F.when(F.col("day") < F.col("file_day"), F.col("count")).otherwise(0))
    return joined.groupBy("file_name", "file_day").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("hits"),
        F.when(F.col("file_day").isNotNull(), late).alias("late_lines"),
    )


CITATION_COUNTS_SQL = f"WITH {PAIRS_CTE} SELECT value, count(*) FILTER (WHERE key <> '') AS count FROM pairs GROUP BY value"


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.citation_counts(parse_pairs(spark, tables_dir))


TOP_CITED_SQL = f"WITH {PAIRS_CTE} SELECT value, count(*) FILTER (WHERE key <> '') AS count FROM pairs GROUP BY value QUALIFY dense_rank() OVER (ORDER BY count(*) FILTER (WHERE key <> '') DESC) <= 11"


def top_cited(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    return index.top_cited(parse_pairs(spark, tables_dir), levels)


def citation_rank(spark: SparkSession, tables_dir: str, damping: float = citations.DAMPING) -> DataFrame:
    """Documents weighted by the weight of those that cite them; ranks sum to 1."""
    return citations.citation_rank(parse_pairs(spark, tables_dir), damping)


CO_CITED_VALUES_SQL = f"""WITH {PAIRS_CTE}, links AS (SELECT DISTINCT key, value FROM pairs WHERE key <> '' AND value <> '')
SELECT a.value AS value_a, b.value AS value_b, count(*) AS count FROM links a JOIN links b ON a.key = b.key AND a.value < b.value GROUP BY ALL"""


def co_cited_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values cited together, with the number of keys that cite both."""
    return citations.co_cited_values(parse_pairs(spark, tables_dir))


WRITE_KEY_VALUE_LINES_SQL = f"WITH {PAIRS_CTE} SELECT value || chr(9) || coalesce(string_agg(nullif(key, ''), ',' ORDER BY key), '') AS line FROM pairs GROUP BY value"


def write_key_value_lines(spark: SparkSession, tables_dir: str, sep: str = "\t") -> DataFrame:
    """inverted_index written as ``value<sep>keys`` text lines, then read back as lines."""
    path = scratch_path(spark, "key-value-lines")
    write_lines(inverted_index(spark, tables_dir), path, "value", "keys", sep=sep)
    return read_lines(spark, path, line_sep="\n").select("line")


# Reference SQL by report name (DuckDB dialect, tables registered as views).
REFERENCE_SQL = {
    "ip_counts_by_day": IP_COUNTS_BY_DAY_SQL,
    "ip_visits": IP_VISITS_SQL,
    "visitors_by_day": VISITORS_BY_DAY_SQL,
    "peak_rate_by_ip": PEAK_RATE_BY_IP_SQL,
    "page_report": PAGE_REPORT_SQL,
    "page_flow": PAGE_FLOW_SQL,
    "load_test_log": LOAD_TEST_LOG_SQL,
    "word_relevance_by_file": WORD_RELEVANCE_BY_FILE_SQL,
    "word_neighbours": WORD_NEIGHBOURS_SQL,
    "co_cited_values": CO_CITED_VALUES_SQL,
    "parse_counts": PARSE_COUNTS_SQL,
    "merge_count_files": MERGE_COUNT_FILES_SQL,
    "top_count_levels_from_files": TOP_COUNT_LEVELS_FROM_FILES_SQL,
    "rank_count_files": RANK_COUNT_FILES_SQL,
    "malformed_count_lines": MALFORMED_COUNT_LINES_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_space": WORD_COUNT_SPACE_SQL,
    "word_frequency_ranking": WORD_FREQUENCY_RANKING_SQL,
    "word_count_by_file": WORD_COUNT_BY_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "tokenize_whitespace": TOKENIZE_WHITESPACE_SQL,
    "tokenize_space": TOKENIZE_SPACE_SQL,
    "tokenize_normalized": TOKENIZE_NORMALIZED_SQL,
    "normalize_lines": NORMALIZE_LINES_SQL,
    "sequence_counts_round_trip": SEQUENCE_COUNTS_ROUND_TRIP_SQL,
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "parse_access_log_legacy": PARSE_ACCESS_LOG_LEGACY_SQL,
    "malformed_log_lines": MALFORMED_LOG_LINES_SQL,
    "split_log_fields": SPLIT_LOG_FIELDS_SQL,
    "hits_in_range": HITS_IN_RANGE_SQL,
    "ip_hits_all_time": IP_HITS_ALL_TIME_SQL,
    "ip_counts_by_file": IP_COUNTS_BY_FILE_SQL,
    "ip_counts_total": IP_COUNTS_TOTAL_SQL,
    "top_ips": TOP_IPS_SQL,
    "ip_counts_by_file_legacy": IP_COUNTS_BY_FILE_LEGACY_SQL,
    "ip_counts_total_legacy": IP_COUNTS_TOTAL_LEGACY_SQL,
    "top_ips_legacy": TOP_IPS_LEGACY_SQL,
    "ip_counts_rollup": IP_COUNTS_ROLLUP_SQL,
    "top_ips_by_file": TOP_IPS_BY_FILE_SQL,
    "ip_counts_per_window": IP_COUNTS_PER_WINDOW_SQL,
    "top_ips_per_window": TOP_IPS_PER_WINDOW_SQL,
    "file_stems": FILE_STEMS_SQL,
    "parse_log_times": PARSE_LOG_TIMES_SQL,
    "format_log_time": FORMAT_LOG_TIME_SQL,
    "write_counts_by_stem": WRITE_COUNTS_BY_STEM_SQL,
    "parse_pairs": PARSE_PAIRS_SQL,
    "swap_pairs": SWAP_PAIRS_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "posting_lists": POSTING_LISTS_SQL,
    "posting_pairs": POSTING_PAIRS_SQL,
    "citation_counts": CITATION_COUNTS_SQL,
    "top_cited": TOP_CITED_SQL,
    "write_key_value_lines": WRITE_KEY_VALUE_LINES_SQL,
}
