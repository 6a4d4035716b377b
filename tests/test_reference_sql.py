"""Every report over the line tables against its DuckDB reference statement."""

import pytest

from tallyworks import tables
from tests.compare import as_multiset, diff, duckdb_rows

NAMES = sorted(tables.REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in getattr(tables, name)(spark, folder).collect()]
    want = duckdb_rows(folder, tables.REFERENCE_SQL[name])
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@pytest.mark.parametrize("name", ["count_lines_strict", "access_log_strict"])
def test_strict_reports_fail_on_the_tables(spark, sf001, name):
    with pytest.raises(Exception, match="malformed"):
        getattr(tables, name)(spark, sf001).collect()


def test_schemas(spark, sf0001):
    expect = {
        "word_count": "struct<word:string,count:bigint>",
        "word_frequency_ranking": "struct<count:bigint,word:string>",
        "ip_counts_by_file": "struct<file_name:string,ip:string,count:bigint>",
        "top_ips": "struct<ip:string,count:bigint>",
        "parse_access_log": "struct<file_name:string,offset:bigint,ip:string,ts:timestamp_ntz>",
        "inverted_index": "struct<value:string,keys:string>",
        "posting_lists": "struct<value:string,keys:array<string>>",
        "ip_counts_per_window": "struct<window_id:bigint,label:string,ip:string,count:bigint>",
        "tokenize_space": "struct<file_name:string,offset:bigint,position:bigint,word:string>",
        "parse_log_times": "struct<time_text:string,ts_24h:timestamp_ntz,ts_legacy:timestamp_ntz>",
    }
    for name, schema in expect.items():
        assert getattr(tables, name)(spark, sf0001).schema.simpleString() == schema, name


def test_properties(spark, sf001):
    by_file = {(r.file_name, r.ip): r["count"] for r in tables.ip_counts_by_file(spark, sf001).collect()}
    total = {r.ip: r["count"] for r in tables.ip_counts_total(spark, sf001).collect()}
    summed = {}
    for (_, ip), c in by_file.items():
        summed[ip] = summed.get(ip, 0) + c
    assert summed == total
    top = {r.ip: r["count"] for r in tables.top_ips(spark, sf001).collect()}
    assert all(total[ip] == c for ip, c in top.items())
    assert len({c for c in top.values()}) == 11
    wc = tables.word_count(spark, sf001).groupBy().sum("count").first()[0]
    assert wc == tables.tokenize_whitespace(spark, sf001).count()
