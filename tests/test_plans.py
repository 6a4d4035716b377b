"""Physical plans: JVM-only expressions, pruned scans, one exchange per aggregate."""

from tallyworks import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_table_reports(spark, sf0001):
    for name in tables.REFERENCE_SQL:
        if name in ("sequence_counts_round_trip", "write_counts_by_stem", "write_key_value_lines"):
            continue
        p = plan(getattr(tables, name)(spark, sf0001))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_word_count_single_hash_exchange(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(tables.word_count(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_count" in p


def test_log_scan_is_pruned_and_filtered(spark, sf0001):
    df = tables.ip_counts_total(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters" in text


def test_copies_removed_after_the_range_filter(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(tables.ip_counts_total(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The de-duplication exchange carries only (file_name, offset, ip) of kept hits.
    dedupe = [l for l in p.splitlines() if "hashpartitioning(file_name" in l]
    assert dedupe, p
    assert p.index("Filter") > p.index(dedupe[0])
