"""Command line: ``python -m tallyworks <job> <input> <output...> [options]``.

Run it with ``spark-submit`` on a cluster; each job reads a folder of text files
and writes plain text lines.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyworks.operators.ranking import DEFAULT_LEVELS
from tallyworks.plans import access, counts, index, words
from tallyworks.sources.generator import LAYOUTS, write_generated_log


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("tallyworks")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tallyworks")
    sub = p.add_subparsers(dest="job", required=True)

    for name, help_ in [
        ("word-count", "word<TAB>count, whitespace words, by word"),
        ("word-count-space", "word<TAB>count, single-space words, by word"),
        ("word-frequency-ranking", "count<TAB>word, normalized words, highest first"),
        ("inverted-index", "value<TAB>keys from key,value lines, by value"),
        ("merge-counts", "key,count sums of earlier count files, by key"),
        ("rank-counts", "count<TAB>key of summed counts, highest first"),
    ]:
        sp = sub.add_parser(name, help=help_)
        sp.add_argument("input")
        sp.add_argument("output")

    for name, help_ in [
        ("top-words", "count<TAB>word of the top count levels of normalized words"),
        ("top-cited", "value,count of the most cited values of key,value lines"),
    ]:
        sp = sub.add_parser(name, help=help_)
        sp.add_argument("input")
        sp.add_argument("output")
        sp.add_argument("--levels", type=int, default=DEFAULT_LEVELS)

    sp = sub.add_parser("split-counts", help="valid key,count lines and rejected lines with reasons")
    sp.add_argument("input")
    sp.add_argument("good")
    sp.add_argument("rejected")
    sp.add_argument("--strict", action="store_true", help="stop at the first malformed line")

    sp = sub.add_parser("parse-logs", help="parsed hits (Parquet) and rejected lines with reasons")
    sp.add_argument("input")
    sp.add_argument("hits")
    sp.add_argument("rejected", nargs="?")
    sp.add_argument("--clock", choices=["24h", "legacy"], default="24h")
    sp.add_argument("--strict", action="store_true", help="fail on a null or short line")

    sp = sub.add_parser("top-count-levels", help="key,count of the top count levels of count files")
    sp.add_argument("input")
    sp.add_argument("output")
    sp.add_argument("--levels", type=int, default=DEFAULT_LEVELS)

    for name in ("ip-counts-by-file", "ip-counts-total", "top-ips"):
        sp = sub.add_parser(name)
        sp.add_argument("input")
        sp.add_argument("outputs", nargs="+")
        sp.add_argument("--begin")
        sp.add_argument("--end")
        sp.add_argument("--clock", choices=["24h", "legacy"], default="24h")
        if name == "top-ips":
            sp.add_argument("--levels", type=int, default=DEFAULT_LEVELS)

    sp = sub.add_parser("generate-log", help="load-test log lines, one made-up client each")
    sp.add_argument("output")
    sp.add_argument("lines", type=int)
    sp.add_argument("--time", default="2016-09-27 16:10:27", help="the time of all lines")
    sp.add_argument("--layout", choices=LAYOUTS, default="space", help="csv can be read by the log jobs")
    sp.add_argument("--files", type=int, default=1)

    args = p.parse_args(argv)
    spark = _session()
    j = args.job
    if j == "word-count":
        words.run_word_count(spark, args.input, args.output, "whitespace")
    elif j == "word-count-space":
        words.run_word_count(spark, args.input, args.output, "space")
    elif j == "word-frequency-ranking":
        words.run_word_frequency_ranking(spark, args.input, args.output)
    elif j == "inverted-index":
        index.run_inverted_index(spark, args.input, args.output)
    elif j == "merge-counts":
        counts.run_merge_counts(spark, args.input, args.output)
    elif j == "rank-counts":
        counts.run_rank_counts(spark, args.input, args.output)
    elif j == "top-words":
        words.run_top_words(spark, args.input, args.output, args.levels)
    elif j == "top-cited":
        index.run_top_cited(spark, args.input, args.output, args.levels)
    elif j == "split-counts":
        counts.run_split_counts(spark, args.input, args.good, args.rejected, "fail" if args.strict else "drop")
    elif j == "parse-logs":
        access.run_parse_logs(
            spark, args.input, args.hits, args.rejected, args.clock, "fail" if args.strict else "drop"
        )
    elif j == "top-count-levels":
        counts.run_top_count_levels(spark, args.input, args.output, args.levels)
    elif j == "ip-counts-by-file":
        access.run_ip_counts_by_file(spark, args.input, args.outputs[0], args.begin, args.end, args.clock)
    elif j == "ip-counts-total":
        if len(args.outputs) != 2:
            p.error("ip-counts-total needs a per-file output folder and a totals output folder")
        access.run_ip_counts_total(spark, args.input, args.outputs[0], args.outputs[1], args.begin, args.end, args.clock)
    elif j == "top-ips":
        if len(args.outputs) != 2:
            p.error("top-ips needs a totals output folder and a top output folder")
        access.run_top_ips(spark, args.input, args.outputs[0], args.outputs[1], args.begin, args.end, args.levels, args.clock)
    elif j == "generate-log":
        write_generated_log(spark, args.output, args.lines, args.time, args.layout, args.files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
