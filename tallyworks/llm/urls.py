"""Blocking listed URLs with a Bloom filter in front of an exact join.

URLs are compared in a canonical form. The listed ones fill a blocked Bloom
filter: a hash picks one block, and four more bits of the hash set or test four
bits of that block's single word, so a test reads one row. The filter has a
block for every three or so listed URLs, which keeps false positives under 1 %
whatever the list's length. It is sent to every task while it is small, and
joined by block beyond that. Only the URLs it lets through meet the list itself,
in an exact join that removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.handover import BROADCAST_ROWS, Handover, sent_if_small

URLS_PER_BLOCK = 3
LEAST_BLOCK_BITS = 4

# Action, host and path; a rule covers its host's subdomains and paths that start with its path.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host, path and query, without scheme, port, fragment, tracking tags and closing slashes.

    A null URL, or one without ``://``, has none (null).
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\A[^?#]*(\?[^#]*)", 1), TRACKING, "")
    whole = F.concat(
        F.regexp_replace(url_host(url), r":[0-9]*\z", ""),
        F.regexp_replace(url_path(url), r"/+\z", ""),
        F.regexp_replace(query, r"[?&]+\z", ""),
    )
    return F.when(F.contains(url, F.lit("://")), whole)


def site_rule(host: Column, path: Column, rules=None) -> Column:
    """The longest rule that fits, as a struct of action and rule; null when none does."""
    rules = SITE_RULES if rules is None else rules
    ranked = sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1], r[2]), reverse=True)
    fits = [
        F.when(
            ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(action).alias("action"), F.lit(site + start).alias("rule")),
        )
        for action, site, start in ranked
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<action:string,rule:string>")


def filter_bits(listed: int) -> int:
    """Bits that number the blocks of a filter for so many listed URLs."""
    return max(LEAST_BLOCK_BITS, (listed // URLS_PER_BLOCK).bit_length())


def _block(key: Column, block_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - block_bits)


def _bits(key: Column) -> Column:
    """Four of a word's 64 bits, from the hash bits that don't pick the block."""
    picks = [F.shiftrightunsigned(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    word = F.lit(0).cast("bigint")
    for pick in picks:
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), pick))
    return word


def bloom_filter(keys: DataFrame, block_bits: int) -> DataFrame:
    """Rows of (block, bits) for the column ``key``; 2^block_bits rows at most."""
    return keys.groupBy(_block(F.col("key"), block_bits).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))


def filter_urls(urls: DataFrame, listed: DataFrame, rules=None, broadcast_blocks: int = BROADCAST_ROWS) -> DataFrame:
    """A verdict for every row of ``urls`` (``id``, ``url``; other columns are ignored).

    Site rules decide first; other URLs are blocked when ``listed`` (``url``)
    holds them in canonical form, and allowed otherwise. Returns id, host, path,
    rule, listed and verdict. Null and malformed URLs are never listed; repeated
    rows on either side change nothing else.
    """
    hand = Handover(urls.sparkSession)
    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key is not null").distinct()
    # Written, so that the join below starts from scans and a URL in many rows can be split.
    keys = hand.write(keys, "listed-urls")
    block_bits = filter_bits(keys.count())
    blocks = sent_if_small(hand.write(bloom_filter(keys, block_bits), "url-filter"), broadcast_blocks)
    rows = urls.select("id", "url", canonical_url(F.col("url")).alias("key")).withColumn(
        "block", _block(F.col("key"), block_bits)
    )
    tested = hand.write(
        rows.join(blocks, "block", "left").select(
            "id", "url", "key", (F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key"))).alias("maybe")
        ),
        "tested-urls",
    )
    hits = tested.where("key is not null and maybe").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    rest = tested.where("key is null or not coalesce(maybe, false)").withColumn("listed", F.lit(False))
    judged = hits.select("id", "url", F.coalesce("listed", F.lit(False)).alias("listed")).unionByName(
        rest.select("id", "url", "listed")
    )
    return (
        judged.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
        .select(
            "id",
            "host",
            "path",
            F.col("site.rule").alias("rule"),
            "listed",
            F.coalesce("site.action", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        )
    )


def repeated_urls(urls: DataFrame) -> DataFrame:
    """Canonical URLs that several rows of ``urls`` (``url``) share: addresses captured again and again."""
    keys = urls.select(canonical_url(F.col("url")).alias("key")).where("key is not null")
    return keys.groupBy("key").count().where("count > 1").select(F.concat(F.lit("http://"), "key").alias("url"))
