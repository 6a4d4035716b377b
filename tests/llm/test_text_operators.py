"""Operators on small made-up texts with odd rows, against brute-force versions and round trips."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import contamination, exact, language, mixing, near, personal, substrings, tokens, urls, warc
from tallyworks.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, lang string, source string, kept string, digest string"


def docs_of(spark, texts, ids=None, source=lambda i: f"s{i % 3}"):
    """Rows with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, source(k), "x", None) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd():
    """Null, empty, blank, short, repeated and very long texts, and a chain of near copies."""
    rng = random.Random(1)
    base = words(rng, 120).split()
    near_copies = []
    for i in range(25):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 5])):
            copy[at] = f"x{i}-{at}"
        near_copies.append(" ".join(copy))
    return [None, "", " \t\n", "one two", "One  TWO", words(rng, 30000), *near_copies, near_copies[0], words(rng, 60), "é ß 漢字"]


def brute_groups(texts):
    sets = []
    for t in texts:
        w = ["".join(c.lower() if c < "\x80" else c for c in x) for x in (t or "").split()]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    return [(i, len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)]


def test_near_copies(spark, odd):
    docs = docs_of(spark, odd)
    want = brute_groups(odd)
    assert sorted(tuple(r)[:4] for r in near.group_near_copies(docs).collect()) == want
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if w[3]]


def test_common_items():
    items = np.arange(100, dtype=np.int64)
    assert near._common_items([items], [items[:80], items[50:]]).tolist() == [[80, 50]]


def test_exact_copies(spark, odd):
    docs = docs_of(spark, odd)
    groups = {}
    for i, t in enumerate(odd):
        groups.setdefault(t or "", []).append(i)
    want = [
        (i, max(g := groups[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in enumerate(odd)
    ]
    assert sorted(map(tuple, exact.label_copies(docs).collect())) == want
    kept = exact.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if w[3]]


def test_exact_copies_keep_maps(spark):
    docs = spark.createDataFrame([(1, "a", {"k": 1}), (2, "a", {"k": 2, "j": 3}), (3, "b", None)], "doc_id long, text string, tags map<string,int>")
    kept = exact.drop_copies(docs)
    assert kept.schema["tags"].dataType == docs.schema["tags"].dataType
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "a", {"k": 2, "j": 3}), (3, "b", None)]


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = docs_of(spark, ["aa", "bb", "aa"]).select("text", "doc_id")
    got = exact.combine_copies(rows, "doc_id", digest=lambda t: F.length(t).cast("string")).collect()
    assert sorted((r.text, r.best, r["size"]) for r in got) == [("aa", 2, 2), ("bb", 1, 1)]


def test_mixing_meets_targets_and_limits(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randrange(1, 40)) for _ in range(3000)] + [None]
    docs = docs_of(spark, texts, source=lambda i: None if i < 60 else "a" if i < 2000 else "b")
    plan = mixing.plan_mix(docs).collect()
    by_source = {}
    for r in plan:
        taken, target, size = by_source.get(r.doc.source, (0, 0, 0))
        by_source[r.doc.source] = (taken + r.taken, r.target, size + r["size"])
        assert r.taken <= 3 * r["size"]
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(sum(s for *_, s in by_source.values()))
    assert by_source[None][1] == 3 * by_source[None][2]
    for taken, target, _ in by_source.values():
        assert taken == pytest.approx(target, rel=0.1)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)


def test_url_verdicts(spark):
    rows = [(1, "http://a.example.net/en/1"), (2, "http://b.net/x"), (3, "HTTP://X.ORG/fr/#y"), (4, None), (5, "no url"),
            (6, "https://bad.io/p/?utm_source=z"), (7, "https://fine.io/"), (8, "http://q.net?a=/en/")]
    pages = spark.createDataFrame(rows, "id long, url string")
    listed = spark.createDataFrame([("http://BAD.io/p",), (None,), ("http://bad.io/p/",)], "url string")
    results = [urls.filter_urls(pages, listed, broadcast_blocks=n).collect() for n in (1000, 0)]
    sent, joined = ({r.id: (r.host, r.path, r.rule, r.verdict) for r in rows} for rows in results)
    assert sent == joined == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("b.net", "/x", "net/", "block"),
        3: ("x.org", "/fr/", "org/fr/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bad.io", "/p/", None, "block"), 7: ("fine.io", "/", None, "allow"), 8: ("q.net", "", None, "allow"),
    }


def test_url_filter_grows_with_its_list(spark):
    for n in 100, 50_000:
        listed, others = (spark.range(start, start + n).select(F.concat(F.lit("site"), "id").alias("key")) for start in (0, 10**6))
        bits = urls.filter_bits(n)
        blocks = urls.bloom_filter(listed, bits)
        assert blocks.count() <= 2**bits <= n
        tested = others.union(listed).withColumn("block", urls._block(F.col("key"), bits)).join(blocks, "block")
        passed = tested.where(F.col("bits").bitwiseAND(urls._bits(F.col("key"))) == urls._bits(F.col("key"))).count()
        assert n <= passed <= 1.01 * n + 2


def test_repeated_passages(spark, odd):
    twice = "a b " * 40  # its windows repeat in the text itself
    texts = [*odd, twice]
    seen = {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        for k in range(len(w) - 34):
            seen.setdefault(tuple(w[k : k + 35]), []).append((i, k))
    gone = [set() for _ in texts]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i].update(range(k, k + 35))
    want = [(i, len((t or "").split()), len(gone[i]), " ".join(w for k, w in enumerate((t or "").split()) if k not in gone[i]))
            for i, t in enumerate(texts)]
    for max_cell_bits in (substrings.MAX_CELL_BITS, 0):  # a sketch sent to the workers, and one kept as a table
        got = substrings.remove_repeated_passages(docs_of(spark, texts), max_cell_bits=max_cell_bits)
        assert sorted(map(tuple, got.collect())) == want


def test_no_archives(spark, workdir):
    pages = spark.createDataFrame([], "record_id long, url string, html string")
    warc.write_archives(pages, f"{workdir}/empty")
    assert warc.read_archives(spark, f"{workdir}/empty").count() == 0


def test_archives_round_trip(spark, workdir):
    body = "<p>é</p>" * 30
    rows = [(3, "http://a/\r\nb", body), (1, None, body), (2, "u", "short"), (4, "u", None), (5, "u", "short"), (None, "u", body)]
    pages = spark.createDataFrame(rows, "record_id long, url string, html string")
    for kind in ("none", "gzip"):
        warc.write_archives(pages, f"{workdir}/{kind}", kind)
        got = warc.read_archives(spark, f"{workdir}/{kind}")
        number = warc.record_number(F.col("record_id"))
        found = {r[0]: tuple(r)[1:] for r in got.select(number, "record_type", warc.record_number(F.col("refers_to")), "payload").collect()}
        assert found[1] == ("response", None, body.encode())
        assert found[3] == ("revisit", 1, None) and found[None] == ("revisit", 1, None)
        assert found[2] == found[5] == ("response", None, b"short") and found[4] == ("response", None, b"")
        assert got.where("record_type = 'revisit'").count() == 2


def test_pushed_predicates_skip_payloads():
    reader = warc.WarcReader({"path": "x"})
    unknown = warc.EqualTo(("payload",), b"")
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "response"), unknown])) == [unknown]
    blank = dict.fromkeys(warc.HEADERS)
    assert reader.wanted(blank | {"record_type": "response"}) and not reader.wanted(blank | {"record_type": "revisit"})


def test_rare_pieces_count_as_remembered_ones(monkeypatch, odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 3)
    monkeypatch.setattr(tokens, "PIECES_AT_ONCE", 2)
    texts = [*(t or "" for t in odd), "It's a<|endoftext|> b\n\n e\u0301 \u0301x  12 \t 3", "one two three four four"]
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        counter = tokens.TokenCounter(path, f.read())
    want = [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.spaced_out and counter.count(texts) == counter.count(texts) == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_and_cache(spark, workdir, odd, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*odd, "Don't <|endoftext|> 12 á b"]
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    for _ in range(2):
        got = tokens.count_tokens(docs_of(spark, texts), path, f"{workdir}/cache")
        assert sorted(map(tuple, got.collect())) == want
        assert spark.read.parquet(f"{workdir}/cache").count() == len({t or "" for t in texts})
    # Two jobs may store the same texts.
    spark.read.parquet(f"{workdir}/cache").checkpoint().write.mode("append").parquet(f"{workdir}/cache")
    assert sorted(map(tuple, tokens.count_tokens(docs_of(spark, texts), path, f"{workdir}/cache").collect())) == want


def test_languages_on_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["the", "ing", "ous"]}
    rows = [(i, " ".join("".join(rng.choices(parts[c], k=3)) for _ in range(30)), c) for i, c in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 80 or doc_id >= 900"))
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].lang == lang and not got[i].rejected for i, _, lang in rows)
    assert got[900].lang == got[901].lang == "und" and got[900].rejected and got[901].score == 0


def test_only_unlearned_languages_are_rejected(spark):
    rng = random.Random(7)
    parts = {"xx": "ka lo mi ten".split(), "yy": "the ing ous ren".split(), "zz": "kathi lous mengo tirou".split()}

    def made_up(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    known = [(made_up(c, 60), c) for c in ["xx", "yy"] * 60]
    texts = [made_up("zz", 300), made_up("zz", 60), made_up("xx", 150) + " " + made_up("yy", 150),
             " ".join(made_up(rng.choice(["xx", "yy"]), 1) for _ in range(300)), made_up("yy", 1), made_up("xx", 300)]
    for languages in ("xx", "yy"), ("xx",):
        labelled = spark.createDataFrame([r for r in known if r[1] in languages], "text string, lang string")
        model = language.train(labelled)
        rejected = [model.identify(t)[2] for t in texts]
        assert rejected[:2] == [True, True] and not rejected[5]
        assert len(languages) == 1 or not any(rejected[2:])


def test_training_draws_each_text_once(spark, monkeypatch):
    rng = random.Random(8)
    texts = [words(rng, 1)] * 500 + [words(rng, 1) + f" {i}" for i in range(60)]
    labelled = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")
    monkeypatch.setattr(language, "fit", lambda examples, seed: examples)
    assert all(0 < len(language.train(labelled, 30, seed)) <= 30 for seed in range(3))
    assert len(language.train(labelled, 1000)) == len(set(texts))


def test_contamination_spans(spark):
    rng = random.Random(4)
    item = words(rng, 20)
    benchmark = spark.createDataFrame([("q1", item), ("q2", "Tiny, item!"), ("q3", None), (None, "w")], "item_id string, text string")
    texts = [f"É {item.upper()} end", "a tiny   ITEM b", None, "", words(rng, 50), words(rng, 900) + " tiny item"]
    got = {r.doc_id: r for r in contamination.find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert [(got[i].n_hit, got[i]["items"], got[i].contaminated) for i in range(6)] == [
        (20, ["q1"], True), (2, ["q2"], True), (0, [], False), (0, [], False), (0, [], False), (2, ["q2"], False)]
    span = got[0].spans[0]
    assert texts[0][span.start : span.end] == item.upper()


def test_large_benchmarks_are_scanned_in_parts(spark):
    rng = random.Random(9)
    items = [(f"q{i}", words(rng, n)) for i, n in enumerate([1, 5, 13, 14, 40, 300])] + [("é", "é 漢字")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [f"{a} x {b}" for _, a in items for _, b in items[::2]] + [None, "", words(rng, 400), items[5][1][400:900]]
    docs = docs_of(spark, texts)
    whole = sorted(contamination.find_contamination(docs, benchmark).collect())
    assert sum(r.contaminated for r in whole) > 20
    for part_bytes in 1, 700:
        assert len(list(contamination.parts_of(items, 13, part_bytes))) > 5
        assert sorted(contamination.find_contamination(docs, benchmark, part_bytes=part_bytes).collect()) == whole


def test_tagger_gradients():
    rng = np.random.default_rng(5)
    tagger = Tagger.new(3, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, tags = rng.integers(0, 5, (2, 6)), rng.integers(0, 3, (2, 6))
    _, grads = tagger.gradients(codes, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        ends = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            ends.append(tagger.gradients(codes, tags)[0])
        weight[at] += 1e-2
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(grads[name][at], rel=0.02, abs=1e-3)


def test_personal_data_patterns_and_tags(spark):
    # Made-up addresses and numbers.
    text = "x a.b@c.de_f@g.hi 1.2.3.4 1.2.3.999 4111 1111 1111 1111, +1 (555) 010-9999"
    good, failed = personal.pattern_spans(text)
    assert [text[a:b] for _, a, b in good] == ["a.b@c.de", "_f@g.hi", "1.2.3.4", "+1 (555) 010-9999"]
    assert [k for k, *_ in failed] == ["ip", "card"]
    spans = [("email", 2, 8), ("card", 8, 20)]
    assert personal.spans_of(personal.tags_of(spans, 0, 30), 0) == spans
    rng = random.Random(6)
    texts = [f"{words(rng, 9)} user{i}@mail{i}.example.com {words(rng, 9)}" for i in range(40)] + [None, ""]
    docs = docs_of(spark, texts)
    got = personal.find_personal_data(docs, personal.train_tagger(docs)).collect()
    assert all(sum(s.by_pattern for s in r.spans) == (r.doc_id < 40) for r in got)


def test_empty_tables(spark):
    empty = docs_of(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [
        near.group_near_copies(empty), exact.label_copies(empty), exact.drop_copies(empty), mixing.mix_sources(empty),
        substrings.remove_repeated_passages(empty), contamination.drop_contaminated(empty, benchmark),
        language.keep_identified(empty, language.train(empty)), personal.find_personal_data(empty, personal.train_tagger(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
