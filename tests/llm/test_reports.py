"""Reports over the tables against plain versions that read every row and whole texts."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from tallyworks.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_mixed_sources(spark, folder):
    docs = rows_of(spark, folder, "documents", "doc_id", "source", "text")
    size = {i: len(WORD.findall(t or "")) for i, _, t in docs}
    source_of = {i: s for i, s, _ in docs}
    sizes = defaultdict(int)
    for i, s, _ in docs:
        sizes[s] += size[i]
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    got = queries.mixed_sources(spark, folder).collect()
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source]) and r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    assert len(got) == len(docs)
    assert all(taken[s] == pytest.approx(targets[s], rel=0.05) for s in sizes)
    assert sorted(got) == sorted(queries.mixed_sources(spark, folder).collect())


def test_url_verdicts(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = {r[0]: r[1] or "" for r in rows_of(spark, folder, "pages", "page_id", "url")}
    got = {r.page_id: r for r in queries.url_verdicts(spark, folder).collect()}
    assert got.keys() == pages.keys()
    for page_id, url in pages.items():
        rest = url.partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fitting, key=lambda r: len("".join(r)), default=None)
        row = got[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule and "".join(rule))
        assert row.verdict == (rules[rule] if rule else "block" if row.listed else "allow")
    # Addresses without anything to leave out are listed exactly when they occur twice.
    plain = [u for u in pages.values() if re.fullmatch(r"http://[a-z.]+/[a-z0-9/.-]*[a-z0-9]", u)]
    assert all(got[page_id].listed for page_id, url in pages.items() if plain.count(url) > 1)


def test_archived_pages(spark, folder):
    pages = [(i, (h or "").encode()) for i, h in rows_of(spark, folder, "pages", "page_id", "html")]
    first = {}
    for i, payload in sorted(pages):
        first.setdefault(payload, i)
    want = []
    for i, payload in pages:
        revisit = len(payload) >= 100 and first[payload] != i
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None))
    assert sorted(tuple(r)[:5] for r in queries.archived_pages(spark, folder).collect()) == sorted(want)


def test_contaminated_documents(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = defaultdict(set)
    for item_id, text in rows_of(spark, folder, "benchmark", "item_id", "text"):
        own = words(text)
        for k in range(max(1, len(own) - 12) if own and item_id is not None else 0):
            windows[tuple(own[k : k + 13])].add(str(item_id))
    lengths = {len(w) for w in windows}
    want = []
    for doc_id, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want.append((doc_id, len(own), len(hit), len(items), sha(",".join(sorted(items))), 0 < len(hit) and 20 * len(hit) >= len(own)))
    assert sorted(tuple(r)[:6] for r in queries.contaminated_documents(spark, folder).collect()) == sorted(want)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def test_personal_data(spark, folder):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    got = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    docs = rows_of(spark, folder, "documents", "doc_id", "text")
    assert len(got) == len(docs)
    for doc_id, text in docs:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if passes(m[0])] for k, (p, passes) in patterns.items()}
        row, every = got[doc_id], [s for own in spans.values() for s in own]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(own) for own in spans.values()]
        assert row.base_sha256 == sha(",".join(every))
        assert set(every) <= set(row.spans.split(",")) if every else True


def test_document_languages(spark, folder):
    docs = {r[0]: r[1:] for r in rows_of(spark, folder, "documents", "doc_id", "lang", "text")}
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert got.keys() == docs.keys()
    right = []
    for doc_id, (lang, text) in docs.items():
        row = got[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert row.lang_pred == "und"
        elif row.held_out and lang is not None:
            right.append(row.lang_pred == lang)
    assert len(right) > 100 and sum(right) > 0.97 * len(right)
