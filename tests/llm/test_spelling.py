"""Spelling variants against a comparison of every two words."""

import random

import pytest

from tallyworks.llm import spelling


def is_near(a, b):
    """Whether one inserted, deleted or replaced character leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute(counts):
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    forms = {w: f for w, f in best.items() if counts[f] >= 5 * counts[w]}
    out = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return sorted(out)


@pytest.fixture(scope="module")
def counts():
    """Words with up to three slips, runs of one letter, and many words that share a half."""
    rng = random.Random(12)
    words = {"aaaaaa": 40, "aaaaaaa": 900, "aaaaaaaa": 8, "abababab": 7, "babababa": 7, "çéàçéà": 1, "çéàçé": 5}
    for _ in range(25):
        word = "".join(rng.choices("abcé", k=rng.randrange(6, 13)))
        for _ in range(12):
            words.setdefault(word, rng.choice([1, 5, 25, 26, 125, 700]))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["b", "xé", "" if len(word) > 6 else "c"]) + word[at + 1 :]
    return words | {f"gemein{a}{b}{c}": rng.randrange(1, 90) for a in "abcd" for b in "abcd" for c in "abcd"}


@pytest.mark.parametrize("pairs_per_chunk", [spelling.PAIRS_PER_CHUNK, 20, 0])
def test_matches_comparing_every_two_words(spark, counts, pairs_per_chunk):
    words = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n long, word string, near string")
    got = spelling.group_variants(words, pairs_per_chunk=pairs_per_chunk)
    assert sorted(map(tuple, got.select("word", "n", "n_near", "form", "form_n", "root").collect())) == brute(counts)


def test_common_halves_make_few_pairs(spark):
    """Thousands of words with one half in common meet only those that share half of the rest too."""
    letters = "abcdefghijklmnopqrst"
    words = [f"zusammen{a}{b}{c}xyyx{a}" for a in letters for b in letters for c in letters]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    pairs = spelling.near_words(table).count()
    assert pairs == 20 * (20 * 20 * 19 + 20 * 20 * 19) // 2


def test_counted_words(spark):
    texts = ["Straße STRAßE straße", "kurz ÉCOLES ÉCOLES écoles", None, "", "1x2 Häuser-häuser_HäUSER"]
    got = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), least_count=2)
    assert sorted(map(tuple, got.collect())) == [("häuser", 3), ("straße", 3), ("Écoles", 2)]


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0
