"""Token alignment against a plain overlap search over byte ranges."""

import os
import random
from collections import Counter

import pytest

from tallyworks.llm import alignment

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ends(sizes):
    out, total = [], 0
    for size in sizes:
        out.append((total, total := total + size))
    return out


def brute(texts, byte_level, pieces):
    """Groups and links of each text, from both libraries' own tokens of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    found = []
    for text in texts:
        if not text or "▁" in text:  # the second tokenizer turns this mark into a space
            found.append(([], [], [], []))
            continue
        e, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
        names = [second.id_to_piece(i) for i in b]
        sides = ends(map(len, e.tokens)), ends(1 if second.is_byte(i) else len(n.replace("▁", " ").encode()) for i, n in zip(b, names, strict=True))
        links = [(i, j) for i, (s, t) in zip(e.ids, sides[0], strict=True) for j, (u, v) in zip(b, sides[1], strict=True) if s < v and u < t]
        cuts = sorted({t for _, t in sides[0]} & {t for _, t in sides[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, (_, t) in zip(ids, side, strict=True) if start < t <= cut) for ids, side in zip((e.ids, b), sides, strict=True))
            for start, cut in zip([0, *cuts], cuts)
        )
        found.append((e.ids, b, links, groups))
    held = Counter(pair for *_, links, _ in found for pair in set(links))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    return [
        (k, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), groups or "")
        for k, (a, b, links, groups) in enumerate(found)
    ]


@pytest.fixture(scope="module")
def texts():
    """Odd white space, marks of both tokenizers, characters beyond their vocabularies, repeats and a long text."""
    rng = random.Random(11)
    parts = ["der", "the", "é漢字", " ", "  ", "\n", "\t x", " y", "<|endoftext|>", "<s>", "<0x41>", "it's", "1234", "😀", " ", " z", "a\x1cb", "…!?", "\x00"]
    drawn = ["".join(rng.choice(parts) + rng.choice([" ", "", " "]) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    long = " ".join("".join(rng.choices(["ka", "ing", "tion", "ß"], k=3)) for _ in range(900))
    return [None, "", " ", "a", "a ▁ b", long, *drawn, drawn[0], drawn[0]]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_matches_overlapping_ranges(spark, texts, broadcast_pairs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    aligned = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, place string"), *files)
    got = alignment.describe_alignment(aligned, alignment.count_linked_pairs(aligned), broadcast_pairs)
    assert sorted(map(tuple, got.collect())) == brute(texts, *files)


def test_rows_that_repeat_and_empty_tables(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]
    for rows in [], [(None, "one two"), (None, "one two"), (1, None)]:
        aligned = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files)
        pairs = alignment.count_linked_pairs(aligned)
        for broadcast_pairs in 10, 0:
            got = alignment.describe_alignment(aligned, pairs, broadcast_pairs).collect()
            assert sorted(r.count_sum for r in got) == [0, 4, 4][: len(rows)]
