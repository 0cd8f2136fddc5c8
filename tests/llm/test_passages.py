"""Repeated passages against a count of all strings of 400 bytes."""

import hashlib
import random
from collections import Counter

import pytest

from tablewright.llm import passages
from tests.llm import brute


def without_repeats(texts, least=400):
    """Size, bytes removed, stretches removed and the rest of each text, from a count of all its strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    return out


def texts_with_passages():
    """Made-up texts: passages around the least length in new surroundings, near copies, copies and repetitive ones."""
    rng = random.Random(1)
    shared = [brute.prose(i, 200)[:n] for i, n in enumerate([399, 400, 401, 450, 700, 900])]
    texts = [brute.prose(100 + i, rng.randint(1, 120)) + rng.choice(shared) + brute.prose(300 + i, rng.randint(1, 120)) for i in range(40)]
    long = brute.prose(7, 400)
    for _ in range(10):  # near copies, each with some letters changed
        changed = list(long)
        for _ in range(rng.randint(1, 6)):
            changed[rng.randrange(len(changed))] = rng.choice("XYZé")
        texts.append("".join(changed))
    a, b = brute.prose(8, 60)[:300], brute.prose(9, 60)[:300]
    texts += [a + b + "!", "?" + a + b[:120] + "x", a[150:] + b + "end", long, long, long + long]
    return texts + ["a" * 399, "a" * 2000, "b" * 401, "ab c" * 400, "\0" * 500, "日本語" * 200, brute.prose(5, 100) + "é" * 300]


@pytest.mark.parametrize("most_in_group", [50_000, 2])
def test_cut_passages_match_a_count_of_all_strings(spark, most_in_group):
    texts = brute.ODD_TEXTS + texts_with_passages()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = sorted(passages.cut_repeated_passages(docs, most_in_group=most_in_group).collect())
    got = [(r["n_bytes"], sum(b - a for a, b in r["removed"]), len(r["removed"]), hashlib.sha256(r["kept"]).hexdigest()) for r in rows]
    assert got == without_repeats(texts)


def test_pieces_do_not_depend_on_how_long_texts_are_divided(monkeypatch, spark):
    monkeypatch.setattr(passages, "STRINGS_AT_ONCE", 500)
    text = brute.prose(3, 2000).encode()
    covered = set()
    for _, start, at, end, _, _ in zip(*passages.cut_pieces(text, passages.np.array([len(text)]))):
        assert start <= at <= end - passages.GRAM
        covered |= set(range(start, end - passages.LEAST_BYTES + 1))
    assert covered == set(range(len(text) - passages.LEAST_BYTES + 1))


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    long = brute.prose(1, 200)
    rows = passages.cut_repeated_passages(spark.createDataFrame([(1, long), (1, long), (None, "short"), (None, long + "x"), (2, None)], schema)).collect()
    assert sorted(bytes(r["kept"]) for r in rows) == [b"", b"", b"", b"short", b"x"]
    assert passages.cut_repeated_passages(spark.createDataFrame([], schema)).collect() == []
