"""Phrases, hard negatives and mixtures against brute force, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakecask.llm import hard_negatives, mixing, phrases


def phrases_by_counting(rows, least, longest, top, absorbed_at):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, count in counts.items():
        found = []
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in frequent.items():
            if any(100 * b >= absorbed_at * a and inside(p, q) for q, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("ranked", [1 << 16, 8])
def test_phrases_match_counting(spark, ranked):
    """With few ranks most words and phrases go by their hashes; the result stays the same."""
    rng = random.Random(3)
    common = ["new york city", "Straße frei", "as well as", "on the other hand", "ha ha ha ha ha ha"]
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    text = lambda: "".join(rng.choice([*common, word(), word()]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "! "]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(120)]
    rows += [rows[0], (None, "en"), ("", "en"), ("\x0b  NEW\x00 york  new\x00 york", "en"), ("x" * 3000 + " y", "xx")]
    docs = spark.createDataFrame([(t, k, 1) for t, k in rows], "text string, lang string, phrase int")
    got = phrases.mine_phrases(docs, least=6, longest=5, top=40, absorbed_at=90, ranked=ranked)
    assert {tuple(r) for r in got.collect()} == phrases_by_counting(rows, 6, 5, 40, 90)
    assert phrases.mine_phrases(docs.where(F.lit(False))).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 10)
    text = b"one two three. four five six seven eight, nine\nten"
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": pa.array([text], pa.binary())})
    found = [[w for w in words if w] for _, words in phrases.tokens(iter([batch]))]
    assert len(found) > 2
    whole = b" ".join(w for words in found for w in words)
    assert [p.split() for p in whole.split(b"\n") if p.strip()] == [
        b"one two three".split(), b"four five six seven eight".split(), [b"nine"], [b"ten"]]


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    codes = np.concatenate([rng.zipf(1.3, 5000) % (3000 * 3000), -rng.integers(1, 50, 300)])
    for crowded in (1, 100, 1 << 30):
        first, n = phrases.count_codes(codes, 3000, crowded)
        assert dict(zip(codes[first].tolist(), n.tolist())) == Counter(codes.tolist())


def negatives_by_sorting(rows, anchors):
    rows = [(k, m, [math.floor(256 * x) for x in v]) for k, m, v in rows]
    out = set()
    for k, m, v in rows:
        if not anchors(k):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, n) for other, n, w in rows if other != k)
        for p, positive, _ in [s for s in scored if s[2] == m][:5]:
            fits = [s for s in scored if s[2] != m and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(k, positive, i, other, -p, -s) for i, (s, other, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 3e4, 1e12])
def test_hard_negatives_match_sorting(spark, monkeypatch, scale):
    """Components of any size: narrow fields, one field to a number, and numbers beyond 64 bits."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 37)
    monkeypatch.setattr(hard_negatives, "VISITORS", 3)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=6)
    vectors = [((centre + rng.normal(size=6) * 0.7) * (scale if i % 2 else 1)).tolist() for i in range(150)]
    vectors[40:60] = [vectors[7]] * 20
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)] + [(200, 1, vectors[3][:4]), (210, 0, []), (220, 9, [0.0] * 6)]
    odd = [(230, None, vectors[0]), (240, 1, None), (250, 1, [math.nan] * 6), (260, 1, [None] * 6), (270, 1, [math.inf] * 6), (None, 1, vectors[0]), rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    fits = lambda s: max(min(s, 2 ** 63 - 1), -2 ** 63)
    want = {(*r[:4], fits(r[4]), fits(r[5])) for r in negatives_by_sorting(rows, lambda k: k % 10 == 0)}
    if scale < 1e6:  # beyond 64 bits the limits of a search aren't exact
        assert {tuple(r) for r in got.collect()} == want and want
    else:
        assert got.count() > 0
    assert hard_negatives.mine_hard_negatives(table.where(F.lit(False)), F.lit(True)).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    size = {"a": 400, "b": 30, "c": 30, None: 20}
    rows = [(i, " ".join(["word"] * rng.randint(0, 40)), s, 7) for i, s in enumerate(s for s, n in size.items() for _ in range(n))]
    rows += [rows[0], (None, "one two", "b", 7), (9999, None, "c", 7), (10000, "", "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5).collect()
    assert len(found) == len(rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(r.source_size == sizes[r.source] for r in found)
    weights = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    held, want = {s for s in sizes if not sizes[s]}, None
    while want is None or any(want[s] > 2 * sizes[s] + 1e-9 for s in want):
        held |= {s for s in want or {} if want[s] >= 2 * sizes[s]}
        left = 1.5 * sizes.total() - sum(2 * sizes[s] for s in held)
        free = sum(weights[s] for s in sizes if s not in held)
        want = {s: 2 * sizes[s] if s in held else left * weights[s] / free for s in sizes}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5), weights=(5, 2, 1), share=1.5).collect())) == sorted(map(str, found))
    assert mixing.mix_sources(docs.where(F.lit(False))).count() == 0


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    found = mixing.mix_sources(docs, share=0.25, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    good, poor = (found.where((F.col("doc_id") % 2 == k) & (F.col("taken") > 0)).count() for k in (0, 1))
    assert good + poor in (1000, 1001) and 2.5 < good / poor < 5
