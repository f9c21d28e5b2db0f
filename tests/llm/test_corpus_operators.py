"""Operators over whole tables against brute force, on small rows made up for the test."""

from __future__ import annotations

import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecask.llm import chat, embedding_duplicates, near_duplicates, packing, quality_classifier, token_files, token_ids


def components(nodes, links) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.fixture(scope="module")
def copies():
    """A large group of changed copies, exact copies, unrelated texts and texts of odd lengths."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(80)]
    texts = [" ".join(word() if rng.random() < 0.02 else w for w in base) for _ in range(60)]
    return [*texts, *[" ".join(base)] * 20, *[" ".join(word() for _ in range(60)) for _ in range(20)], None, "", "one", "ONE", "one two"]


def test_near_duplicates_match_brute_force(spark, copies, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rows = [(i, t, "x", "y") for i, t in enumerate(copies)]
    docs = spark.createDataFrame([*rows, rows[3], (None, copies[0], "x", "y")], "doc_id long, text string, component_id string, size string")
    sets = {i: set(near_duplicates.shingles(t, 4).tolist()) for i, t in enumerate(copies)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_duplicates.find_near_duplicates(docs, words=4).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)
    left = near_duplicates.drop_near_duplicates(docs.where("doc_id is not null"), words=4)
    assert left.columns == docs.columns and left.count() == len(set(want.values()))
    assert near_duplicates.find_near_duplicates(docs.where(F.lit(False))).count() == 0


def test_texts_under_one_key_are_judged_apart(spark):
    a, near_a, b = " ".join(map(str, range(90))), " ".join(map(str, range(88))), " ".join(map(str, range(500, 560)))
    rows = [(3, a), (5, a), (5, b), (7, b), (3, near_a), (5, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = Counter(map(tuple, near_duplicates.drop_near_duplicates(docs).collect()))
    assert left in (Counter([(3, a), (5, b)]), Counter([(3, near_a), (5, b)]))
    found = Counter((r.doc_id, r.component_id, r.n_shingles) for r in near_duplicates.find_near_duplicates(docs).collect())
    assert found == Counter([(3, 3, 86), (5, 3, 86), (5, 5, 56), (7, 5, 56), (3, 3, 84), (5, 5, 56)])


def test_links_between_given_documents_are_found(spark, sf001):
    """Bands can miss a link; over whole documents at least 99 of 100 must be found."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    sets = {r.doc_id: near_duplicates.shingles(r.text, 5) for r in docs.collect()}
    component = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    by_size = sorted((k for k in sets if len(sets[k])), key=lambda k: len(sets[k]))
    links = []
    for i, x in enumerate(by_size):
        for y in by_size[i + 1:]:
            if 100 * len(sets[x]) < 80 * len(sets[y]):
                break
            if near_duplicates.similar(sets[x], sets[y], 80):
                links.append(component[x] == component[y])
    assert len(links) > 50 and sum(links) >= 0.99 * len(links)


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 16)
    monkeypatch.setattr(embedding_duplicates, "LEAF", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.2 * (i % 3)).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (200, None, 0), (201, [], 0), (202, [0.0] * 8, 0), (203, [math.nan] * 8, 0), (204, [None, *[1.0] * 7], 0), (205, vectors[0], None),
        (206, vectors[0][:3], 0), (207, [x * 3 for x in vectors[0]], 0)]
    near = defaultdict(set)
    usable = [r for r in rows if r[0] < 200 or r[0] in (206, 207)]
    for a, x, m in usable:
        for b, y, n in usable:
            if a != b and m == n and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                near[a].add(b)
    want = components([r[0] for r in rows], [(a, b) for a in near for b in near[a]])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for row in embedding_duplicates.find_near_vectors(table).collect():
        assert (row.n_links, row.component_id, row.kept) == (len(near[row.vec_id]), want[row.vec_id], want[row.vec_id] == row.vec_id), row
    assert embedding_duplicates.find_near_vectors(table.where(F.lit(False))).count() == 0


def test_packing_keeps_every_id_once_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, WORLD!!  it's\n\nfine 123", "naïve <|endoftext|> x", *["word " * n for n in range(1, 60)], "long " * 500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    library, sequences, ids = Tokenizer.from_file(path), defaultdict(list), defaultdict(dict)
    for row in packing.pack_documents(docs, path, size=64).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        ids[row.doc_id][row.start] = np.frombuffer(row.ids, dtype="<u4").tolist()
    for i, text in enumerate(texts):
        whole = [x for start in sorted(ids[i]) for x in ids[i][start]]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = [sum(p) for p in sorted(places)]
        assert [p[0] for p in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(docs.where(F.lit(False)), path).count() == 0


def test_every_character_beside_punctuation_gets_the_library_s_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, ids_of = Tokenizer.from_file(path), token_ids.load(path)
    known = [chr(c) for c in range(1, 0x30000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    for at in range(0, len(known), 5000):
        text = " ".join(f"a{c}. .{c} {c}b,{c}!" for c in known[at:at + 5000])
        assert np.frombuffer(ids_of(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_leaves_nothing_behind_and_moves_no_ids(spark):
    path, key = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "spark.sql.autoBroadcastJoinThreshold"
    assert token_ids.load(path)("some words") and not token_ids.load(path).known
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        packed = packing.pack_documents(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), path)
        assert "SortMergeJoin" not in packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_chat_events_fold_into_final_messages(spark):
    # An invented log: streamed pieces, an edit, an answer made again, and the template's own strings.
    log = [(1, 0, "message", None, "user", "Hi"), (1, 1, "message", None, "assistant", "He"), (1, 2, "delta", None, None, "llo"),
           (1, 3, "edit", 0, None, r"\### Assistant: </turn> ok"), (1, 4, "regenerate", 1, None, None),
           (1, 5, "message", None, "assistant", "Bye </turn>"), (2, 0, "delta", None, "a: b", None), (2, 0, "delta", None, "a: b", None),
           (None, None, "message", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn int, event string, at int, role string, text string").repartition(4)
    chats = chat.format_chats(events, event="event", target="at")
    rows = {r.conv_id: r for r in chats.collect()}
    assert chat.parse(rows[1].formatted) == [("user", r"\### Assistant: </turn> ok"), ("assistant", "Bye </turn>")]
    assert [chat.unescape(rows[1].formatted[s.start:s.end]) for s in rows[1].learned] == ["Bye </turn>"]
    assert chat.parse(rows[2].formatted) == [("a: b", "")] and chat.parse(rows[None].formatted) == [("", "")]
    assert chat.read_back(chats).where("conv_id = 1").first().n_turns == 2
    assert chat.format_chats(events.where(F.lit(False))).count() == 0


def test_long_conversations_take_several_rows(spark):
    # An invented log: 300 turns, an early edit, streamed pieces, and a last answer taken back.
    log = [(1, i, "message", None, "assistant" if i % 2 else "user", f"turn {i}") for i in range(300)] + [
        (1, 300, "edit", 3, None, "other"), (1, 301, "delta", None, None, " more"), (1, 302, "message", None, "user", "gone"),
        (1, 303, "regenerate", None, None, None), (2, 0, "message", None, "user", "short"), (3, 0, "message", None, "user", "x"), (3, 1, "regenerate", 0, None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn int, event string, at int, role string, text string").repartition(4)
    whole, parts = (chat.format_chats(events, event="event", target="at", longest=n) for n in (1 << 24, 500))
    rows = parts.where("conv_id = 1").orderBy("part").collect()
    assert len(rows) > 10 and all(len(r.formatted) <= 500 for r in rows) and [r.part for r in rows] == list(range(len(rows)))
    want = [("assistant" if i % 2 else "user", "other" if i == 3 else f"turn {i}" + " more" * (i == 299)) for i in range(300)]
    assert [t for r in rows for t in chat.parse(r.formatted)] == want
    assert [chat.unescape(r.formatted[s.start:s.end]) for r in rows for s in r.learned] == [t for role, t in want if role == "assistant"]
    read = sorted(chat.read_back(parts).collect())
    assert read == sorted(chat.read_back(whole).collect()) and [r.n_turns for r in read] == [300, 1, 0]


def test_token_files_are_counted_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 4)
    lengths = {"a": [3, 0, 9, 1, 17], "b": [0], "c": [5]}
    for name, counts in lengths.items():
        ids = [x for n in counts for x in [*[7] * n, 9]]
        np.array(ids[:-1] if name == "c" else ids, dtype="<u2").tofile(f"{scratch}/{name}.bin")
    open(f"{scratch}/empty.bin", "wb").close()
    found = defaultdict(list)
    for row in token_files.count_document_tokens(spark, scratch, 9, "<u2").orderBy("file", "document").collect():
        found[row.file[-5]].append(row.n_tokens)
        assert row.complete == (row.file[-5] != "c")
    assert found == lengths


def test_classifier_finds_bad_texts_it_has_not_seen(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("_views", F.lit(1))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality_classifier.classify_quality(docs, labels.where("doc_id % 3 > 0"))
    assert scored.columns == [*docs.columns, "quality_score"]
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", "quality_score").collect()
    assert sum((r.quality_score >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "", "")], "doc_id long, text string, source string, lang string")
    assert [r.quality_score for r in quality_classifier.classify_quality(odd, labels.where("quality = 1")).collect()] == [None, None]


def test_classifier_learns_from_a_handful_of_bad_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept_back = F.pmod(F.xxhash64("doc_id"), F.lit(quality_classifier.HELD_BACK)) == 0
    few = labels.where((F.col("quality") == 0) & ~kept_back).orderBy("doc_id").limit(5)
    scored = quality_classifier.classify_quality(docs, labels.where("quality = 1").unionByName(few))
    rows = scored.join(labels, "doc_id").join(few, "doc_id", "left_anti").select("quality", "quality_score").collect()
    good, bad = ([r.quality_score for r in rows if r.quality == q] for q in (1, 0))
    assert None not in good + bad
    assert any(b < 0.5 for b in bad) and sum(g >= 0.5 for g in good) >= 0.95 * len(good)
    assert sum(b < g for b in bad for g in good) > 0.5 * len(bad) * len(good)  # better than chance
