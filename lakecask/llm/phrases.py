"""Find phrases whose words occur together far more often than apart.

Words get ids by frequency. Pairs of neighbouring ids are counted in tiles of a square of
ranks: crowded tiles in a dense array with a cell for each pair, sparse ones as a sorted list.
Frequent pairs are ranked in turn and paired with the word after them, and so on up to the
longest phrase. A phrase can only be frequent if all of its parts are, so each step leaves
out most of the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ship_package
from .storage import stored

#: Items of each length that get a rank; the others go by a 64-bit hash.
RANKED = 1 << 16
#: Ranks along a tile's side, and the pairs from which on it is counted in a dense array.
TILE, CROWDED = 1 << 10, 1 << 16
#: Bits that tell which hashed items may be frequent. Too few only make the count slower.
BITS = 1 << 26
#: Bytes of text, different words, and ids that a task works on at once.
TEXT_AT_ONCE, WORDS_AT_ONCE, IDS_AT_ONCE = 1 << 21, 1 << 19, 1 << 20
#: Longest word (in bytes) that can have a rank, which keeps the table of ranks small.
LONGEST_RANKED = 100

BREAK, NOTHING, HASHED = -1, -2, np.int64(-1 << 63)
#: English capitals become small, marks that end a piece become line ends, tabs become spaces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Some texts of one language at a time as words, with line ends between pieces (and empty words)."""
    held, size = defaultdict(list), 0

    def release() -> Iterator[tuple[str, list[bytes]]]:
        for lang, texts in held.items():
            yield lang, b"\n".join([*texts, b""]).replace(b"\n", b" \n ").split(b" ")
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, at = text.as_py().translate(PLAIN), 0
            while at < len(text):
                end = len(text)
                if end - at > TEXT_AT_ONCE:  # a very long text is cut between two pieces
                    end = text.find(b"\n", at + TEXT_AT_ONCE) + 1 or end
                held[lang].append(text[at:end])
                size, at = size + end - at, end
                if size >= TEXT_AT_ONCE:
                    yield from release()
                    size = 0
    yield from release()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) summed up over many texts; a null word counts all words."""
    counts, known = defaultdict(Counter), 0

    def release() -> Iterator[pa.RecordBatch]:
        for lang, count in counts.items():
            del count[b"\n"], count[b""]
            words, n = [None, *count], [count.total(), *count.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for lang, words in tokens(batches):
        known -= len(counts[lang])
        counts[lang].update(words)
        known += len(counts[lang])
        if known >= WORDS_AT_ONCE:
            yield from release()
            known = 0
    yield from release()


@dataclass
class Frequent:
    """The frequent items of one length: codes of those with a rank, and bits for the others."""

    codes: np.ndarray  # sorted
    ranks: np.ndarray
    bits: np.ndarray | None

    def may_hold(self, codes):
        places = codes & (BITS - 1)
        return (self.bits[places >> 3] >> (places & 7)) & 1 == 1

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each code, its hashed id if it may be frequent without a rank, or BREAK."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ids = np.where(self.codes[at] == codes, self.ranks[at], BREAK)
        if self.bits is not None:
            others = np.flatnonzero(ids == BREAK)
            others = others[self.may_hold(codes[others])]
            ids[others] = codes[others] | HASHED
        return ids


class WordIds(dict):
    """Ids of one language's words; unknown ones are looked up each time."""

    def __init__(self, lang: str, ranked: dict[bytes, int], frequent: Frequent):
        super().__init__(ranked)
        self[b"\n"], self[b""] = BREAK, NOTHING
        self.seed, self.bits = xxhash.xxh64_intdigest(lang.encode(), seed=42), None if frequent.bits is None else frequent.bits.tobytes()

    def __missing__(self, word: bytes) -> int:
        if self.bits is None:
            return BREAK
        code = xxhash.xxh64_intdigest(word, seed=self.seed)
        place = code & (BITS - 1)
        return (code | 1 << 63) - (1 << 64) if self.bits[place >> 3] >> (place & 7) & 1 else BREAK


def pair_codes(a: np.ndarray, b: np.ndarray, ranked: int) -> np.ndarray:
    """One number for each pair of ids: its place in the square of ranks, or a negative hash."""
    mixed = (a.view(np.uint64) ^ (a.view(np.uint64) >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64) * np.uint64(
        0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.where((a >= 0) & (b >= 0), a * ranked + b, (mixed ^ (mixed >> np.uint64(32))).view(np.int64) | HASHED)


def count_codes(codes: np.ndarray, ranked: int, crowded: int = CROWDED) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one occurrence of each code and the number of its occurrences.

    Pairs of ranks are dealt to tiles. A crowded tile is counted in an array with a cell
    for each of its pairs, all others by sorting.
    """
    firsts, counts = [], []

    def by_sorting(at: np.ndarray) -> None:
        _, first, n = np.unique(codes[at], return_index=True, return_counts=True)
        firsts.append(at[first])
        counts.append(n)

    direct = np.flatnonzero(codes >= 0)
    row, column = codes[direct] // ranked, codes[direct] % ranked
    tiles = row // TILE * -(-ranked // TILE) + column // TILE
    cells = (row % TILE * TILE + column % TILE).astype(np.int32)
    sparse = np.ones(len(direct), dtype=bool)
    for tile in np.flatnonzero(np.bincount(tiles, minlength=1) >= crowded):
        inside = tiles == tile
        sparse[inside] = False
        here, at = cells[inside], direct[inside]
        n, one = np.bincount(here), np.empty(TILE * TILE, dtype=np.int64)
        one[here] = at
        used = np.flatnonzero(n)
        firsts.append(one[used])
        counts.append(n[used])
    by_sorting(direct[sparse])
    by_sorting(np.flatnonzero(codes < 0))
    return np.concatenate(firsts), np.concatenate(counts)


def to_bytes(pairs: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes first, then all second ones: mostly zeros, which compress well."""
    return pairs.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(raw: bytes) -> np.ndarray:
    """Rows ``a``, ``b`` and ``n`` of what ``to_bytes`` wrote."""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T).view(np.int64).reshape(3, -1)


def add_up(lists: list[np.ndarray]) -> np.ndarray:
    """Sorted lists of pairs as one, with the numbers of equal pairs added."""
    a, b, n = np.concatenate(lists, axis=1)
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    return np.stack([a[starts], b[starts], np.add.reduceat(n, starts)])


def longer_items(ids: np.ndarray, known: list[Frequent], ranked: int) -> tuple[np.ndarray, np.ndarray]:
    """The last frequent items of a stretch of word ids, each with the id of the word after it.

    ``known`` holds the frequent pairs, triples and so on. Items whose last words don't
    begin a frequent item themselves are left out.
    """
    items = ids
    for length, frequent in enumerate([*known, None], start=1):
        after = ids[length:]
        a, b = items[:len(after)], after
        whole = np.flatnonzero((a != BREAK) & (items[1:len(after) + 1] != BREAK))
        if frequent is None:
            return a[whole], b[whole]
        items = np.full(len(after), BREAK, dtype=np.int64)
        items[whole] = frequent.ids(pair_codes(a[whole], b[whole], ranked))
    raise AssertionError("not reached")


def _ranked(items: DataFrame, most: int, which: str = "true") -> tuple[DataFrame, list, Frequent]:
    """Stored items with their ``id``, the ranked rows (most frequent first), and both for the tasks."""
    spark = items.sparkSession
    top = items.where(which).orderBy(F.desc("n"), "code").limit(most).collect()
    codes = np.array([r["code"] for r in top], dtype=np.int64)
    order = np.argsort(codes)
    ranks = spark.createDataFrame(pa.table({"code": codes, "rank": np.arange(len(codes))}))
    named = items.join(F.broadcast(ranks), "code", "left")
    others = named.where(F.col("rank").isNull()).select((F.col("code").bitwiseAND(BITS - 1) + 1).alias("at"))
    maps = others.groupBy(F.bitmap_bucket_number("at").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    bits = np.zeros(BITS // 8, dtype=np.uint8) if maps else None
    for row in maps:
        bits[(row["map"] - 1) * 4096:row["map"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    hashed = F.col("code").bitwiseOR(F.lit(int(HASHED)))
    return named.withColumn("id", F.coalesce("rank", hashed)).drop("rank", "code"), top, Frequent(
        codes[order] if len(codes) else np.zeros(1, dtype=np.int64) - 2, order if len(codes) else np.zeros(1, dtype=np.int64) - 1, bits)


def frequent_phrases(docs: DataFrame, least: int, longest: int, text: str = "text", lang: str = "lang",
                     ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, and each language's number of words.

    Columns ``lang``, ``words``, ``phrase``, ``n``; and ``lang``, ``total``.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                         F.col(f"`{text}`").cast("string").cast("binary").alias("text")).where(F.col("text").isNotNull())
    counted = source.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()).select(
        "lang", F.col("word").cast("string").alias("phrase"), "n", F.xxhash64("lang", "word").alias("code")), "words")
    totals = words.where("phrase is null").select("lang", F.col("n").alias("total"))
    single, top, frequent = _ranked(words.where("phrase is not null"), ranked, f"octet_length(phrase) <= {LONGEST_RANKED}")
    ranks = defaultdict(dict)
    for rank, row in enumerate(top):
        ranks[row["lang"]][row["phrase"].encode()] = rank

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for language, found in tokens(batches):
            if language not in known:
                known[language] = WordIds(language, ranks.get(language, {}), frequent)
            ids = np.fromiter(map(known[language].__getitem__, found), dtype=np.int64, count=len(found))
            ids = ids[ids != NOTHING]
            ids = ids[(ids != BREAK) | np.append(ids[1:] != BREAK, True)]  # one break is as good as many
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))], ["ids"])

    texts = stored(source.mapInArrow(number, "ids array<bigint>"), "ids")
    single = stored(single, "phrases").withColumn("words", F.lit(1))
    phrases, shorter, known = [single], single, []
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for length in range(2, longest + 1):
        def count(batches: Iterator[pa.RecordBatch], known: tuple = tuple(known)) -> Iterator[pa.RecordBatch]:
            def release(stretches: list) -> pa.RecordBatch:
                a, b = longer_items(np.concatenate(stretches), list(known), ranked)
                first, n = count_codes(pair_codes(a, b, ranked), ranked)
                pairs = np.stack([a[first], b[first], n])
                part = (pairs[0].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
                pairs = pairs[:, np.lexsort((pairs[1], pairs[0], part))]
                used, sizes = np.unique(part, return_counts=True)
                ends = sizes.cumsum()
                return pa.RecordBatch.from_arrays([
                    pa.array(used.astype(np.int32)), pa.array([to_bytes(np.ascontiguousarray(pairs[:, end - size:end])) for size, end in zip(sizes, ends)],
                                                              pa.binary())], ["part", "pairs"])

            held, size = [], 0
            for batch in batches:
                for row in batch.column(0):
                    held.append(row.values.to_numpy(zero_copy_only=False))
                    size += len(held[-1])
                    if size >= IDS_AT_ONCE:
                        yield release(held)
                        held, size = [], 0
            if held:
                yield release(held)

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size, most = [], 0, IDS_AT_ONCE
            for batch in batches:
                for raw in batch.column(1):
                    held.append(from_bytes(raw.as_py()))
                    size += held[-1].shape[1]
                    if size >= most:
                        held = [add_up(held)]
                        size = held[0].shape[1]
                        most = max(IDS_AT_ONCE, 2 * size)
            if held:
                a, b, n = add_up(held)
                a, b, n = (x[n >= least] for x in (a, b, n))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, pair_codes(a, b, ranked), n)], ["a", "b", "code", "n"])

        counted = texts.mapInArrow(count, "part int, pairs binary").repartitionById(parts, F.col("part"))
        found = stored(counted.mapInArrow(total, "a long, b long, code long, n long"), "pairs")
        items, top, frequent = _ranked(found, ranked)
        if not top:
            break
        known.append(frequent)
        first = shorter.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("first"))
        last = single.select(F.col("id").alias("b"), F.col("phrase").alias("last"))
        shorter = stored(items.join(first, "a").join(last, "b").select(
            "id", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "n"), "phrases").withColumn("words", F.lit(length))
        phrases.append(shorter)
    return reduce(DataFrame.unionByName, phrases).select("lang", "words", "phrase", "n"), totals


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed_at: int = 100,
                 text: str = "text", lang: str = "lang", ranked: int = RANKED) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Pieces of text end at line ends and ``.,;:!?``, and phrases never cross them. English
    capitals count as small letters. A phrase occurs ``a`` times, at least ``least``, and
    has 2 to ``longest`` words. Cut in two, its parts occur ``l`` and ``r`` times among the
    language's ``n`` words. ``score`` is 1000 a n / (l r), rounded down, for the cut where
    that is lowest. Phrases that occur inside a longer one in at least ``absorbed_at`` per
    cent of all cases are left out. Each language has its ``top`` phrases by score, then
    ``a``, then the phrase itself.

    ``ranked`` words and phrases of each length are counted by rank, which bounds a task's
    memory and doesn't change the result. Texts of a null language belong to ``und``, null and empty texts hold no words, and a
    repeated row counts each time.
    """
    phrases, totals = frequent_phrases(docs, least, longest, text, lang, ranked)
    longer = phrases.where("words > 1")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    # Whatever is inside a much longer phrase is inside one that is a word longer, at least as often.
    inside = longer.where("words > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    left = longer.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_at * F.col("n"), F.lit(True)))
    cuts = left.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("words") - k).alias("rest")))).alias("cut"))
    count_of = lambda name, into: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(into))
    score = F.expr("cast(1000 * cast(cast(a as decimal(17,0)) * cast(total as decimal(17,0)) as decimal(34,0)) as decimal(38,0))"
                   " div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    scored = (cuts.select("lang", "phrase", "a", "cut.k", F.col("cut.first").alias("first"), F.col("cut.rest").alias("rest"))
              .join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
        F.col("total").alias("n"), F.col("cut.score").alias("score"))
