"""Quality rules: does a text look like prose of its language?

Counts of words, symbols and repeats come first. Then the text's shares of character
classes and of common words are compared with those of its language by their
Jensen-Shannon distance. All of it runs on built-in functions, one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import let

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

CAPITAL, DIGIT = r"\p{Lu}", "[0-9]"
PUNCTUATION = r"""[.,;:!?'"()-]"""
SYMBOL = r"""[\p{S}\p{P}&&[^.,;:!?'"()-]]"""

#: Usual shares of characters in running prose, white space left out:
#: small letters (any that aren't another class), capitals, digits, punctuation, symbols.
CHARACTER_CLASSES = ("small", "capital", "digit", "punctuation", "symbol")
CHARACTER_SHARES = {
    "en": (0.93, 0.03, 0.01, 0.028, 0.002),
    "de": (0.90, 0.06, 0.01, 0.028, 0.002),
    "fr": (0.92, 0.03, 0.01, 0.038, 0.002),
    "es": (0.93, 0.03, 0.01, 0.028, 0.002),
}
#: Usual shares of the commonest words among all words of running prose, in per cent.
WORD_SHARES = {
    "en": {"the": 6.0, "of": 3.2, "and": 2.8, "to": 2.6, "a": 2.3, "in": 2.0, "is": 1.1, "that": 1.1, "for": 0.9,
           "it": 0.9, "was": 0.8, "on": 0.7, "with": 0.7, "as": 0.7, "be": 0.6, "by": 0.6},
    "de": {"der": 3.3, "die": 3.2, "und": 2.7, "in": 1.8, "den": 1.3, "von": 1.1, "zu": 1.1, "das": 1.1, "mit": 0.9,
           "sich": 0.8, "des": 0.8, "ist": 0.8, "nicht": 0.7, "ein": 0.7, "eine": 0.6, "auf": 0.6},
    "fr": {"de": 4.7, "la": 2.8, "le": 2.3, "et": 2.0, "les": 1.9, "des": 1.6, "en": 1.3, "un": 1.2, "du": 1.1,
           "une": 1.0, "que": 0.9, "est": 0.9, "pour": 0.8, "qui": 0.8, "dans": 0.8, "par": 0.6},
    "es": {"de": 5.5, "la": 3.5, "que": 2.9, "el": 2.7, "en": 2.5, "y": 2.4, "a": 2.0, "los": 1.7, "se": 1.1,
           "del": 1.1, "las": 1.0, "un": 1.0, "por": 0.9, "con": 0.9, "una": 0.8, "su": 0.7},
}

#: A text must be this long before a distance says anything about it.
MIN_CHARS, MIN_WORDS = 200, 100
#: Distances run from 0 (equal shares) to 1 (nothing in common).
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.32


def words_of(text: Column) -> Column:
    """Runs of anything but white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))


def repeated_words(words: Column) -> Column:
    """Number of words in a window of three words that the text holds at least twice.

    Each window becomes one number, its hash above its position, so that sorting plain
    numbers brings equal windows together. Their positions, sorted again, cover up to
    three words each.
    """
    def windows(w: Column, n: Column) -> Column:
        hashes = F.call_function("div", F.lit(2**63 - 1), n) - 1
        return F.sort_array(F.transform(F.slice(w, F.lit(1), F.size(w) - 2), lambda first, i: F.pmod(
            F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)), hashes) * n + i))

    def covered(keys: Column, n: Column) -> Column:
        window = lambda key: F.call_function("div", key, n)
        equal = F.filter(keys, lambda key, i: (window(key) == window(F.get(keys, i + 1)))
                         | (window(key) == window(F.get(keys, i - 1))))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(F.sort_array(F.transform(equal, lambda key: key % n)), start, lambda acc, at: F.struct(
            at.alias("last"), (acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words")), lambda acc: acc["words"])

    n = F.size(words).cast("long")
    return F.when(n > 3, let(windows(words, n), lambda keys: covered(keys, n))).otherwise(F.lit(0).cast("long"))


def distance(shares: Column, usual: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares that each sum to 1."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(shares, usual, lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)))


def _by_language(lang: Column, value) -> Column:
    """``value(code)`` for the row's language; null for one without a reference."""
    chosen = None
    for code in CHARACTER_SHARES:
        chosen = (F if chosen is None else chosen).when(lang == code, value(code))
    return chosen


def _character_distance(text: Column, chars: Column, lang: Column) -> Column:
    """``chars``: the number of characters that aren't white space."""
    counts = [F.regexp_count(text, F.lit(c)) for c in (CAPITAL, DIGIT, PUNCTUATION, SYMBOL)]

    def shares(c: Column) -> Column:
        return F.transform(F.concat(F.array(chars - F.aggregate(c, F.lit(0), lambda a, b: a + b)), c.cast("array<bigint>")),
                           lambda x: x / chars)

    usual = _by_language(lang, lambda code: F.array(*map(F.lit, CHARACTER_SHARES[code])))
    return let(F.array(*counts), lambda c: distance(shares(c), usual))


def _word_distance(words: Column, lang: Column) -> Column:
    def against(code: str) -> Column:
        usual = {w: share / 100 for w, share in WORD_SHARES[code].items()}
        spelled = [x for w in usual for x in dict.fromkeys((w, w.capitalize()))]

        def shares(common: Column) -> Column:
            each = F.transform(F.array(*map(F.lit, usual)), lambda w: F.size(F.filter(common, lambda x: x == w)) / F.size(words))
            return F.concat(each, F.array(1 - F.size(common) / F.size(words)))

        common = F.transform(F.filter(words, lambda w: w.isin(spelled)), F.lower)
        return let(common, lambda c: distance(shares(c), F.array(*map(F.lit, [*usual.values(), 1 - sum(usual.values())]))))

    return _by_language(lang, against)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", into: str = "quality") -> DataFrame:
    """Add a struct of measures with the verdict ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` describe the
    text. ``base_failed`` is true below 50 words or when over half of the words lie in
    repeated windows of three. ``character_distance`` and ``word_distance`` compare the text
    with its language; they are null for texts too short to tell and for languages without
    a reference, and a null distance rejects nothing. A null text has no words, so it isn't
    kept. Every row gets a verdict of its own; an existing column ``into`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    code = F.lower(F.col(f"`{lang}`"))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(F.size(words) >= MIN_WORDS, _word_distance(words, code)).alias("word_distance"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        by_character = F.when(m["word_chars"] >= MIN_CHARS, _character_distance(whole, m["word_chars"], code))
        return let(F.struct(failed.alias("failed"), by_character.alias("distance")), lambda v: F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            v["failed"].alias("base_failed"), v["distance"].alias("character_distance"),
            m["word_distance"].alias("word_distance"),
            (~v["failed"] & (F.coalesce(v["distance"], F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
             & (F.coalesce(m["word_distance"], F.lit(0.0)) <= MAX_WORD_DISTANCE)).alias("kept")))

    return docs.withColumn(into, let(let(words_of(whole), measured), judged))
