"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

The whole search runs on built-in functions, row by row and without a shuffle, so a table
needs one pass however its rows are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import cut, in_chunks, let, locate, running

# A pattern starts only where its first run of characters starts (or where the last match
# ended), so that long runs without a match are read once. ``+`` after a quantifier keeps
# what was matched; none of these could match by giving characters back.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN_START = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})"
IBAN = r"^[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Countries by the fixed length of their account numbers; those of other countries have 15 to 34 characters.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_SIZED = "^(?:" + "|".join(f"(?:{names.replace(' ', '|')}).{{{n - 2}}}" for n, names in IBAN_LENGTHS.items()) + (
    f"|(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')}).{{15,34}})$")

#: Kinds every text is searched for, in output order, and those that need more evidence.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "social")

#: Words near a span that make its kind more likely.
CONTEXT_WORDS = {
    "email": "mail|contact|write to|kontakt|correo|courriel",
    "ip": "address|host|server|client|login|adresse",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon|anruf",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "social": "ssn|social security|insurance number|taxpayer",
}
#: How sure a confirmed span of each kind is before its context is read.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "social": 0.3}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid_ip(found: Column) -> Column:
    return ~F.exists(F.split(found, r"\."), lambda part: part.rlike("^0*([1-9][0-9]{3}|2[6-9][0-9]|25[6-9]|[3-9][0-9]{2})"))


def _valid_card(found: Column) -> Column:
    return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))


def _valid_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(8, 15)


def _valid_iban(found: Column) -> Column:
    """ISO 13616: of its country's length, and with the first four characters last and letters as 10 to 35, modulo 97 is 1."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return plain.rlike(IBAN_SIZED) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _whole_ibans(chunks: Column, starts: Column) -> Column:
    """The account numbers that begin at ``starts``.

    Capitals and digits that follow a number look like more of it, so each end at a blank is
    tried, and each start on its own: one number can't hide the next.
    """
    def whole(m: Column) -> Column:
        longest = F.regexp_extract(cut(chunks, m["start"], m["start"] + 65), IBAN, 0)
        ends = let(F.split(longest, " "), lambda words: F.transform(
            F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " ")))
        return F.array_max(F.transform(F.filter(ends, _valid_iban), F.length))

    sized = F.transform(starts, lambda m: F.struct(m["start"].alias("start"), (m["start"] + whole(m)).alias("end")))
    return F.filter(sized, lambda m: m["end"].isNotNull())


def _with_context(chunks: Column, found: Column, words: str) -> Column:
    """``found`` as (start, end, near): whether one of ``words`` is near the span."""
    def own(m: Column) -> Column:
        before = cut(chunks, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)), m["start"])
        near = F.concat(before, F.lit(" "), cut(chunks, m["end"], m["end"] + CONTEXT_CHARS))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), near.rlike(f"(?i)({words})").alias("near"))

    return F.transform(found, own)


def _pass_on(spans: Column) -> Column:
    """``near`` holds for spans after a near one too, if they are a list; the result is reversed.

    Spans that follow each other within the context's reach are a list.
    """
    def apart(m: Column, i: Column) -> Column:
        last = F.get(spans, i - 1)
        return F.coalesce(F.greatest(m["start"] - last["end"], last["start"] - m["end"]) > CONTEXT_CHARS, F.lit(True))

    latest = lambda which: running(F.transform(spans, lambda m, i: F.when(which(m, i), i).otherwise(-1)), F.greatest, F.lit(-1))
    return let(latest(lambda m, i: m["near"]), lambda nears: let(latest(apart), lambda breaks: F.reverse(F.transform(
        spans, lambda m, i: F.struct(m["start"].alias("start"), m["end"].alias("end"), (F.get(nears, i) >= F.get(breaks, i)).alias("near"))))))


SEARCHES = {
    "email": (EMAIL, "@", None), "ip": (IP, None, _valid_ip), "card": (CARD, None, _valid_card),
    "phone": (PHONE, "+", _valid_phone), "iban": (IBAN_START, None, None), "social": (SOCIAL, "-", None),
}


def _search(text: Column, kind: str) -> Column:
    """Matches of one kind that are confirmed, or for account numbers may begin one."""
    pattern, needs, valid = SEARCHES[kind]
    found = locate(text, pattern, F.contains(text, F.lit(needs)) if needs else None)
    return found if valid is None else F.filter(found, lambda m: valid(m["match"]))


def _scored(spans: Column, kind: str) -> Column:
    """Spans of one kind, each with a score from its prior and its context."""
    return F.transform(spans, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        F.least(F.lit(1.0), F.lit(PRIOR[kind]) + F.when(m["near"], CONTEXT_BONUS).otherwise(0.0)).alias("score")))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data",
                       threshold: float = 0.5) -> DataFrame:
    """Add a column of spans ``(kind, start, end, score)``, by kind as listed and then by start.

    Positions count code points, the end is exclusive. E-mail and IP addresses, card and
    phone numbers are always reported once confirmed; account and insurance numbers only
    with a score of ``threshold`` or more. A null or empty text gives an empty array.
    Spans of different kinds may overlap. Every row is kept, repeated ones too, and an
    existing column named ``into`` is replaced.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    prefix = "_" + max(docs.columns, key=len)  # longer than any column's name
    chunks, places = f"{prefix}_chunks", {k: f"{prefix}_{k}" for k in SEARCHES}
    column = lambda name: F.col(f"`{name}`")
    # Each step is a column of its own, as one expression of this depth couldn't be planned.
    steps = docs.withColumns({place: _search(source, k) for k, place in places.items()})
    steps = steps.withColumn(chunks, F.when(F.greatest(*[F.size(column(p)) for p in places.values()]) > 0, in_chunks(source)))
    steps = steps.withColumn(places["iban"], _whole_ibans(column(chunks), column(places["iban"])))
    steps = steps.withColumns({p: _with_context(column(chunks), column(p), CONTEXT_WORDS[k]) for k, p in places.items()})
    for _ in range(2):  # on to the text's end, and back
        steps = steps.withColumns({p: _pass_on(column(p)) for p in places.values()})
    base = [_scored(column(places[k]), k) for k in BASE_KINDS]
    more = [F.filter(_scored(column(places[k]), k), lambda s: s["score"] >= threshold) for k in ADDED_KINDS]
    return steps.withColumn(into, F.concat(*base, *more).cast(SPANS)).drop(chunks, *places.values())


def mask_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Replace each span of personal data by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one, named for the one that starts first (of those, the
    longest). Texts without personal data, null ones included, stay as they are.
    """
    prefix = "_" + max(docs.columns, key=len)  # longer than any column's name
    whole, found, chunks, ends = F.col(f"`{text}`"), *(f"{prefix}_{name}" for name in ("found", "chunks", "ends"))
    column = lambda name: F.col(f"`{name}`")
    by_start = F.array_sort(F.transform(column(found), lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("minus_end"), x["kind"].alias("kind"))))

    def replaced(s: Column, i: Column) -> Column:
        before = F.coalesce(F.get(column(ends), i - 1), F.lit(0))
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] >= before, F.concat(cut(column(chunks), before, s["start"]), label)).otherwise("")

    masked = F.concat(F.array_join(F.transform(column(found), replaced), ""),
                      cut(column(chunks), F.get(column(ends), F.size(column(ends)) - 1), F.length(whole)))
    some = F.size(column(found)) > 0
    return (find_personal_data(docs, text, found, threshold).withColumn(found, by_start)
            .withColumns({chunks: F.when(some, in_chunks(whole)),
                          ends: F.when(some, running(F.transform(column(found), lambda s: -s["minus_end"]), F.greatest, F.lit(0)))})
            .withColumn(text, F.when(some, masked).otherwise(whole)).drop(found, chunks, ends))
