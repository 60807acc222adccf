"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units of measure become
typed placeholders.  Windows of eight template words are hashed and joined
with those of the benchmark.  Where windows match, the placeholders' values
are compared: a re-parameterised question replaces each value by one other
value throughout, so the values must map one to one.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import shifted, words_of

WINDOW = 8
# Windows of a benchmark item that a document must match in one alignment;
# all of them if the item has fewer.
MIN_WINDOWS = 6
# A window with more placeholders than this says too little: it is widened until it has enough other
# words, and also matched with the placeholders' values.
MAX_PLACEHOLDERS = 4
# Removed before words are compared.
PUNCTUATION = ".,;:!?\"'`()[]{}*#$&|<>=+~^_/\\-\u2013\u2014\u2018\u2019\u201c\u201d\u00ab\u00bb\u00bf\u00a1\u2026%"
# Units that may follow a number.
UNITS = (
    "%", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "mph", "km/h",
    "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres",
    "gram", "grams", "pound", "pounds", "ounce", "ounces", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "rupee", "rupees",
)
# What is kept of the windows that an alignment matches: the first, the last and how many there are.
FOUND = {"first": F.min, "last": F.max, "n": F.count_distinct}
WIDE = "array<struct<start: int, end: int, w: bigint>>"
# Placeholders are \1n (name), \1d (number) and \1u (unit), each with what it replaces between \2 and \3.
# A capitalised word that starts a sentence may be a name: it stands between \4 and \5.
_VALUE = "\x02[^\x03]*\x03"
# Five possible placeholders with no more than three other words between two of them.
_DENSE = "(?:[\x01\x04]\\S*\\s+(?:[^\x01\x04\\s]\\S*\\s+){0,3}){4}[\x01\x04]"


def template_text(text: Column) -> Column:
    """The template of a text, with all that is known of its words.

    Words are lower-cased and lose their punctuation; what is left empty is no
    word.  ``_as_word``, ``_as_name`` and ``_plain`` turn them into the forms
    that are compared, which have the same words at the same positions.
    """
    unit = "|".join(u.replace("/", "\\/") for u in sorted(UNITS, key=len, reverse=True))
    known = F.coalesce(text, F.lit(""))
    # Few texts hold the marks; translating all of them would take as long as everything else.
    clean = F.when(known.rlike("[\x01-\x05]"), F.translate(known, "\x01\x02\x03\x04\x05", "")).otherwise(known)
    # The capital is looked for first: looking back from each character is slow.
    named = F.regexp_replace(clean, "\\p{Lu}(?<=[^.!?\\s]\\s\\p{Lu})\\p{Ll}+", "\x01n\x02$0\x03")
    opened = F.regexp_replace(named, "\\p{Lu}(?<![\\p{L}\x02]\\p{Lu})\\p{Ll}+", "\x04$0\x05")
    numbered = F.regexp_replace(opened, "\\d+(?:[.,:/]\\d+)*", "\x01d\x02$0\x03")
    measured = F.regexp_replace(F.lower(numbered), f"(\x01d{_VALUE}\\s?)({unit})(?!\\p{{L}})", "$1\x01u\x02$2\x03")
    return F.translate(measured, PUNCTUATION, "")


def template_words(text: Column) -> Column:
    return words_of(template_text(text))


def _as_word(word: Column) -> Column:
    """A sentence's first word is taken as a word."""
    return F.when(word.contains("\x04"), F.translate(word, "\x04\x05", "")).otherwise(word)


def _as_name(word: Column) -> Column:
    """A sentence's first word is taken as a name."""
    return F.when(word.contains("\x04"), F.regexp_replace(word, "\x04([^\x05]*)\x05", "\x01n\x02$1\x03")).otherwise(word)


def _plain(word: Column) -> Column:
    """A word without the values of its placeholders."""
    return F.when(word.contains("\x02"), F.regexp_replace(word, _VALUE, "")).otherwise(word)


def _plain_name(word: Column) -> Column:
    """A word without values, a sentence's first word taken as a name."""
    bare = F.regexp_replace(F.regexp_replace(word, "\x04[^\x05]*\x05", "\x01n"), _VALUE, "")
    return F.when(word.contains("\x02") | word.contains("\x04"), bare).otherwise(word)


def _hashes(words: str, form=lambda word: word) -> Column:
    return F.transform(words, lambda w: F.xxhash64(form(w)))


def _is_slot(word: Column) -> Column:
    return word.startswith("\x01")


def _with_windows(frame: DataFrame, hashes: str) -> DataFrame:
    """Replace the column ``hashes``, one for each word, by one for each eight words, built from those of four.

    Explode it with an outer generator: for an inner one Spark adds a filter
    on its size below these steps, which computes them many times over.
    """
    after = lambda i, k: F.get(hashes, i + k)
    frame = frame.withColumn(hashes, F.transform(hashes, lambda h, i: F.xxhash64(h, after(i, 1), after(i, 2), after(i, 3))))
    whole = shifted(F.col(hashes), 0, F.size(hashes) - WINDOW + 1)
    return frame.withColumn(hashes, F.transform(whole, lambda h, i: F.xxhash64(h, after(i, WINDOW // 2))))


def _with_wide_windows(frame: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: (start, end, w) of the windows with too many placeholders, widened to the right.

    They end where they hold as many other words as a window must.  The part
    from the first of these words on is hashed once for all windows that have it.
    """
    need = WINDOW - MAX_PLACEHOLDERS
    # The places of other words, after one before the text.
    places = F.array_compact(F.transform(words, lambda w, i: F.when(~_is_slot(w), i)))
    frame = frame.withColumn("_at", F.concat(F.array(F.lit(-1)), places))
    at = lambda k: F.get("_at", k)
    far = F.array_compact(F.transform("_at", lambda before, k: F.when(at(k + need) - before > WINDOW, k)))
    part = lambda k: F.struct(
        (at(k) + 1).alias("start"),
        at(k + 1).alias("first"),
        (at(k + need) + 1).alias("end"),
        F.xxhash64(F.slice(words, at(k + 1) + 1, at(k + need) + 1 - at(k + 1))).alias("h"),
    )
    frame = frame.withColumn("_parts", F.transform(far, part))
    widened = lambda p: F.transform(
        F.sequence(p.start, F.least(p.first, p.end - WINDOW - 1)),
        lambda i: F.struct(i.alias("start"), p.end.alias("end"), F.xxhash64(F.get(words, i), p.first - i, p.h).alias("w")),
    )
    return frame.withColumn(out, F.coalesce(F.flatten(F.transform("_parts", widened)), F.array().cast(WIDE))).drop("_at", "_parts")


def _with_all_wide_windows(frame: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: (start, end, w) of the windows widened to the right, and of those widened to the left."""
    frame = _with_wide_windows(frame, words, out).withColumn("_back", F.reverse(words))
    frame = _with_wide_windows(frame, "_back", "_left")
    n = F.size("_back")
    left = F.transform("_left", lambda x: F.struct((n - x.end).alias("start"), (n - x.start).alias("end"), x.w.alias("w")))
    return frame.withColumn(out, F.concat(out, F.coalesce(left, F.array().cast(WIDE)))).drop("_back", "_left")


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """One row per distinct benchmark text with its template in three forms; the smallest item_id stands for copies.

    Sentences' first words are words in ``item_words`` and names in
    ``item_names``; ``item_lower`` has no names, as a copy in small letters or
    capitals has none.
    """
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    words = template_words(F.col("text"))
    return items.select(
        "item_id",
        "text",
        F.transform(words, _as_word).alias("item_words"),
        F.transform(words, _as_name).alias("item_names"),
        template_words(F.lower("text")).alias("item_lower"),
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """(item_id, n_item, item_at, start, w, is_word, is_name, is_lower) of every window, n_item being their number.

    The flags say in which form of the item a window is found.  A widened
    window stands for all windows inside it; ``start`` is where it begins.
    """
    forms = {"word": "item_words", "name": "item_names", "lower": "item_lower"}
    form = lambda name, words: F.struct(F.col(words).alias("valued"), F.lit(name).alias("form"))
    frame = items.select("item_id", (F.size("item_words") - WINDOW + 1).alias("n_item"), F.inline(F.array(*[form(*x) for x in forms.items()])))
    frame = frame.withColumns({"open": _hashes("valued", _plain), "exact": _hashes("valued")})
    frame = _with_windows(_with_windows(frame, "open"), "exact")
    frame = frame.select("item_id", "n_item", "valued", "form", F.posexplode_outer(F.arrays_zip("open", "exact")).alias("item_at", "both"))
    slots = F.filter(F.slice("valued", F.col("item_at") + 1, WINDOW), _is_slot)
    w = F.when(F.size(slots) > MAX_PLACEHOLDERS, F.col("both.exact")).otherwise(F.col("both.open"))
    frame = frame.select("item_id", "n_item", "item_at", F.col("item_at").alias("start"), "form", w.alias("w"))
    for name, words in forms.items():
        wide = items.select("item_id", (F.size(words) - WINDOW + 1).alias("n_item"), F.transform(words, _plain).alias("words"))
        wide = _with_all_wide_windows(wide, "words", "wide").select("item_id", "n_item", F.explode_outer("wide").alias("x"))
        wide = wide.where("x IS NOT NULL")
        inside = F.explode(F.sequence(F.col("x.start"), F.col("x.end") - WINDOW)).alias("item_at")
        frame = frame.unionByName(wide.select("item_id", "n_item", inside, "x.start", F.lit(name).alias("form"), "x.w"))
    has = lambda *names: F.bool_or(F.col("form").isin(*names))
    flags = [has("word").alias("is_word"), has("word", "name").alias("is_name"), has("lower").alias("is_lower")]
    return frame.where("w IS NOT NULL").groupBy("item_id", "n_item", "item_at", "start", "w").agg(*flags)


def _text_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, w) of every window.

    Every capitalised word is taken as a name, also at the start of a
    sentence: items have forms for the other cases, so texts need only one.
    Texts with crowded windows also give all windows with values, and the
    crowded ones widened, with sentences' first words as names and as words.
    """
    frame = texts.select("doc_id", "text_hash", template_text(F.col("text")).alias("template"))
    frame = frame.select("doc_id", "text_hash", words_of(F.col("template")).alias("words"), F.col("template").rlike(_DENSE).alias("dense"))
    # Only dense texts can have crowded windows; most are not looked at further.
    slots = F.array_compact(F.transform("words", lambda w, i: F.when(_is_slot(w) | w.startswith("\x04"), i)))
    frame = frame.withColumns({"open": _hashes("words", _plain_name), "slots": F.when(F.col("dense"), slots)})
    more = F.size("slots") - MAX_PLACEHOLDERS
    widths = F.zip_with(shifted(F.col("slots"), 0, more), shifted(F.col("slots"), MAX_PLACEHOLDERS, more), lambda a, b: b - a)
    frame = frame.withColumn("crowded", F.exists(widths, lambda width: width < WINDOW)).drop("slots", "dense")
    only = lambda words: F.when(F.col("crowded"), words)
    frame = frame.withColumns({
        "exact": only(_hashes("words", _as_name)),
        "_names": only(F.transform("words", _plain_name)),
        "_words": only(F.transform("words", lambda w: _plain(_as_word(w)))),
    }).drop("words", "crowded")
    for words in ("_names", "_words"):
        frame = _with_all_wide_windows(frame, words, f"wide{words}").drop(words)
    frame = _with_windows(_with_windows(frame, "open"), "exact")
    placed = lambda words: F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("w")))
    none = F.array().cast("array<struct<at: int, w: bigint>>")
    wide = F.transform(F.concat("wide_names", "wide_words"), lambda x: F.struct(x.start.alias("at"), x.w.alias("w")))
    frame = frame.select("doc_id", "text_hash", F.explode_outer(F.concat(placed("open"), F.coalesce(placed("exact"), none), wide)).alias("x"))
    return frame.where("x.w IS NOT NULL").select("doc_id", "text_hash", "x.at", "x.w")


def _slots(item: str, doc: str, windows: str) -> Column:
    """The pairs of placeholders that stand at the same place of the matched windows."""
    first, length = F.col(f"{windows}.first"), F.col(f"{windows}.last") - F.col(f"{windows}.first") + WINDOW
    return F.array_compact(
        F.zip_with(
            F.slice(item, first + 1, length),
            F.slice(doc, first + F.col("offset") + 1, length),
            lambda a, b: F.when(_is_slot(a) & (_plain(a) == _plain(b)), F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def _one_to_one(slots: str) -> Column:
    kinds = F.size(F.array_distinct(slots))
    return (F.size(F.array_distinct(f"{slots}.a")) == kinds) & (F.size(F.array_distinct(f"{slots}.b")) == kinds)


def template_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that the document contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Columns:
    doc_id, item_id, n_windows (matched windows in consistent alignments),
    coverage (their share of the item's windows), n_slots and n_changed (the
    placeholders compared, and those whose value differs), text_hash (tells
    rows with the same doc_id apart).  Null and empty texts match nothing, as
    do items of fewer than eight words; copies of a document are all
    reported; copies of an item are reported once, under the smallest
    item_id; empty tables give no rows.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")
    items = _benchmark_items(benchmark)
    # One row per alignment of an item with a text; repeated rows of a document are the same alignment.
    enough = F.least(F.lit(MIN_WINDOWS), F.col("n_item"))
    found = lambda flag: F.struct(*[f(F.when(F.col(flag), F.col("item_at"))).alias(n) for n, f in FOUND.items()]).alias(flag)
    flags = ["is_name", "is_word", "is_lower"]
    aligned = (
        _text_windows(texts)
        .join(_item_windows(items), "w")
        .groupBy("doc_id", "text_hash", "item_id", "n_item", (F.col("at") - F.col("start")).alias("offset"))
        .agg(*map(found, flags))
        .where(F.greatest(*[F.col(f"{flag}.n") for flag in flags]) >= enough)
    )
    same_text = texts.doc_id.eqNullSafe(aligned.doc_id) & (texts.text_hash == aligned.text_hash)
    forms = {"is_name": ("item_names", "doc_names"), "is_word": ("item_words", "doc_words"), "is_lower": ("item_lower", "doc_words")}
    compared = (
        texts.join(aligned, same_text)
        .select(aligned["*"], template_words(texts.text).alias("doc"))
        .dropDuplicates(["doc_id", "text_hash", "item_id", "offset"])
        .withColumns({"doc_words": F.transform("doc", _as_word), "doc_names": F.transform("doc", _as_name)})
        .join(items.drop("text"), "item_id")
        .withColumns({f"{flag}_slots": _slots(*words, flag) for flag, words in forms.items()})
    )
    # Sentences' first words are compared as names, or else left out together with the windows that need them.
    match = lambda flag: F.when(
        (F.col(f"{flag}.n") >= enough) & _one_to_one(f"{flag}_slots"),
        F.struct(F.col(f"{flag}.n").alias("n"), F.col(f"{flag}_slots").alias("slots")),
    )
    best = F.coalesce(*map(match, flags))
    return (
        compared.select("doc_id", "text_hash", "item_id", "n_item", best.alias("best"))
        .where("best IS NOT NULL")
        .select("doc_id", "text_hash", "item_id", "n_item", "best.*")
        .groupBy("doc_id", "text_hash", "item_id", "n_item")
        .agg(
            F.sum("n").alias("n_windows"),
            F.sum(F.size("slots")).alias("n_slots"),
            F.sum(F.size(F.filter("slots", lambda s: s.a != s.b))).alias("n_changed"),
        )
        .select(
            "doc_id",
            "item_id",
            "n_windows",
            F.least(F.lit(1.0), F.col("n_windows") / F.col("n_item")).alias("coverage"),
            "n_slots",
            "n_changed",
            "text_hash",
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = template_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")
