"""Removing lines that repeat an earlier line of the corpus, word for word or nearly.

A line of ``least_exact_chars`` characters or more goes if the same line stands
earlier in the corpus.  One of ``least_chars`` or more also goes if ``most_edits``
single-character edits turn an earlier line into it, or if it differs from one in
few words.  How many words may be changed, added
or left out grows with the line: one in ten, and from 25 words on half the
square root of their number, so that the work stays in proportion to the text.
Two lines that hardly have spaces are compared by characters instead of words.
Earlier means a smaller document id, then a smaller line number.

Exact copies have the lower floor, 16 characters: notices such as "All rights
reserved." are longer, while braces, list marks, single words and short answers,
which clean texts share as well, are mostly shorter.  Near copies have a higher one,
because in a short line one character can change what it says.

Lines within e edits share at least one of e + 1 segments, at a place that has
moved by no more than the edits before or behind it.  Every line is indexed by its
segments and looks up the places where those of others could stand in it.  Only
hashes travel for that.  Lines that met are first compared with the earliest
line of their segment, which settles large groups of near copies.  What is left
meets those others of the segment that also share one of its rarest words.  Each
line brings bits that stand for its words and their order, so most lines that only
share a segment are told apart before a pair is made.  All of it is DataFrame
expressions.

Defined results: null texts stay null; shorter lines always stay; rows alike in
id and text are treated alike; line ends are line feeds; a document may end up
empty, but stays; an empty table stays empty.  Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.known import with_known_hash
from reelrank.llm.texts import bound
from reelrank.session import materialize

LEAST_CHARS = 32
LEAST_EXACT_CHARS = 16
MOST_EDITS = 1
#: Lines with fewer words than one in so many characters are compared by characters.
CHARS_PER_WORD = 20
#: Words are counted in so many slots, which is enough to tell rare ones.
WORD_SLOTS = 1 << 16


def _hash(text: Column) -> Column:
    return F.xxhash64(F.lit("line"), text)


def _row_id() -> Column:
    return F.xxhash64(F.lit("row"), "text")


def _lines(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(*more, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))


def segment_keys(line: Column, most_edits: int) -> Column:
    """Array of (key, indexed): the line's own segments, and the places where segments of other lines could stand.

    A segment's key holds its number, the length of the line it belongs to and
    its text.  Of equal strings at several places one key is enough.
    """
    length, keys = F.length(line), []
    for shorter in range(most_edits + 1):
        other = length - shorter
        for i in range(most_edits + 1):
            begin, end = (F.floor(other * j / (most_edits + 1)).cast("int") for j in (i, i + 1))
            rest = most_edits - i
            for shift in range(max(-i, shorter - rest), min(i, shorter + rest) + 1):
                part = F.substr(line, begin + shift + 1, end - begin)
                keys.append(F.struct(F.xxhash64(F.lit(i), other, part).alias("key"), F.lit(shorter == shift == 0).alias("indexed")))
    return F.array(*keys)


def hardly_spaced(line: Column) -> Column:
    """Whether a line is compared by characters, if the other one is as well."""
    return F.size(F.split(line, " ", -1)) * CHARS_PER_WORD < F.length(line)


def unit_text(parts: Column) -> Column:
    """A string with one character for each of ``parts``: one of 2^19, chosen by the part's hash."""
    # Any bits under the mask make a valid character of four bytes.
    character = F.transform(parts, lambda part: F.hex(F.xxhash64(part).bitwiseAND(F.lit(0x032F3F3F)).bitwiseOR(F.lit(0xF0908080))))
    return F.unhex(F.array_join(character, "")).cast("string")


def unit_edits(count: Column) -> Column:
    """How many of ``count`` units may differ."""
    return F.floor(F.least(count / 10, F.sqrt(count) / 2)).cast("int")


def unit_keys(parts: Column) -> Column:
    """Array of (key, indexed) as in ``segment_keys``, for lines given as arrays of units and edits that grow with them.

    The first half of the segments is counted from the line's begin and the
    other from its end, so their places don't depend on its length.  A line that
    may be the longer one of a pair also gets the keys of fewer edits.
    """
    length = F.size(parts)

    def segments(edits: Column) -> Column:
        width = F.floor(F.greatest(edits * 10, edits * edits * 4) / (edits + 1)).cast("int")

        def places(i: Column) -> Column:
            front = i * 2 <= edits
            reach = F.when(front, i).otherwise(edits - i)
            begin = F.when(front, i * width).otherwise(length - (edits - i + 1) * width)
            return F.transform(F.sequence(-reach, reach), lambda shift: F.struct(
                F.xxhash64(edits, i, F.slice(parts, begin + shift + 1, width)).alias("key"), (shift == 0).alias("indexed")))

        return F.flatten(F.transform(F.sequence(F.lit(0), edits), places))

    most = unit_edits(length)
    levels = F.filter(F.array(most - 1, most), lambda e: (e > 0) & ((e == most) | (unit_edits(length - e) == e)))
    return F.flatten(F.transform(levels, segments))


def line_keys(line: Column, most_edits: int) -> Column:
    """All keys of a line.

    A character edit alters two words at most, so the keys of its words are
    enough for a line where that many may differ.
    """
    nothing = F.array().cast("array<struct<key:bigint,indexed:boolean>>")
    hashes = lambda parts: F.transform(parts, lambda part: F.xxhash64(part))

    def word_keys(words: Column) -> Column:
        enough = unit_edits(F.size(words) - most_edits) >= 2 * most_edits
        return F.concat(unit_keys(words), F.when(enough, nothing).otherwise(segment_keys(line, most_edits)))

    def keys(words: Column) -> Column:
        by_characters = F.when(F.size(words) * CHARS_PER_WORD < F.length(line), bound(hashes(F.split(line, "", -1)), unit_keys))
        return F.concat(bound(hashes(words), word_keys), F.coalesce(by_characters, nothing))

    return bound(F.split(line, " ", -1), keys)


def sketch(line: Column) -> Column:
    """What tells most lines apart that only share a segment: bits, the number of words, and how many words and characters may differ.

    Each word switches one of 256 bits, and each word together with the next one
    switches one of 256 others, which stand for the order of the words.
    """
    words, none = F.split(line, " ", -1), F.lit(0).cast("long")

    def switched(hashes: Column, quarter: int) -> Column:
        bit = lambda h: F.when(h.bitwiseAND(F.lit(192)) == 64 * quarter, F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(hashes, none, lambda found, h: found.bitwiseXOR(F.coalesce(bit(h), none)))

    bits = lambda hashes: bound(hashes, lambda h: F.array(*[switched(h, i) for i in range(4)]))
    following = lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda word, after: F.xxhash64(word, after))
    return F.struct(bits(F.transform(words, lambda word: F.xxhash64(word))).alias("word_bits"), bits(bound(words, following)).alias("pair_bits"),
                    F.size(words).alias("length"), unit_edits(F.size(words)).alias("words"),
                    F.when(hardly_spaced(line), unit_edits(F.length(line))).otherwise(0).alias("characters"))


def may_be_near(one: str, other: str, most_edits: int) -> Column:
    """Whether two lines, given by their sketches, can be nearly the same: true for all that are.

    A changed word means that one word at most is missing in either line, and two pairs
    of words; a character edit, which may part or join words, makes it two and three.
    Twice that number of bits differ at most, and fewer by as many as one line has more words.
    """
    least = lambda field: F.least(f"{one}.{field}", f"{other}.{field}")
    longer = F.abs(F.col(f"{one}.length") - F.col(f"{other}.length"))

    def alike(bits: str, by_word: int, by_character: int) -> Column:
        apart = sum((F.bit_count(F.col(f"{one}.{bits}")[i].bitwiseXOR(F.col(f"{other}.{bits}")[i])) for i in range(4)), longer)
        return apart <= 2 * F.greatest(least("words") * by_word, least("characters") * by_character, F.lit(most_edits * by_character))

    return alike("word_bits", 1, 2) & alike("pair_bits", 2, 3)


def rare_words(texts: DataFrame, most_edits: int) -> DataFrame:
    """(hash, rare): hashes of the rarest words of each line of ``texts``, of which lines that are nearly the same share one.

    If up to n words of either line are missing in the other, the n + 1 rarest of
    both can't all be different.  Lines with hardly more words than that also get
    the number 0, which stands for no word.
    """
    missing = F.greatest("sketch.words", F.col("sketch.characters") * 2, F.lit(most_edits * 2))
    words = texts.select("hash", missing.alias("missing"), F.explode(F.array_distinct(F.transform(F.split("line", " ", -1), lambda word: F.xxhash64(word)))).alias("word"))
    words = words.withColumn("slot", F.col("word").bitwiseAND(F.lit(WORD_SLOTS - 1)))
    uses = words.groupBy("slot").agg(F.count("*").alias("uses"))
    by_use = words.join(F.broadcast(uses), "slot").groupBy("hash", "missing").agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("words"))
    few = F.when(F.size("words") <= F.col("missing") * 2, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<long>"))
    return by_use.select("hash", F.concat(F.slice("words.word", F.lit(1), F.col("missing") + 1), few).alias("rare"))


def near_pairs(met: DataFrame, texts: DataFrame, most_edits: int) -> DataFrame:
    """Those pairs (one, other) of hashes whose lines are nearly the same.

    Two lines that hardly have spaces are compared by characters, all others by words.
    """
    a, b = (texts.select(F.col("hash").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("line", "words", "characters")]) for name in ("one", "other"))
    both = met.join(a, "one").join(b, "other")
    same = [F.levenshtein("one_line", "other_line", most_edits) >= 0]
    for form in ("words", "characters"):
        allowed = unit_edits(F.least(F.length(f"one_{form}"), F.length(f"other_{form}")))
        both = both.withColumn(f"{form}_allowed", allowed)
        same.append(F.coalesce((F.col(f"{form}_allowed") > 0) & (F.expr(f"levenshtein(one_{form}, other_{form}, {form}_allowed)") >= 0), F.lit(False)))
    by_characters = F.col("one_characters").isNotNull() & F.col("other_characters").isNotNull()
    return both.where(same[0] | F.when(by_characters, same[2]).otherwise(same[1])).select("one", "other")


def near_later_lines(docs: DataFrame, groups: DataFrame, most_edits: int, least_chars: int) -> DataFrame:
    """(later): hashes of the lines that nearly repeat a different, earlier one; ``groups`` has each line's first place."""
    long = _lines(docs).where(F.length("line") >= least_chars).select(_hash(F.col("line")).alias("hash"), "line")
    keyed = (
        long.select("hash", F.explode(line_keys(F.col("line"), most_edits)).alias("k")).select("hash", "k.key", "k.indexed")
        .repartition("key").groupBy("key", "hash").agg(F.max("indexed").alias("indexed"))
    )
    of_key = Window.partitionBy("key")
    shared = keyed.withColumns({"lines": F.count("*").over(of_key), "own": F.max("indexed").over(of_key)}).where("lines > 1 and own").select("key", "hash")
    shared = materialize(shared, "line-keys")
    texts = with_known_hash(long, shared.select("hash")).groupBy("hash").agg(F.first("line").alias("line"))
    line = F.col("line")
    texts = materialize(texts.withColumns({
        "words": unit_text(F.split(line, " ", -1)), "characters": F.when(hardly_spaced(line), unit_text(F.split(line, "", -1))), "sketch": sketch(line)}), "line-texts")
    known = groups.select("hash", "first").join(texts.select("hash", "sketch"), "hash")
    shared = materialize(shared.join(known, "hash"), "shared-keys")

    earliest = shared.groupBy("key").agg(F.min(F.struct("first", "hash", "sketch")).alias("earliest"), F.count("*").alias("lines"))
    leaders = shared.join(earliest, "key").where((F.col("earliest.hash") != F.col("hash")) & may_be_near("earliest.sketch", "sketch", most_edits))
    leaders = materialize(leaders.groupBy("hash").agg(F.collect_set("earliest.hash").alias("leaders")), "line-leaders")
    settled = None
    # Most lines of a large group are near its first one; only the rest meet more of the leaders.
    for which in (F.slice("leaders", 1, 1), F.slice("leaders", 2, 1 << 20)):
        left = leaders if settled is None else leaders.join(settled, F.col("hash") == F.col("later"), "left_anti")
        met = left.select(F.explode(which).alias("one"), F.col("hash").alias("other"))
        found = near_pairs(met, texts, most_edits).select(F.col("other").alias("later")).distinct()
        settled = materialize(found if settled is None else settled.union(found), "near-lines")

    # All lines of a segment have met its first one, so only segments with two more lines are left.
    rest = shared.join(earliest.where("lines > 2"), "key").where(F.col("earliest.hash") != F.col("hash")).drop("earliest", "lines")
    rest = rest.groupBy("hash").agg(F.first("first").alias("first"), F.first("sketch").alias("sketch"), F.collect_list("key").alias("keys"))
    rest = materialize(rest.join(rare_words(texts.join(rest.select("hash"), "hash", "left_semi"), most_edits), "hash"), "line-rest")
    rest = rest.withColumn("key", F.explode("keys")).withColumn("word", F.explode("rare"))
    left = rest.join(settled, F.col("hash") == F.col("later"), "left_anti")
    left = left.select("key", "word", *[F.col(c).alias(f"other_{c}") for c in ("first", "sketch", "keys", "rare")], F.col("hash").alias("other"))
    # Two lines may share many segments and words, but are a pair only once.
    once = [F.col(one) == F.array_min(F.array_intersect(of, f"other_{of}")) for one, of in (("word", "rare"), ("key", "keys"))]
    met = left.join(rest, ["key", "word"]).where((F.col("first") < F.col("other_first")) & may_be_near("sketch", "other_sketch", most_edits) & once[0] & once[1])
    met = materialize(met.select(F.col("hash").alias("one"), "other"), "line-pairs")
    return settled.union(near_pairs(met, texts, most_edits).select("other")).distinct()


def repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, least_chars: int = LEAST_CHARS,
                   least_exact_chars: int = LEAST_EXACT_CHARS) -> DataFrame:
    """(doc_id, row_id, n_exact, n_near, removed): the numbers of the lines to remove from each row that has any."""
    lines = materialize(
        _lines(docs, F.col("doc_id"), _row_id().alias("row_id")).where(F.length("line") >= least_exact_chars)
        .select("doc_id", "row_id", "line_no", _hash(F.col("line")).alias("hash")), "lines")
    groups = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "row_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    groups = materialize(groups, "line-groups")
    later = near_later_lines(docs, groups, most_edits, least_chars)
    marked = (
        groups.join(later, F.col("hash") == F.col("later"), "left").where("copies > 1 or later is not null")
        .select(F.col("hash").alias("of"), "first", F.col("later").isNotNull().alias("near"))
    )
    place = F.struct("doc_id", "row_id", "line_no")
    return (
        lines.join(marked, F.col("hash") == F.col("of")).where(F.col("near") | (place != F.col("first")))
        .groupBy("doc_id", "row_id")
        .agg(F.count_if(place != F.col("first")).alias("n_exact"), F.count_if(place == F.col("first")).alias("n_near"), F.collect_set("line_no").alias("removed"))
    )


def remove_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, least_chars: int = LEAST_CHARS,
                          least_exact_chars: int = LEAST_EXACT_CHARS) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines, and ``n_exact`` and ``n_near``, the lines removed.

    Columns of these two names are replaced.
    """
    found = repeated_lines(docs, most_edits, least_chars, least_exact_chars).select(
        F.col("doc_id").alias("_doc_id"), F.col("row_id").alias("_row_id"), F.struct("n_exact", "n_near", "removed").alias("_found"))
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_found.removed"))
    joined = bound(F.split("text", "\n", -1), lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(joined)
    count = lambda name: F.coalesce(F.col(f"_found.{name}"), F.lit(0)).alias(name)
    return (
        docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (_row_id() == F.col("_row_id")), "left")
        .select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_exact", "n_near")], count("n_exact"), count("n_near"))
    )
