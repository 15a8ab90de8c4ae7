"""Telling the language of documents by their words, and unseen words by their letters.

A model holds how often each known word occurs in each language.  A word of a
text that it doesn't know is scored by its longest character n-grams that are
known, then by shorter ones.  All counting is done by Spark over a bounded sample
of labelled documents for each language, so rare languages are learned as well as
common ones; only the most frequent words and n-grams go to every task.

Defined results: a text without a letter, or null, is of no language and scores
0; so is any text where nothing was learned; languages that fit alike come in
alphabetical order; repeated rows get equal answers; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import strings

UNDETERMINED = "und"
#: About how many documents a language is learned from, at most.
SAMPLE_ROWS = 5_000
#: Languages with fewer documents than the first so many are not learned.
MOST_LANGUAGES = 200
#: Frequent words, and n-grams of each length, that a model keeps.
MOST_TERMS = 30_000
#: Words that occur only once are left to the n-grams.
LEAST_COUNT = 2
LONGEST = 5
#: An n-gram says less than a word.
GRAM_WEIGHT = 0.5

WORD = re.compile(r"[^\W\d_]+")
PIECE = 1 << 20
SMOOTHING = 0.5


class Model(NamedTuple):
    """What is known of words and n-grams.

    ``places[0]`` gives the row of a word in ``scores`` and ``places[n]`` that of
    an n-gram; the row holds a log frequency for each of ``languages``.
    """

    languages: list[str]
    places: list[dict[str, int]]
    scores: np.ndarray


def _sample(docs: DataFrame, rows_each: int, most_languages: int) -> DataFrame:
    """(lang, text) of about ``rows_each`` documents a language at most, chosen by a hash of their ids."""
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "lang").limit(most_languages)
    shares = counts.select(F.col("lang").alias("of"), (F.lit(rows_each) / F.col("rows")).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return known.join(F.broadcast(shares), F.col("lang") == F.col("of")).where(draw < F.col("share")).select("lang", "text")


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """(kind, term, counts) of the most frequent terms of (kind, term, lang, n), with their counts by language."""
    terms = counts.groupBy("kind", "term").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"))
    return terms.where(F.col("total") >= LEAST_COUNT).orderBy(F.desc("total"), "term").limit(most).select("kind", "term", "counts")


def fit_languages(docs: DataFrame, rows_each: int = SAMPLE_ROWS, most_languages: int = MOST_LANGUAGES, most_terms: int = MOST_TERMS) -> Model:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language are left out."""
    words = (
        _sample(docs, rows_each, most_languages)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term")).where("term != ''")
        .groupBy("lang", "term").agg(F.count("*").alias("n")).withColumn("kind", F.lit(0)).persist()
    )
    try:
        marked = F.concat(F.lit(" "), "term", F.lit(" "))
        parts = [_frequent(words, most_terms)]
        for size in range(1, LONGEST + 1):
            starts = F.sequence(F.lit(1), F.greatest(F.length("term") + 3 - size, F.lit(1)))
            grams = words.select("lang", "n", F.explode(F.transform(starts, lambda at, size=size: F.substr(marked, at, F.lit(size)))).alias("gram"))
            counted = grams.groupBy("lang", F.col("gram").alias("term")).agg(F.sum("n").alias("n")).withColumn("kind", F.lit(size))
            parts.append(_frequent(counted.where(F.length("term") == size), most_terms))
        rows = [r for part in parts for r in part.collect()]
    finally:
        words.unpersist()
    languages = sorted({lang for r in rows for lang in r["counts"]})
    counts = np.array([[r["counts"].get(lang, 0) for lang in languages] for r in rows], dtype=np.float64).reshape(len(rows), len(languages))
    kinds = np.array([r["kind"] for r in rows], dtype=int)
    for kind in np.unique(kinds):
        own = counts[kinds == kind] + SMOOTHING
        counts[kinds == kind] = np.log(own / own.sum(axis=0)) * (GRAM_WEIGHT if kind else 1)
    places = [{} for _ in range(LONGEST + 1)]
    for i, row in enumerate(rows):
        places[row["kind"]][row["term"]] = i
    return Model(languages, places, counts.astype(np.float32))


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a text in small letters, a megabyte of it at a time."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and text[end].isalpha():
            end += 1
        yield WORD.findall(text[at:end].lower())
        at = end


def backoff(word: str, places: list[dict[str, int]]) -> list[int]:
    """Places of the longest known n-grams of a word; none if no letter is known."""
    marked = f" {word} "
    for size in range(min(LONGEST, len(marked)), 0, -1):
        known = places[size]
        found = [known[gram] for i in range(len(marked) - size + 1) if (gram := marked[i:i + size]) in known]
        if found:
            return found
    return []


def word_scores(counts: Counter, model: Model) -> np.ndarray:
    """The sum of the scores of all words, one for each language."""
    rows, weights = [], []
    for (word, n), place in zip(counts.items(), map(model.places[0].get, counts), strict=True):
        if place is not None:
            rows.append(place)
            weights.append(n)
        else:
            found = backoff(word, model.places)
            rows += found
            weights += [n / len(found)] * len(found) if found else []
    return np.array(weights, dtype=np.float64) @ model.scores[np.array(rows, dtype=np.int64)]


def language_and_score(text: Column, model: Model) -> Column:
    """(lang, score) of a text as a struct; the score is the share of the likeliest language, from 0 to 1."""
    languages = model.languages

    def tell(texts: pa.Array) -> pa.Array:
        best, shares = [], []
        for value in strings(texts):
            total, weight = np.zeros(len(languages)), 0
            for words in words_of(value):
                total += word_scores(Counter(words), model)
                weight += len(words)
            first = int(np.argmax(total))
            best.append(languages[first])
            shares.append(float(1 / np.exp((total - total[first]) / max(1.0, weight ** 0.5)).sum()))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(shares, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), F.arrow_udf(tell, "lang string, score double")(text)).otherwise(nothing)


def tell_languages(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text)."""
    told = docs.select("doc_id", language_and_score(F.col("text"), model).alias("told"))
    return told.select("doc_id", F.col("told.lang").alias("lang_pred"), "told.score")
