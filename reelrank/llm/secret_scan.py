"""Finding secrets in texts through a trigram index.

A regular expression can only match where certain letters stand together.  From
each rule's expression follow the sets of trigrams of which one must be there in
full.  The index lists the documents of each such trigram; a rule is tried only
on documents that the lists of a whole set have in common.  Rules without
mandatory trigrams are tried everywhere.  All of it is DataFrame expressions.

The index holds the trigrams that rules ask for, in lower case, and no others.
Defined results: a null text is an empty one; rows that share an id share their
candidate rules, which are then tried on each row's own text; an empty table
gives no rows.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import bound

with warnings.catch_warnings():
    warnings.simplefilter("ignore", DeprecationWarning)
    import sre_parse


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are findings."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: Credentials assigned to a telling name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Kinds with a fixed form of their own: code-host tokens and private key headers.
MORE_RULES = (
    Rule("host", r"(ghp_|gho_|ghs_)[A-Za-z0-9]{36,}", 40),
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 27),
)


#: Findings of one text are put together in blocks of this many, since growing one long list copies it each time.
BLOCK = 256

SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_sets(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match has in full; an empty set means any text may match.

    Literal runs are followed through groups and alternatives.  Whatever is
    optional or a choice of characters ends a run.
    """
    def walk(parts, runs: list[tuple[frozenset[str], str]]) -> list[tuple[frozenset[str], str]]:
        broken = lambda: [(found | _trigrams(run), "") for found, run in runs]
        for op, value in parts:
            name = str(op)
            if name == "LITERAL":
                runs = [(found, run + chr(value).lower()) for found, run in runs]
            elif name == "SUBPATTERN":
                runs = walk(value[-1], runs)
            elif name == "BRANCH":
                runs = [own for branch in value[1] for own in walk(branch, runs)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                runs = [(found | _trigrams(run), "") for found, run in walk(value[2], runs)]
            else:
                runs = broken()
        return runs

    return list(dict.fromkeys(found | _trigrams(run) for found, run in walk(sre_parse.parse(pattern), [(frozenset(), "")])))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for every document whose text has the trigram, upper and lower case alike."""
    text = F.lower("text")
    return docs.select("doc_id", F.explode(F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))


def candidate_rules(index: DataFrame, rules: tuple[Rule, ...], trigrams: list[str]) -> DataFrame:
    """(candidate_id, rules): the places of the rules whose mandatory trigrams a document has."""
    place = F.array_position(F.array(*[F.lit(t) for t in trigrams]), F.col("trigram")).cast("int") - 1
    held = index.groupBy(F.col("doc_id").alias("candidate_id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("held"))
    found = []
    for i, rule in enumerate(rules):
        masks = [sum(1 << trigrams.index(t) for t in own) for own in trigram_sets(rule.pattern)]
        for mask in masks:
            found.append(F.when(F.col("held").bitwiseAND(F.lit(mask)) == F.lit(mask), F.lit(i)))
    return held.select("candidate_id", F.array_distinct(F.array_compact(F.array(*found))).alias("rules"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Findings of one rule as an array of (start, order, end, kind), in code points, ``end`` exclusive.

    The text is what lies between the matches and the matches in turn, so their
    lengths add up to the places of the matches.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), checked.alias("checked"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.coalesce(F.length(x["checked"]), F.lit(0)) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def in_blocks(steps: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
        return F.transform(blocks, lambda b: F.aggregate(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)), start, step))

    def moved(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda found, b: F.concat(found, F.array(F.element_at(found, -1) + b["at"])))
        place = lambda s, by: F.struct((s["start"] + by).alias("start"), s["order"].alias("order"), (s["end"] + by).alias("end"), s["kind"].alias("kind"))
        return bound(starts, lambda by: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda s: place(s, F.get(by, i))))))

    return F.when(F.regexp_like(text, pattern), bound(bound(steps, in_blocks), moved))


def listed(spans: Column) -> Column:
    """'kind:start:end' of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Per document: findings counted for each of the ``base`` rules, a digest of their places, and all ``spans``."""
    needs = [trigram_sets(r.pattern) for r in rules]
    trigrams = sorted({t for sets in needs for own in sets for t in own})
    if len(trigrams) > 63:
        raise ValueError("rules ask for more than 63 trigrams; scan in two runs")
    everywhere = [i for i, sets in enumerate(needs) if frozenset() in sets]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = candidate_rules(trigram_index(texts, trigrams), rules, trigrams)
    tried = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    spans = []
    for i, rule in enumerate(rules):
        own = rule_spans(F.col("text"), rule, i)
        if i not in everywhere:
            own = F.when(F.array_contains("rules", F.lit(i)), own)
        spans.append(F.coalesce(own, F.array().cast(SPANS)).alias(f"found_{i}"))
    found = tried.select("doc_id", *spans)
    all_spans = F.array_sort(F.concat(*[F.col(f"found_{i}") for i in range(len(rules))]))
    base_spans = F.array_sort(F.concat(*[F.col(f"found_{i}") for i, r in enumerate(rules) if r in base]))
    return found.select(
        "doc_id",
        *[F.size(f"found_{i}").cast("long").alias(f"n_{r.kind}") for i, r in enumerate(rules) if r in base],
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(all_spans).alias("spans"),
    )
