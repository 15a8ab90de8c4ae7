"""Fill-in-the-middle texts against a plain regular expression, and their exact way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, other, transform, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or transform % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (one, other))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark):
    draw, letters = np.random.default_rng(8), ["a", "é", "漢", "😀", " ", "\n", " ", "<", "S", ">", "."]
    texts = ["".join(draw.choice(letters, int(draw.integers(0, 60)))) for _ in range(300)]
    texts += [None, "", " \n", "one", "a <P> mark", " " * 9000 + "end", "long " * 5000 + "  ", "é" * 5000, "x" * fill_middle.BLOCK, "x" * fill_middle.BLOCK + " y"] * 4
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, output string, n int")
    rows = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: (*expected(i, t), t or "") for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_the_tree_finds_every_unit_of_a_text_of_many_blocks(monkeypatch):
    monkeypatch.setattr(fill_middle, "BLOCK", 16)
    text = "".join(np.random.default_rng(9).choice(["ab", "é", " ", "\t", "漢字"], 900))
    counts, ends = fill_middle.BlockCounts(np.frombuffer(text.encode(), np.uint8)), [0]
    for unit in UNIT.findall(text):
        ends.append(ends[-1] + len(unit))
    assert counts.total() == len(ends) - 1
    assert [counts.end_of(i) for i in range(len(ends))] == [(len(text[:end].encode()), end) for end in ends]
