"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the JVM; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw age codes of the viewer form, in bucket order: code i maps to bucket i.
AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
# Number of occupation codes (0..20); out-of-range codes are clamped into it.
NUM_OCCUPATIONS = 21


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_genres(text: Column | str) -> Column:
    """Split '|'-joined genre text into a list, keeping every part as written.

    Empty text gives an empty list; any other text keeps empty parts, so
    joining the list with '|' gives the text back.
    """
    t = col_or_name(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\|", -1))


def title_year(title: Column | str) -> Column:
    """Year from '(dddd)' at the very end of the title, white space ignored; else 0."""
    digits = F.regexp_extract(col_or_name(title), r"(?U)\(([0-9]{4})\)\s*$", 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.cast("int")).cast("int")


def gender_code(gender: Column | str) -> Column:
    """0 for exactly 'M', 1 for anything else, null included."""
    return F.when(col_or_name(gender) == "M", 0).otherwise(1).cast("int")


def age_bucket(age: Column | str) -> Column:
    """Position of the age code among AGE_CODES; unknown codes and null give 0."""
    lookup = F.create_map(*[x for i, code in enumerate(AGE_CODES) for x in (F.lit(code), F.lit(i))])
    return F.coalesce(F.try_element_at(lookup, col_or_name(age)), F.lit(0)).cast("int")


def zip_prefix(zip_code: Column | str) -> Column:
    """First character of the zip with '-' removed, read as a digit; otherwise 0."""
    first = F.substring(F.translate(col_or_name(zip_code), "-", ""), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int")).otherwise(F.lit(0)).cast("int")


def multi_hot(values: Column | str, vocab: list[str]) -> Column:
    """0/1 ints in vocabulary order: slot s is 1 when the list holds vocab[s] exactly."""
    v = col_or_name(values)
    return F.array(*[F.coalesce(F.array_contains(v, F.lit(g)), F.lit(False)).cast("int") for g in vocab])


def one_hot(index: Column, width: int) -> Column:
    """``width`` doubles with a 1.0 at ``index``; all zeros when it is outside 0..width-1."""
    return F.array(*[F.when(index == i, 1.0).otherwise(0.0) for i in range(width)])


def lognorm(x: Column, m: Column | float) -> Column:
    """ln(1 + x) / ln(1 + m), or 0 when m <= 0; not clamped."""
    m_col = m if isinstance(m, Column) else F.lit(float(m))
    return F.when(m_col > 0, F.log1p(x.cast("double")) / F.log1p(m_col.cast("double"))).otherwise(F.lit(0.0))


def squared_norm(vec: Column | str) -> Column:
    v = col_or_name(vec)
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def is_usable_vector(vec: Column | str) -> Column:
    """Not null and not all zeros (null elements count as unusable)."""
    v = col_or_name(vec)
    return (v.isNotNull() & (F.size(v) > 0)
            & F.coalesce(~F.exists(v, lambda x: x.isNull()), F.lit(False))
            & (squared_norm(v) > 0))


def unit_vector(vec: Column | str) -> Column:
    """The vector scaled to unit length, in double precision.

    The length stands beside each element: inside the function of an element it
    would be computed anew for every one of them.
    """
    v = col_or_name(vec)
    lengths = F.array_repeat(F.sqrt(squared_norm(v)), F.size(v))
    return F.zip_with(v, lengths, lambda x, length: F.try_divide(x.cast("double"), length))


def seeded_digest(seed: int | str, *cols: Column | str) -> Column:
    """Lower-case hex MD5 of 'seed:col1:col2...' with ids in decimal; a reproducible shuffle key."""
    parts = [F.lit(str(seed))] + [col_or_name(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def ideal_dcg(num_relevant: Column, k: Column) -> Column:
    """Sum over i = 1..min(relevant, k) of 1/log2(i + 1); 0 when that is 0."""
    m = F.least(num_relevant, k).cast("int")
    return F.when(m <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0).cast("double"),
                    lambda acc, i: acc + F.lit(1.0) / F.log2(i.cast("double") + 1.0)))
