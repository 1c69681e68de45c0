"""Column expressions shared by the jobs: tags, parsing, rounding and text tokens.

Everything here builds JVM-side expressions (``when`` chains, regular
expressions, higher-order array functions), so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _any_contains(text: Column, keywords) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(k) for k in keywords])


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def city_of(location: Column, city_rules=rules.CITY_RULES) -> Column:
    """Normalized city of a raw location text: first rule whose keyword occurs."""
    low = F.lower(location)
    expr = F.when(location.isNull(), F.lit(rules.UNKNOWN_CITY))
    for city, keywords in city_rules:
        expr = expr.when(_any_contains(low, keywords), F.lit(city))
    return expr.otherwise(F.lit(rules.OTHER_CITY))


def clean_title(title: Column) -> Column:
    """Lower-cased title without one leading seniority word and one trailing grade."""
    t = F.lower(F.coalesce(title, F.lit("")))
    t = F.regexp_replace(t, "(?U)" + rules.SENIORITY_PREFIX, "")
    return F.regexp_replace(t, "(?U)" + rules.GRADE_SUFFIX, "")


def ruled_role_of(title: Column, skills: Column, role_rules=rules.ROLE_RULES) -> Column:
    """Label of the first role rule that fits title and skills; null if none does."""
    combined = F.concat(F.lower(F.coalesce(title, F.lit(""))), F.lit(" "),
                        F.lower(F.coalesce(skills, F.lit(""))))
    clean = clean_title(title)
    expr = None
    for label, keywords, absent, title_only in role_rules:
        text = clean if title_only else combined
        cond = _any_contains(text, keywords)
        for word in absent:
            cond = cond & ~text.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def role_of(title: Column, skills: Column, role_rules=rules.ROLE_RULES) -> Column:
    """Role label from ordered keyword rules on title and skills, else the clean title."""
    words = F.filter(F.split(clean_title(title), r"(?U)\s+"), lambda w: w != F.lit(""))
    fallback = F.initcap(F.array_join(F.slice(words, 1, rules.ROLE_FALLBACK_WORDS), " "))
    return ruled_role_of(title, skills, role_rules).otherwise(fallback)


def skills_of(title: Column, description: Column, category: Column,
              skills=rules.SKILLS, fallbacks=rules.SKILL_FALLBACKS,
              max_skills: int = rules.MAX_SKILLS, lowered: bool = False) -> Column:
    """", "-joined dictionary skills found in description, title or category label.

    The three texts are lower-cased here; pass already lower-cased columns
    with ``lowered=True`` so a projection lower-cases each text only once.
    """
    if lowered:
        d, t, c = description, title, category
    else:
        d = F.lower(F.coalesce(description, F.lit("")))
        t = F.lower(F.coalesce(title, F.lit("")))
        c = F.lower(F.coalesce(category, F.lit("")))
    found = F.array_compact(F.array(*[
        F.when(d.contains(s.lower()) | t.contains(s.lower()) | c.contains(s.lower()), F.lit(s))
        for s in skills]))
    found = F.slice(found, 1, max_skills)
    expr = F.when(F.size(found) > 0, F.array_join(found, ", "))
    for keywords, assumed in fallbacks:
        expr = expr.when(_any_contains(t, keywords), F.lit(", ".join(assumed[:max_skills])))
    return expr.otherwise(F.lit(""))


def experience_band_of(title: Column, description: Column,
                       experience_rules=rules.EXPERIENCE_RULES,
                       default: str = rules.DEFAULT_EXPERIENCE, lowered: bool = False) -> Column:
    """One of the experience bands from title keywords, then description keywords."""
    if lowered:
        fields = {"title": title, "description": description}
    else:
        fields = {"title": F.lower(F.coalesce(title, F.lit(""))),
                  "description": F.lower(F.coalesce(description, F.lit("")))}
    expr = None
    for field, keywords, band in experience_rules:
        cond = _any_contains(fields[field], keywords)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(default))


def experience_range_of(text: Column) -> Column:
    """Struct (min_years, max_years) parsed from free experience text; null when blank.

    Two or more digit runs give the first two, one run n gives (n, n + 2), and
    without digits the keywords fresher/entry, senior/lead or nothing give
    (0, 2), (5, 10) or (2, 5).
    """
    low = F.lower(text)
    nums = F.regexp_extract_all(low, F.lit("[0-9]+"), 0)
    n = F.size(nums)
    first = F.get(nums, 0).try_cast("int")
    second = F.get(nums, 1).try_cast("int")

    def pick(lo: int, hi: int) -> Column:
        return F.struct(F.lit(lo).alias("min_years"), F.lit(hi).alias("max_years"))

    return (F.when(text.isNull() | (text == ""), F.lit(None).cast(
                "struct<min_years:int,max_years:int>"))
            .when(n >= 2, F.struct(first.alias("min_years"), second.alias("max_years")))
            .when(n == 1, F.struct(first.alias("min_years"),
                                   (first + 2).alias("max_years")))
            .when(low.contains("fresher") | low.contains("entry"), pick(0, 2))
            .when(low.contains("senior") | low.contains("lead"), pick(5, 10))
            .otherwise(pick(2, 5)))


def intent_of(text: Column, intent_rules=rules.INTENT_RULES,
              default: str = rules.DEFAULT_INTENT) -> Column:
    """First keyword intent found in the lower-cased message, else the default."""
    low = F.lower(F.coalesce(text, F.lit("")))
    expr = None
    for intent, keywords in intent_rules:
        cond = _any_contains(low, keywords)
        expr = F.when(cond, F.lit(intent)) if expr is None else expr.when(cond, F.lit(intent))
    return expr.otherwise(F.lit(default))


def skill_tokens(skills: Column) -> Column:
    """Trimmed, non-empty tokens of a ','-joined skills text; null gives []."""
    parts = F.transform(F.split(F.coalesce(skills, F.lit("")), ","), strip_ws)
    return F.filter(parts, lambda s: s != F.lit(""))


def plain_decimal(x: Column) -> Column:
    """A double printed as a plain decimal without trailing zeros (600000, 12000000.5)."""
    text = x.try_cast("decimal(38,18)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(text, x.cast("string"))


def round_half_even(x: Column, places: int = 0) -> Column:
    return F.bround(x, places)


def round2(x: Column) -> Column:
    """Round to 2 places, half to even on 100x (as NumPy rounds)."""
    return F.rint(x * 100) / 100


def parse_timestamp(text: Column) -> Column:
    """ISO 8601 date-time text to a timestamp; offsets convert to UTC, none means UTC.

    Text without a full date gives null: a bare time would otherwise mean today.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def text_tokens(text: Column, stop_words=rules.STOP_WORDS) -> Column:
    """Lower-cased word tokens of two or more characters, stop words removed."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    stop = list(stop_words)
    return F.filter(tokens, lambda t: ~t.isin(stop))


def token_pairs(tokens: Column) -> Column:
    """Every pair of consecutive tokens joined by a space; fewer than two tokens give []."""
    n = F.size(tokens)
    return F.when(n >= 2, F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.concat(F.get(tokens, i), F.lit(" "), F.get(tokens, i + 1)))
    ).otherwise(F.array().cast("array<string>"))


def text_terms(tokens: Column) -> Column:
    """Terms of a token array: the tokens followed by their consecutive pairs."""
    return F.concat(tokens, token_pairs(tokens))
