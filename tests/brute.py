"""Plain-Python versions of the recommender and the bookmark fold, for brute-force checks.

They score every (profile, posting) pair and replay events one by one, with
no pruning and no Spark, so they state the rules in the most direct way.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import regex

from hirescope.functions.rules import CITY_RULES, STOP_WORDS

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")
STOP = set(STOP_WORDS)
AS_OF = datetime(2026, 1, 1)  # naive UTC, as a UTC session collects timestamps


def city(location):
    if location is None:
        return "Unknown"
    low = location.lower()
    for name, words in CITY_RULES:
        if any(w in low for w in words):
            return name
    return "Other"


def terms(text):
    toks = [t for t in TOKEN.findall(text.lower()) if t not in STOP]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def years(text):
    if text is None or text == "":
        return None
    low = text.lower()
    nums = regex.findall(r"[0-9]+", low)
    if len(nums) >= 2:
        return int(nums[0]), int(nums[1])
    if len(nums) == 1:
        return int(nums[0]), int(nums[0]) + 2
    if "fresher" in low or "entry" in low:
        return 0, 2
    if "senior" in low or "lead" in low:
        return 5, 10
    return 2, 5


def fit_index(docs):
    """docs: {job_id: text} -> (idf by term, unit vectors by job_id)."""
    counts = {j: Counter(terms(t)) for j, t in docs.items()}
    total = Counter()
    df = Counter()
    for c in counts.values():
        total.update(c)
        df.update(c.keys())
    vocab = sorted(total, key=lambda t: (-total[t], t))[:500]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    vectors = {}
    for j, c in counts.items():
        w = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        vectors[j] = {t: v / norm for t, v in w.items()} if norm else {}
    return idf, vectors


def query_vector(text, idf):
    c = Counter(terms(text))
    w = {t: c[t] * idf[t] for t in c if t in idf}
    norm = math.sqrt(sum(v * v for v in w.values()))
    return {t: v / norm for t, v in w.items()} if norm else {}


def r2(x):
    return float(np.round(x, 2))


def profile_defaults(p):
    loc = p["location"] if p["location"] is not None else "Bangalore"
    return dict(
        location=loc,
        skills=p["skills"] if p["skills"] is not None else [],
        role=p["role"] if p["role"] is not None else "Software Engineer",
        experience=p["experience"] if p["experience"] is not None else "0-2 years",
        scope="all" if loc == "" or loc.lower() in ("any", "all locations") else city(loc).lower())


def scoped_postings(jobs, profile, as_of=AS_OF):
    """The recent postings in a profile's scope (with their city in ``_city``)."""
    recent = [j for j in jobs if j["posted_date"] >= as_of - timedelta(days=30)]
    for j in recent:
        j["_city"] = city(j["location"])
    scope = profile_defaults(profile)["scope"]
    if scope == "all":
        return recent
    return [j for j in recent if j["_city"].lower() in (scope, "remote")]


def experience_fit(profile_exp, job_exp):
    if job_exp == "":
        return 0.5
    prange = years(profile_exp)
    a, b = years(str(job_exp))
    if prange is None:
        return 0.5
    if a <= prange[0] <= b:
        return 1.0
    if prange[0] > b:
        return 0.9
    return max(0.0, 1 - (a - prange[0]) * 0.2)


def location_fit(loc, job_city):
    low = loc.lower()
    if loc == "" or low == "any" or low == job_city.lower() or job_city == "Remote":
        return 1.0
    return 0.0


def recommend(jobs, profiles, mode="range", as_of=AS_OF):
    """jobs, profiles: lists of dicts as read from the tables. Returns rows per profile."""
    recent = [j for j in jobs if j["posted_date"] >= as_of - timedelta(days=30)]
    for j in recent:
        j["_city"] = city(j["location"])
    out = []
    for p in profiles:
        loc = p["location"] if p["location"] is not None else "Bangalore"
        skills = p["skills"] if p["skills"] is not None else []
        role = p["role"] if p["role"] is not None else "Software Engineer"
        exp = p["experience"] if p["experience"] is not None else "0-2 years"
        n = p["top_n"] if p["top_n"] is not None else 10
        n = max(1, min(25, n))
        if loc == "" or loc.lower() in ("any", "all locations"):
            scoped = recent
        else:
            scope = city(loc).lower()
            scoped = [j for j in recent if j["_city"].lower() in (scope, "remote")]
        if not scoped:
            continue
        idf, vectors = fit_index({j["job_id"]: " ".join(
            (j["title"] or "", j["skills"] or "", j["description"] or "")) for j in scoped})
        q = query_vector(" ".join(skills) + " " + role, idf)
        prange = years(exp)
        all_blank = all(j["experience"] == "" for j in scoped)
        rows = []
        for j in scoped:
            v = vectors[j["job_id"]]
            t = round(sum(w * v.get(term, 0.0) for term, w in q.items()), 9)
            if mode == "zero":
                e = 0.5 if all_blank else 0.0
            elif j["experience"] == "":
                e = 0.5
            else:
                a, b = years(str(j["experience"]))
                if prange is None:
                    e = 0.5
                elif a <= prange[0] <= b:
                    e = 1.0
                elif prange[0] > b:
                    e = 0.9
                else:
                    e = max(0.0, 1 - (a - prange[0]) * 0.2)
            low = loc.lower()
            if loc == "" or low == "any":
                lscore = 1.0
            elif low == j["_city"].lower() or j["_city"] == "Remote":
                lscore = 1.0
            else:
                lscore = 0.0
            rows.append((r2((t * 0.7 + e * 0.2 + lscore * 0.1) * 100), j["job_id"], r2(t * 100),
                         r2(e * 100), r2(lscore * 100)))
        rows.sort(key=lambda r: (-r[0], r[1]))
        for rank, r in enumerate(rows[:n], start=1):
            out.append((p["profile_id"], rank, r[1], r[0], r[2], r[3], r[4]))
    return out


def fold_bookmarks(events):
    """Replay bookmark actions per user in (ts, event_id) order."""
    saved, status, applied = {}, {}, {}
    for e in sorted(events, key=lambda e: (e["user_id"], e["ts"], e["event_id"])):
        u, j, a = e["user_id"], e["job_id"], e["action"]
        if a == "clear":
            for key in [k for k in saved if k[0] == u]:
                del saved[key]
        elif j is None:
            continue
        elif a == "save":
            saved.setdefault((u, j), True)
        elif a == "status":
            status[(u, j)] = e["status"]
            if e["status"] == "applied":
                applied[(u, j)] = e["ts"]
        elif a == "remove":
            saved.pop((u, j), None)
            status.pop((u, j), None)
            applied.pop((u, j), None)
    return sorted((u, j, status.get((u, j)) or "interested", applied.get((u, j)))
                  for (u, j) in saved)


def role(title, skills):
    """Role label by the ordered rules, else the capitalized clean title (Python regexes)."""
    import re

    from hirescope.functions.rules import GRADE_SUFFIX, ROLE_RULES, SENIORITY_PREFIX

    t = (title or "").lower()
    combined = t + " " + (skills or "").lower()
    clean = re.sub(GRADE_SUFFIX, "", re.sub(SENIORITY_PREFIX, "", t))
    for label, words, absent, title_only in ROLE_RULES:
        text = clean if title_only else combined
        if any(w in text for w in words) and not any(a in text for a in absent):
            return label
    return " ".join(w.capitalize() for w in clean.split()[:4])
