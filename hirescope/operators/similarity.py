"""Cosines between all queries and all postings of a scope, computed block by block.

Both sides are dealt into bounded parts, and each pair of parts meets in one task.  There the
weights of a few thousand postings form a dense table with a row per term, so a query adds up
the rows of its own terms.  Only what a job asks for leaves the task: the best postings, the
number of matches, or the matches themselves; partial products are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules

COSINE_PLACES = 9
NO_YEARS = -1
# Bounds of what meets in one task.
POSTINGS_PART = 25_000
QUERIES_PART = 100_000
# Postings scored at once: their weights take 16 MB for 500 terms.
BLOCK = 4096
# More than the error of a cosine, or a score made of it, in single precision.
ROUGH = 1e-5
OUTPUT_ROWS = 200_000
PLACES = {"", "any", *(city.lower() for city in rules.ALL_CITIES)}
# What is known of a posting besides its terms.
FACTS = ("city_key", "exp_fixed", "exp_min", "exp_max")


def _coded(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Weights with their terms numbered within the scope as ``code``."""
    by_term = Window.partitionBy("scope").orderBy("term")
    numbered = vocabulary.select("scope", "term", "idf", (F.row_number().over(by_term) - 1).cast("short").alias("code"))
    return weights.join(F.broadcast(numbered), ["scope", "term"])


def unit_vectors(weights: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """(scope, key, codes, weights): one row per vector, its terms numbered within the scope."""
    return _coded(weights, vocabulary).groupBy("scope", key).agg(
        F.collect_list("code").alias("codes"), F.collect_list("weight").alias("weights"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        scope, job_id, code, count, unit = batch.columns
        changed = pc.or_(pc.not_equal(scope[1:], scope[:-1]), pc.not_equal(job_id[1:], job_id[:-1]))
        starts = np.concatenate([[0], np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1])
        ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [scope.take(pa.array(starts)), job_id.take(pa.array(starts)), pa.ListArray.from_arrays(ends, code),
             pa.ListArray.from_arrays(ends, count), unit.take(pa.array(starts))],
            ["scope", "job_id", "codes", "counts", "unit"])


def vector_pieces(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(scope, job_id, codes, counts, unit): the vectors of postings, packed where their weights are.

    A weight is its term's count times idf times a ``unit`` that all terms of the posting share.
    The queries carry the idf, so postings travel as small numbers instead of a double for each term.
    An index keeps the terms of a posting together, so most vectors come whole; one that lies
    across two batches comes in pieces, which are put together where postings meet queries.
    """
    unit = F.col("weight") / (F.col("count") * F.col("idf"))
    coded = _coded(weights, vocabulary).select("scope", "job_id", "code", F.col("count").cast("int"), unit.alias("unit"))
    return coded.mapInArrow(
        _packed, "scope string, job_id string, codes array<short>, counts array<int>, unit double")


def _weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in which postings have ``weights``, as queries do, in place of ``counts`` and a ``unit``."""
    for batch in batches:
        counts = batch.column("counts")
        times = pc.fill_null(pc.list_value_length(counts), 0).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(batch.column("codes")), 0).to_numpy(zero_copy_only=False)
        of_posting = np.repeat(times > 0, sizes)
        values = np.empty(len(of_posting))
        values[of_posting] = counts.flatten().to_numpy() * np.repeat(
            batch.column("unit").to_numpy(zero_copy_only=False), times)
        values[~of_posting] = batch.column("weights").flatten().to_numpy()
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        yield batch.drop_columns(["counts", "unit", "weights"]).append_column(
            "weights", pa.ListArray.from_arrays(ends, pa.array(values)))


def _parts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """(scope, name): how many parts of about ``size`` rows each scope needs."""
    return rows.groupBy("scope").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))


def meet(members: DataFrame, postings: DataFrame, queries: DataFrame, score: Callable, schema: str) -> DataFrame:
    """Apply ``score`` to every pair of a part of the postings and a part of the queries.

    ``postings`` has the columns of ``vector_pieces``, or the ``FACTS`` of a posting, or both, and
    ``members`` its scopes (scope, job_id).  ``queries`` has the columns of ``unit_vectors`` with
    the key ``vid``, each weight times the term's idf, and any others that ``score`` reads.
    """
    parts = F.broadcast(_parts(members, POSTINGS_PART, "_np").join(_parts(queries, QUERIES_PART, "_nq"), "scope"))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return rows.join(parts, "scope").select(
            *rows.columns, F.pmod(F.xxhash64(key), F.col(f"_n{own}")).cast("int").alias(f"_{own}"),
            F.explode(F.sequence(F.lit(0), F.col(f"_n{other}") - 1)).alias(f"_{other}"))

    both = dealt(postings, "job_id", "p", "q").unionByName(dealt(queries, "vid", "q", "p"), allowMissingColumns=True)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score(_weighted(batches))

    return both.groupBy("scope", "_p", "_q").applyInArrow(scored, schema)


def _split(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Postings that have terms, whole and in the order of their ids, and queries."""
    table = pa.Table.from_batches(list(batches))
    is_query = pc.is_valid(table["vid"])
    rows = table.filter(pc.invert(is_query))
    pieces = rows.filter(pc.is_valid(rows["codes"])).select(["job_id", "codes", "weights"]).sort_by("job_id").combine_chunks()
    runs = pc.run_end_encode(_column(pieces, "job_id"))
    found = {"job_id": runs.values}
    for name in ("codes", "weights"):
        starts, values = _lists(pieces, name)
        ends = starts[np.concatenate([[0], runs.run_ends.to_numpy()]).astype(np.int64)]
        found[name] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    if FACTS[0] in rows.column_names:
        facts = rows.filter(pc.is_valid(rows[FACTS[0]])).combine_chunks()
        at = pc.index_in(runs.values, _column(facts, "job_id"))
        found |= {name: _column(facts, name).take(at) for name in FACTS}
    return pa.table(found), table.filter(is_query).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name]
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, pa.Array]:
    """Start of each row's list, with the end of the last, and the values of all lists."""
    column = _column(table, name)
    return np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(
        np.int64), column.flatten()


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each row's vector, with the end of the last, and the codes and weights of all."""
    starts, codes = _lists(table, "codes")
    return starts, codes.to_numpy().astype(np.int64), _lists(table, "weights")[1].to_numpy()


def _blocks(postings: pa.Table, n_terms: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Bounds of each block of postings and its weights, a row for each term."""
    starts, codes, weights = _vectors(postings)
    for first in range(0, postings.num_rows, BLOCK):
        last = min(first + BLOCK, postings.num_rows)
        own = slice(starts[first], starts[last])
        table = np.zeros((n_terms, last - first))
        np.add.at(table, (codes[own], np.repeat(np.arange(last - first), np.diff(starts[first:last + 1]))), weights[own])
        yield first, last, table


def _n_terms(*tables: pa.Table) -> int:
    return 1 + max(int(_vectors(table)[1].max(initial=0)) for table in tables)


def _rounded(cosine: np.ndarray) -> np.ndarray:
    return np.rint(cosine * 10.0 ** COSINE_PLACES) / 10.0 ** COSINE_PLACES


def _cosines(postings: pa.Table, queries: pa.Table) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """For each block of postings its bounds and, query by query, the rounded cosines."""
    starts, codes, weights = _vectors(queries)
    for first, last, table in _blocks(postings, _n_terms(postings, queries)):
        yield first, last, (_rounded(weights[a:b] @ table[codes[a:b]]) for a, b in zip(starts[:-1], starts[1:]))


def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vid, text_matches): how many postings share a term with each query.

    Each term has a bit for every posting, so cosines are needed only where one may be rounded to 0.
    """
    postings, queries = _split(batches)
    found = np.zeros(queries.num_rows, np.int64)
    p_starts, p_codes, p_weights = _vectors(postings)
    starts, codes, weights = _vectors(queries)
    if p_weights.min(initial=1) * weights.min(initial=1) > 10.0 ** -COSINE_PLACES:
        held = np.zeros((_n_terms(postings, queries), postings.num_rows), bool)
        held[p_codes, np.repeat(np.arange(postings.num_rows), np.diff(p_starts))] = True
        bits = np.packbits(held, axis=1)
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            found[i] = np.bitwise_count(np.bitwise_or.reduce(bits[codes[a:b]], axis=0)).sum()
    else:
        for _, _, products in _cosines(postings, queries):
            for i, cosine in enumerate(products):
                found[i] += np.count_nonzero(cosine > 0)
    yield pa.RecordBatch.from_arrays([_column(queries, "vid"), pa.array(found)], ["vid", "text_matches"])


def list_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, job_id, cosine) of every posting sharing a term, for each of a query's ``ids``."""
    postings, queries = _split(batches)
    job_ids = _column(postings, "job_id")
    starts, ids = _lists(queries, "ids")
    ids = ids.to_numpy()
    ready: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def batch() -> pa.RecordBatch:
        key, job, cosine = (np.concatenate(part) for part in zip(*ready))
        ready.clear()
        return pa.RecordBatch.from_arrays([pa.array(key), job_ids.take(pa.array(job)), pa.array(cosine)],
                                          ["id", "job_id", "cosine"])

    rows = 0
    for first, _, products in _cosines(postings, queries):
        for i, cosine in enumerate(products):
            hits = np.flatnonzero(cosine > 0)
            for key in ids[starts[i]:starts[i + 1]] if len(hits) else ():
                ready.append((np.full(len(hits), key), hits + first, cosine[hits]))
                rows += len(hits)
                if rows >= OUTPUT_ROWS:
                    yield batch()
                    rows = 0
    if ready:
        yield batch()


def _experience_fit(postings: pa.Table, p_key: int) -> np.ndarray:
    """``experience_score`` of all postings for one experience floor."""
    low, high = _column(postings, "exp_min").to_numpy(), _column(postings, "exp_max").to_numpy()
    fit = np.where((p_key >= low) & (p_key <= high), 1.0, np.where(
        p_key > high, 0.9, np.maximum(0.0, 1.0 - (low - p_key) * 0.2)))
    if p_key == NO_YEARS:
        fit = np.full(len(low), 0.5)
    fixed = _column(postings, "exp_fixed").to_numpy(zero_copy_only=False)
    return np.where(np.isnan(fixed), fit, fixed)


def _location_fit(postings: pa.Table, loc_key: str) -> np.ndarray:
    """``location_score`` of all postings for one location."""
    if loc_key in ("", "any"):
        return np.ones(postings.num_rows)
    city = _column(postings, "city_key")
    return pc.is_in(city, pa.array([loc_key, rules.REMOTE_CITY.lower()])).to_numpy(zero_copy_only=False).astype(float)


def best_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(sid, job_id, cosine, experience, location) of the best postings of each signature.

    Postings come in the order of their ids, so of equal scores the earlier one wins.  Cosines in
    single precision tell which postings may be among the best; only these are scored exactly.
    """
    postings, queries = _split(batches)
    starts, askers = _lists(queries, "signatures")
    sids = askers.field("sid").to_numpy()
    floors = askers.field("p_key").to_pylist()
    # Locations that name no city are all alike.
    places = [key if key in PLACES else "-" for key in askers.field("loc_key").to_pylist()]
    experience = {key: _experience_fit(postings, key) for key in set(floors)}
    location = {key: _location_fit(postings, key) for key in set(places)}
    n = rules.MAX_TOP_N
    best: list[Any] = [(np.empty(0), np.empty(0, np.int64), np.empty(0))] * len(sids)
    q_starts, codes, weights = _vectors(queries)
    rough_weights = weights.astype(np.float32)
    for first, last, table in _blocks(postings, _n_terms(postings, queries)):
        rough_table = table.astype(np.float32)
        by_floor = {key: fit[first:last] * rules.EXPERIENCE_WEIGHT for key, fit in experience.items()}
        by_place = {key: fit[first:last] * rules.LOCATION_WEIGHT for key, fit in location.items()}
        most = {key: by.max() for by_key in (by_floor, by_place) for key, by in by_key.items()}
        for i, (a, b) in enumerate(zip(q_starts[:-1], q_starts[1:])):
            rough = rough_weights[a:b] @ rough_table[codes[a:b]]
            for s in range(starts[i], starts[i + 1]):
                held, jobs, cosines = best[s]
                floor, place = by_floor[floors[s]], by_place[places[s]]
                if len(held) == n:
                    text = held[-1] / 10_000 - most[floors[s]] - most[places[s]]
                    new = np.flatnonzero(rough >= text / rules.TEXT_WEIGHT - ROUGH)
                elif len(rough) > n:
                    # Scores are rounded to two places of a percentage, so a little less may be equal.
                    score = rough * rules.TEXT_WEIGHT + floor + place
                    new = np.flatnonzero(score >= np.partition(score, -n)[-n] - 0.0001 - 2 * ROUGH)
                else:
                    new = np.arange(len(rough))
                if not len(new):
                    continue
                cosine = _rounded(weights[a:b] @ table[codes[a:b, None], new])
                score = np.rint((cosine * rules.TEXT_WEIGHT + floor[new] + place[new]) * 100 * 100)
                held = np.concatenate([held, score])
                order = np.argsort(-held, kind="stable")[:n]
                best[s] = (held[order], np.concatenate([jobs, new + first])[order],
                           np.concatenate([cosines, cosine])[order])
    if not len(sids) or not postings.num_rows:
        return
    jobs = np.concatenate([found[1] for found in best])
    sizes = [len(found[1]) for found in best]
    fits = [np.concatenate([fit[key][found[1]] for key, found in zip(keys, best)])
            for fit, keys in ((experience, floors), (location, places))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(sids, sizes)), _column(postings, "job_id").take(pa.array(jobs)),
         pa.array(np.concatenate([found[2] for found in best])), *map(pa.array, fits)],
        ["sid", "job_id", "cosine", "experience", "location"])
