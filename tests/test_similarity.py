"""Postings and queries meet block by block, and only the answers leave a task."""

from __future__ import annotations

import pyarrow as pa
import pytest

from hirescope.operators import similarity as S
from hirescope.plans import recommend as plans


def _meeting(n: int) -> list[pa.RecordBatch]:
    # Made-up postings over more than two blocks: every third has the query's only term.
    postings = [{"job_id": f"{n - i:06d}", "codes": [(n - i) % 3], "weights": [1.0], "city_key": "pune",
                 "exp_fixed": None, "exp_min": 0, "exp_max": 2} for i in range(n)]
    query = {"vid": 7, "codes": [0], "weights": [1.0], "ids": [70, 71],
             "signatures": [{"sid": 1, "p_key": 0, "loc_key": "pune"}, {"sid": 2, "p_key": 9, "loc_key": "delhi"}]}
    schema = pa.schema([
        ("job_id", pa.string()), ("codes", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64())),
        ("city_key", pa.string()), ("exp_fixed", pa.float64()), ("exp_min", pa.int32()), ("exp_max", pa.int32()),
        ("vid", pa.int64()), ("ids", pa.list_(pa.int64())),
        ("signatures", pa.list_(pa.struct([("sid", pa.int64()), ("p_key", pa.int32()), ("loc_key", pa.string())])))])
    return pa.Table.from_pylist([*postings, query], schema).to_batches(1000)


def test_a_block_hands_on_only_the_best_postings():
    rows = pa.Table.from_batches(S.best_matches(iter(_meeting(10_000)))).to_pylist()
    first = [f"{3 * i:06d}" for i in range(1, 26)]
    for sid, experience, location in ((1, 1.0, 1.0), (2, 0.9, 0.0)):
        mine = [r for r in rows if r["sid"] == sid]
        assert [r["job_id"] for r in mine] == first
        assert {(r["cosine"], r["experience"], r["location"]) for r in mine} == {(1.0, experience, location)}


def test_vectors_in_pieces_are_put_together():
    # Made-up posting whose two terms lie in different batches, its facts in a third row.
    rows = pa.Table.from_batches(_meeting(1)).to_pylist()
    facts, query = rows[0], rows[1] | {"codes": [0, 1], "weights": [0.6, 0.8]}
    bare = dict.fromkeys(facts)
    pieces = [bare | {"job_id": "000001", "codes": [code], "weights": [weight]} for code, weight in ((1, 0.8), (0, 0.6))]
    table = pa.Table.from_pylist([pieces[0], facts | {"codes": None, "weights": None}, query, pieces[1]],
                                 pa.Table.from_batches(_meeting(1)).schema)
    found = pa.Table.from_batches(S.best_matches(iter(table.to_batches()))).to_pylist()
    assert [(r["sid"], r["job_id"], r["cosine"], r["location"]) for r in found] == [(1, "000001", 1.0, 1.0), (2, "000001", 1.0, 0.0)]


def test_vectors_of_postings_are_packed_without_a_shuffle(spark, small_dir):
    index = plans.fitted_index(spark, plans.context(spark, small_dir))
    pieces = plans.R.posting_vectors(index)
    terms = {r[0]: r[1] for r in pieces.groupBy("scope").agg({"codes": "count"}).collect()}
    assert terms.keys() == {r.scope for r in index.weights.select("scope").distinct().collect()}
    whole = S.unit_vectors(index.weights, index.vocabulary, "job_id")
    size = plans.F.sum(plans.F.size("codes"))
    assert pieces.agg(size).first() == whole.agg(size).first()
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(scope" not in plan.split("BroadcastExchange")[0]


def test_postings_travel_as_counts_that_give_their_weights(spark, small_dir):
    index = plans.fitted_index(spark, plans.context(spark, small_dir))
    pieces = plans.R.posting_vectors(index)
    assert dict(pieces.dtypes)["codes"] == "array<smallint>" and "array<double>" not in dict(pieces.dtypes).values()
    table = pieces.withColumn("weights", plans.F.lit(None).cast("array<double>")).toArrow()
    got = {(r["scope"], r["job_id"], code): weight for b in S._weighted(iter(table.to_batches()))
           for r in b.to_pylist() for code, weight in zip(r["codes"], r["weights"])}
    want = {(r.scope, r.job_id, r.code): r.weight / r.idf for r in S._coded(index.weights, index.vocabulary).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_matches_are_counted_and_listed_over_all_blocks():
    counted = pa.Table.from_batches(S.count_matches(iter(_meeting(10_000)))).to_pylist()
    assert counted == [{"vid": 7, "text_matches": 3333}]
    listed = pa.Table.from_batches(S.list_matches(iter(_meeting(10_000)))).to_pylist()
    assert len(listed) == 2 * 3333 == len({(r["id"], r["job_id"]) for r in listed})


def test_counting_needs_no_cosines(monkeypatch):
    monkeypatch.setattr(S, "_cosines", None)
    counted = pa.Table.from_batches(S.count_matches(iter(_meeting(10_000)))).to_pylist()
    assert counted == [{"vid": 7, "text_matches": 3333}]


def test_only_postings_that_may_be_among_the_best_are_scored_exactly(monkeypatch):
    exact, rounded = [], S._rounded
    monkeypatch.setattr(S, "_rounded", lambda cosine: exact.append(len(cosine)) or rounded(cosine))
    # Made-up vectors whose cosines all differ.
    batches = pa.Table.from_batches(_meeting(10_000))
    weights = [[(i * 7919 % 10_000 + 1) / 10_000] for i in range(10_000)]
    batches = batches.set_column(2, "weights", pa.chunked_array([[*weights, [1.0]]], pa.list_(pa.float64())))
    rows = pa.Table.from_batches(S.best_matches(iter(batches.to_batches()))).to_pylist()
    jobs = batches.slice(0, 10_000).to_pylist()
    want = sorted(((-round((row["weights"][0] * 0.7 + 0.2 + 0.1) * 100 * 100), row["job_id"]) for row in jobs if row["codes"] == [0]))[:25]
    assert [row["job_id"] for row in rows if row["sid"] == 1] == [job_id for _, job_id in want]
    assert sum(exact) < 1000


def test_ranking_does_not_depend_on_how_the_sides_are_dealt(spark, small_dir, monkeypatch):
    ctx = plans.context(spark, small_dir)
    index = plans.fitted_index(spark, ctx)
    whole = sorted(map(tuple, plans.R.recommend(ctx.profiles, ctx.corpus, index).collect()))
    monkeypatch.setattr(S, "POSTINGS_PART", 40)
    monkeypatch.setattr(S, "QUERIES_PART", 5)
    assert sorted(map(tuple, plans.R.recommend(ctx.profiles, ctx.corpus, index).collect())) == whole


@pytest.mark.parametrize("floor", [S.NO_YEARS, 0, 1, 4, 30])
def test_fits_equal_the_column_expressions(spark, floor):
    rows = [("pune", None, 0, 2), ("remote", 0.5, 0, 0), ("delhi", None, 5, 10), ("other", None, 3, 3)]
    table = pa.table(dict(zip(("city_key", "exp_fixed", "exp_min", "exp_max"), map(list, zip(*rows)))))
    frame = spark.createDataFrame(rows, "city_key string, exp_fixed double, exp_min int, exp_max int")
    lit, col = plans.F.lit, plans.F.col
    want = frame.select(plans.R.experience_score(lit(floor), col("exp_fixed").isNotNull(), col("exp_min"), col("exp_max")))
    assert list(S._experience_fit(table, floor)) == [r[0] for r in want.collect()]
    for place in ("any", "pune", "-"):
        city = plans.F.initcap("city_key")
        want = frame.select(plans.R.location_score(lit(place), city))
        assert list(S._location_fit(table, place)) == [r[0] for r in want.collect()]
