"""Every dashboard section carries the same figures as the standalone report."""

from __future__ import annotations

from hirescope.plans import dashboard, market


def _section(rows, name):
    return sorted((r for r in rows if r.section == name),
                  key=lambda r: (r.rank is None, r.rank or 0, r.key or "", r.metric))


def test_dashboard_sections_match_the_reports(spark, mid_dir):
    rows = dashboard.run_dashboard_report(spark, mid_dir, days=30, location="Bangalore").collect()
    summary = market.run_summary_stats(spark, mid_dir, days=30, location="Bangalore").first()
    got = {r.metric: r.value for r in _section(rows, "summary")}
    assert got == {k: float(v) for k, v in summary.asDict().items()}

    skills = market.run_top_skills(spark, mid_dir, days=30, location="Bangalore").collect()
    assert [(r.rank, r.key, r.value) for r in _section(rows, "skills")] == [
        (i + 1, s.skill, float(s["count"])) for i, s in enumerate(skills)]

    trends = market.run_salary_trends(spark, mid_dir, days=30, location="Bangalore").collect()
    got = {(r.key, r.metric): r.value for r in _section(rows, "salaries")}
    for t in trends:
        assert got[(t.group_value, "avg_salary")] == t.avg_salary
        assert got[(t.group_value, "job_count")] == float(t.job_count)

    days = market.run_posting_trends(spark, mid_dir, location="Bangalore").collect()
    assert sorted((r.key, r.value) for r in _section(rows, "trend")) == sorted(
        (d.date.isoformat(), float(d["count"])) for d in days)

    roles = market.run_role_distribution(spark, mid_dir, days=30, location="Bangalore").collect()
    assert [r.key for r in _section(rows, "roles")] == [r.role for r in roles]
