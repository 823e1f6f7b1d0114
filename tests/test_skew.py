"""Queries stay exact when one inventor holds a third of all link rows and
is routed through the salted join."""

from __future__ import annotations

from grantlens.operators import skew
from grantlens.plans import analytics, technology


def data(spark):
    links, people, pats, primary = [], [], [], []
    for p in range(90):
        pid = f"P{p:03d}"
        pats.append((pid, "t", 2000 + p % 20))
        primary.append((pid, "H", "H01", "Electricity" if p % 2 else "Physics", p))
        if p % 3 == 0:
            links.append((pid, "HOT", 0))
        links.append((pid, f"I{p % 7}", 1 if p % 3 == 0 else 0))
        if p % 5 == 0:
            links.append((pid, f"I{(p + 1) % 7}", 2))
    people = [("HOT", "Hot Inventor", "US")] + [(f"I{i}", f"Inv {i}", "CN" if i % 2 else "US") for i in range(7)]
    pi = spark.createDataFrame(links, "patent_id string, inventor_id string, inventor_sequence int")
    inv = spark.createDataFrame([(i, n, c, None, None, None) for i, n, c in people],
                                "inventor_id string, name string, country string, city string, state string, gender_code string")
    pt = spark.createDataFrame(pats, "patent_id string, title string, year int")
    pr = spark.createDataFrame(primary, "patent_id string, cpc_section string, cpc_group string, technology_area string, line_no long")
    return links, dict((i, c) for i, _, c in people), pats, pi, inv, pt, pr


def test_hot_inventor_results_exact(spark, monkeypatch):
    links, country_of, pats, pi, inv, pt, pr = data(spark)
    hot_share = sum(1 for l in links if l[1] == "HOT") / len(links)
    assert hot_share > 0.2
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    assert [r[0] for r in skew.hot_keys(pi, "inventor_id").collect()] == ["HOT"]

    pairs = {(country_of[i], p) for p, i, _ in links}
    expected = {}
    for c, _ in pairs:
        expected[c] = expected.get(c, 0) + 1
    got = {r["country"]: r["patent_count"] for r in analytics.top_countries(pi, inv).collect()}
    assert got == expected

    year_of = {p: y for p, _, y in pats}
    race = {}
    for c, p in pairs:
        if c in ("US", "CN") and year_of[p] >= 1990:
            race[(year_of[p], c)] = race.get((year_of[p], c), 0) + 1
    got_race = {(r["year"], r["country"]): r["patent_count"] for r in analytics.country_race(pi, inv, pt).collect()}
    assert got_race == race

    area = {r["patent_id"]: r["technology_area"] for r in pr.collect()}
    spec = {}
    for p, i, seq in links:
        if seq == 0:
            spec[(country_of[i], area[p])] = spec.get((country_of[i], area[p]), 0) + 1
    got_spec = {(r["country"], r["technology_area"]): r["patents"]
                for r in technology.country_specialisation(pi, inv, pr).collect()}
    assert got_spec == spec
    leads = {(r["patent_id"], r["country"]) for r in technology.lead_countries(pi, inv).collect()}
    assert leads == {(p, country_of[i]) for p, i, seq in links if seq == 0}


def test_hot_key_settings_from_session(spark):
    links, country_of, pats, pi, inv, pt, pr = data(spark)
    assert skew.hot_keys(pi, "inventor_id").count() == 0
    spark.conf.set(skew.HOT_KEY_ROWS_CONF, "20")
    spark.conf.set(skew.HOT_KEY_BUCKETS_CONF, "5")
    try:
        assert [r[0] for r in skew.hot_keys(pi, "inventor_id").collect()] == ["HOT"]
        places = inv.select("inventor_id", "country")
        joined = skew.salted_join(pi, places, "inventor_id", ["patent_id"])
        expected = sorted((p, i, s, country_of[i]) for p, i, s in links)
        assert sorted(tuple(r) for r in joined.select("patent_id", "inventor_id", "inventor_sequence", "country").collect()) == expected
    finally:
        spark.conf.unset(skew.HOT_KEY_ROWS_CONF)
        spark.conf.unset(skew.HOT_KEY_BUCKETS_CONF)


def test_hot_company_assignee_types_exact(spark):
    # one company holds over a quarter of the links; the threshold is lowered
    # so the salted path is taken for it alone
    links = [(f"P{p:02d}", "BIG" if p % 3 == 0 else f"C{p % 4}", 0) for p in range(60)]
    links += [(f"P{p:02d}", f"C{(p // 4) % 4}", 1) for p in range(0, 60, 4)]
    types = {"BIG": 2, "C0": 3, "C1": 2, "C2": None, "C3": 4}
    year_of = {f"P{p:02d}": 1990 + p % 5 for p in range(60)}
    pc = spark.createDataFrame(links, "patent_id string, company_id string, assignee_sequence int")
    comps = spark.createDataFrame([(c, f"n{c}", t, "US") for c, t in types.items()],
                                  "company_id string, name string, assignee_type int, country string")
    pats = spark.createDataFrame([(p, "t", y) for p, y in year_of.items()], "patent_id string, title string, year int")
    expected = {}
    for y, t in {(year_of[p], types[c]) for p, c, _ in links if types[c] is not None}:
        expected[(y, t)] = len({p for p, c, _ in links if types[c] == t and year_of[p] == y})
    spark.conf.set(skew.HOT_KEY_ROWS_CONF, "15")
    try:
        assert [r[0] for r in skew.hot_keys(pc, "company_id").collect()] == ["BIG"]
        got = {(r["year"], r["assignee_type"]): r["patent_count"]
               for r in analytics.assignee_type_trends(pats, pc, comps).collect()}
    finally:
        spark.conf.unset(skew.HOT_KEY_ROWS_CONF)
    assert got == expected
