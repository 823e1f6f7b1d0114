"""Query semantics on hand-built clean tables."""

from __future__ import annotations

from grantlens.plans import analytics, reports, technology


def links(spark, rows):
    return spark.createDataFrame(rows, "patent_id string, inventor_id string, inventor_sequence int")


def people(spark, rows):
    return spark.createDataFrame(
        [(i, n, c, None, None, None) for i, n, c in rows],
        "inventor_id string, name string, country string, city string, state string, gender_code string",
    )


def patents(spark, rows):
    return spark.createDataFrame(
        [(p, f"t{p}", y) for p, y in rows], "patent_id string, title string, year int"
    )


def test_link_counts_versus_distinct_patents(spark):
    pi = links(spark, [("P1", "I1", 0), ("P1", "I1", 2), ("P2", "I2", 0)])
    inv = people(spark, [("I1", "Ada", "US"), ("I2", "Bo", "US")])
    top = {r["inventor_id"]: r["patent_count"] for r in analytics.top_inventors(pi, inv).collect()}
    assert top == {"I1": 2, "I2": 1}
    assert [tuple(r) for r in analytics.top_countries(pi, inv).collect()] == [("US", 2)]


def test_missing_country_flavours(spark):
    pi = links(spark, [("P1", "I1", 0), ("P2", "I1", 0), ("P3", "I2", 0), ("P4", "I3", 0)])
    inv = people(spark, [("I1", "Ada", None), ("I2", "Bo", "US"), ("I3", None, "US")])
    assert [r["inventor_id"] for r in analytics.top_inventors(pi, inv).collect()] == ["I2"]
    assert [r["inventor_id"] for r in analytics.top_inventors_sql(pi, inv).collect()] == ["I1", "I2", "I3"]


def test_tied_winners(spark):
    pi = links(spark, [("P1", "I2", 0), ("P2", "I1", 0), ("P3", "I3", 0)])
    inv = people(spark, [("I1", "Ada", "US"), ("I2", "Bo", "US"), ("I3", None, "US")])
    one = analytics.top_inventor_per_country(pi, inv).collect()
    assert [(r["inventor_id"], r["country_total"]) for r in one] == [("I1", 2)]
    sql = analytics.top_inventor_per_country_sql(pi, inv).collect()
    assert [(r["top_inventor"], r["country_total"]) for r in sql] == [(None, 3), ("Ada", 3), ("Bo", 3)]


def test_rank_with_gaps(spark):
    rows = [(f"P{i}", "I1", 0) for i in range(5)] + [(f"Q{i}", "I2", 0) for i in range(5)]
    rows += [(f"R{i}", "I3", 0) for i in range(3)]
    pi = links(spark, rows)
    inv = people(spark, [("I1", "Ada", "US"), ("I2", "Bo", "DE"), ("I3", "Cy", "US")])
    got = [(r["inventor_id"], r["overall_rank"], r["rank_in_country"], r["pct_of_all"])
           for r in analytics.inventor_rankings(pi, inv).collect()]
    assert got == [("I1", 1, 1, 38.4615), ("I2", 1, 1, 38.4615), ("I3", 3, 2, 23.0769)]


def test_innovation_velocity_thresholds(spark):
    comps = spark.createDataFrame(
        [("C1", "A", 2, "US"), ("C2", "B", 2, "US"), ("C3", "C", 2, "US"), ("C4", "D", 2, "US"), ("C5", "D", 2, "US")],
        "company_id string, name string, assignee_type int, country string",
    )
    counts = {"C1": (49, 0), "C2": (50, 0), "C3": (53, 8), "C4": (30, 20), "C5": (21, 20)}
    pc, pats = [], []
    for cid, (recent, base) in counts.items():
        for i in range(recent):
            pats.append((f"{cid}r{i}", 2016)); pc.append((f"{cid}r{i}", cid, 0))
        for i in range(base):
            pats.append((f"{cid}b{i}", 2005)); pc.append((f"{cid}b{i}", cid, 0))
    pc_df = spark.createDataFrame(pc, "patent_id string, company_id string, assignee_sequence int")
    got = [tuple(r) for r in analytics.innovation_velocity(pc_df, patents(spark, pats), comps).collect()]
    assert got == [("B", 50, 0, 50.0), ("C", 53, 8, 6.62), ("D", 51, 40, 1.27)]


def test_race_crossover(spark):
    race = spark.createDataFrame(
        [(2000, "US", 5), (2000, "CN", 1), (2001, "CN", 9), (2002, "US", 4), (2002, "CN", 4), (2003, "CN", 9), (2003, "US", 1)],
        "year int, country string, patent_count long",
    )
    assert [tuple(r) for r in analytics.race_crossover(race).collect()] == [(2002, 4, 4)]
    never = race.filter("country = 'US' or year = 2000")
    assert analytics.race_crossover(never).count() == 0


def test_race_latest_zero_for_missing(spark):
    race = spark.createDataFrame([(2001, "US", 3), (2003, "US", 7)], "year int, country string, patent_count long")
    got = {r["country"]: (r["latest_year"], r["patent_count"]) for r in reports.race_latest(race).collect()}
    assert got == {"US": (2003, 7), "CN": (None, 0)}


def test_two_lead_inventors(spark):
    pats = patents(spark, [("P1", 2001)])
    pi = links(spark, [("P1", "I1", 0), ("P1", "I2", 0), ("P1", "I3", 1)])
    inv = people(spark, [("I1", "Ada", "US"), ("I2", "Bo", "JP"), ("I3", "Cy", "US")])
    pc = spark.createDataFrame([("P1", "C1", 0)], "patent_id string, company_id string, assignee_sequence int")
    comps = spark.createDataFrame([("C1", "Acme", 2, "US")], "company_id string, name string, assignee_type int, country string")
    details = analytics.patent_details(pats, pi, inv, pc, comps).collect()
    assert [(r["inventor_name"], r["company_name"]) for r in details] == [("Ada", "Acme"), ("Bo", "Acme")]
    primary = spark.createDataFrame([("P1", "H", "H01", "Electricity", 1)],
                                    "patent_id string, cpc_section string, cpc_group string, technology_area string, line_no long")
    spec = {(r["country"], r["patents"]) for r in technology.country_specialisation(pi, inv, primary).collect()}
    assert spec == {("US", 1), ("JP", 1)}


def test_no_others_slice_for_few_areas(spark):
    share = spark.createDataFrame([("Physics", 5), ("Electricity", 3)], "technology_area string, patent_count long")
    got = reports.technology_share_with_others(share).collect()
    assert [r["label"] for r in got] == ["Physics", "Electricity"]
    assert abs(sum(r["pct"] for r in got) - 100.0) < 1e-9


def test_subclass_growth_periods_and_threshold(spark):
    # (subclass, recent patents, base patents); years outside both periods and
    # patents missing from the patents table must not count.
    plan = [("H01L", 6, 0), ("G06F", 5, 2), ("A61K", 4, 0), ("B60W", 5, 2), ("C07D", 12, 3), (None, 9, 0)]
    prim, pats = [], []
    for sub, recent, base in plan:
        for i in range(recent):
            prim.append((f"{sub}r{i}", sub)); pats.append((f"{sub}r{i}", 2015 + i % 10))
        for i in range(base):
            prim.append((f"{sub}b{i}", sub)); pats.append((f"{sub}b{i}", 2005 + i % 10))
        prim.append((f"{sub}old", sub)); pats.append((f"{sub}old", 2004))
        prim.append((f"{sub}new", sub)); pats.append((f"{sub}new", 2025))
        prim.append((f"{sub}gone", sub))
    primary = spark.createDataFrame(prim, "patent_id string, cpc_subclass string")
    got = [tuple(r) for r in technology.subclass_growth(primary, patents(spark, pats)).collect()]
    assert got == [("H01L", 6, 0, 6.0), ("C07D", 12, 3, 4.0), ("B60W", 5, 2, 2.5), ("G06F", 5, 2, 2.5)]
    top = technology.subclass_growth(primary, patents(spark, pats), n=2).collect()
    assert [r["cpc_subclass"] for r in top] == ["H01L", "C07D"]
