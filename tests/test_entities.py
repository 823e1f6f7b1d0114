"""Owners, stays, influence, prior art and rejected rows on small tables with
known results. All names and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from grantlens.plans import network, prior_art
from grantlens.plans.clean import clean_patent_companies, patent_core
from grantlens.plans.model import PatentModel
from grantlens.plans.owners import consolidate_owners, organisations, owner_mapping, owner_patents
from grantlens.plans.places import inventor_place_history
from grantlens.plans.rejects import cleaning_rejects
from tests.rawdata import assignee, cpc, inventor, location, patent, raw, write_extracts


def test_owners_by_letters_and_digits(spark, scratch):
    rows = [
        assignee("P1", "c2", 0, 1, org="Acme, Inc."), assignee("P1", "c1", 1, 2, org="ACME INC"),
        assignee("P2", "c1", 0, 3, org="Other name"), assignee("P3", "c3", 0, 4, org="Açme Inc"),
        assignee("P4", "c4", 0, 5, org="--"), assignee("P5", "c5", 0, 6, org="!!"), assignee(None, "c5", 1, 7, org="!!"),
        assignee("P6", "c6", 0, 8, org=None, disambig_assignee_individual_name_first="Acme", disambig_assignee_individual_name_last="Inc"),
    ]
    extract = raw(spark, "g_assignee_disambiguated", rows)
    got = owner_patents(owner_mapping(organisations(extract)), clean_patent_companies(extract))
    want = [("c1", "ACME INC", 2, 2), ("c3", "Açme Inc", 1, 1), ("c4", "--", 1, 1), ("c5", "!!", 1, 1)]
    assert sorted(map(tuple, got.collect())) == want
    folder = write_extracts(spark, f"{scratch}/raw", {"g_assignee_disambiguated": rows})
    assert sorted(map(tuple, consolidate_owners(spark, folder, scratch).collect())) == want
    mapping = spark.read.parquet(f"{scratch}/owner_mapping").select("company_id", "owner_id")
    assert sorted(map(tuple, mapping.collect())) == [("c1", "c1"), ("c2", "c1"), ("c3", "c3"), ("c4", "c4"), ("c5", "c5")]


def test_returning_to_a_place_starts_a_new_stay(spark):
    years = [(1, 2001, "L2"), (2, 2001, "L1"), (3, 2003, "L1"), (4, 2004, "L2"), (5, 2004, "L2"), (6, 2004, "L1"),
             (7, 2007, "L1"), (8, 2008, "nowhere"), (9, 2009, None)]
    people = [inventor(f"P{i}", "I1", 0, i, loc=place) for i, _, place in years]
    people += [people[3], inventor("P1", None, 0, 20), inventor("unknown", "I1", 0, 21, loc="L2")]
    patents = raw(spark, "g_patent", [patent(f"P{i}", i, date=f"{year}-01-02") for i, year, _ in years])
    places = raw(spark, "g_location_disambiguated", [location("L1", "US"), location("L2", "NA", None)])
    got = inventor_place_history(raw(spark, "g_inventor_disambiguated", people), patent_core(patents), places)
    assert sorted(map(tuple, got.collect())) == [
        ("I1", 1, "L1", "Springfield", None, "US", 2001, 2003),
        ("I1", 2, "L2", None, None, None, 2004, 2004),  # the token NA stands for a missing value
        ("I1", 3, "L1", "Springfield", None, "US", 2007, 2007),
    ]


def test_influence_solves_the_equations(spark):
    draw = random.Random(3)
    teams = {f"P{i}": draw.sample(range(25), draw.choice([1, 2, 3, 5])) for i in range(30)}
    teams |= {"big": list(range(40, 70)), "bigger": list(range(40, 75)), "pair": [80, 81], "alone": [99]}
    links = [(p, f"I{i}", n) for p, team in teams.items() for n, i in enumerate(team)]
    links += [("pair", "I80", 5), (None, "I80", 0), (None, "I99", 0)]
    people = spark.createDataFrame([("I80", "Ada Byron")], "inventor_id string, name string")
    got = network.co_inventor_influence(spark.createDataFrame(links, "patent_id string, inventor_id string, inventor_sequence int"), people)
    rows = {r["inventor_id"]: r for r in got.collect()}

    weight = defaultdict(Counter)
    for team in teams.values():
        for i in team:
            weight[f"I{i}"].update(f"I{j}" for j in team if j != i)
    weight = {i: w for i, w in weight.items() if w}
    score = dict.fromkeys(weight, 1 / len(weight))
    for _ in range(150):
        score = {i: 0.15 / len(weight) + 0.85 * sum(score[j] * n / weight[j].total() for j, n in w.items()) for i, w in weight.items()}
    assert rows.keys() == score.keys()
    assert all(r["co_inventors"] == len(weight[i]) and math.isclose(r["score"], score[i], rel_tol=1e-4) for i, r in rows.items())
    assert rows["I80"]["name"] == "Ada Byron" and rows["I81"]["name"] is None
    assert math.isclose(rows["I80"]["score"], 1 / len(weight), rel_tol=1e-4)
    none = spark.createDataFrame([("P", "I", 0)], "patent_id string, inventor_id string, inventor_sequence int")
    assert network.co_inventor_influence(none, people).count() == 0


def test_influence_steps_move_numbers_only(spark, monkeypatch):
    stored, store = {}, network.staged
    monkeypatch.setattr(network, "staged", lambda df, label: stored.setdefault(label, []).append(df.dtypes) or store(df, label))
    links = spark.createDataFrame([("P", "I1", 0), ("P", "I2", 1)], "patent_id string, inventor_id string, inventor_sequence int")
    got = network.co_inventor_influence(links, spark.createDataFrame([("I1", "Ada Byron")], "inventor_id string, name string"))
    assert sorted(tuple(r)[:3] for r in got.collect()) == [("I1", "Ada Byron", 1), ("I2", None, 1)]
    assert len(stored["influence"]) > 1 and all(kind != "string" for columns in stored["influence"] for _, kind in columns)


@pytest.mark.parametrize("at_once", [2, 512])
def test_prior_art_equals_all_cosines(spark, monkeypatch, at_once):
    monkeypatch.setattr(prior_art, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(prior_art, "CELLS", 40)
    draw, day = random.Random(5), dt.date(2025, 11, 28)
    words = ["the", "Motor", "été", "x2", "valve", "ring", "Ölpumpe", "seal"]
    texts = [" - ".join(["the", *draw.choices(words, k=draw.randint(0, 9))]) for _ in range(60)] + [None, "", "the", "rare"]
    docs = [(f"P{i:02}", day + dt.timedelta(days=i % 8) if i % 9 else None, t) for i, t in enumerate(texts)]
    got = prior_art.prior_art_search(spark.createDataFrame(docs, "patent_id string, grant_date date, abstract string"), k=4)
    found = defaultdict(list)
    for r in got.orderBy("patent_id", "position").collect():
        found[r["patent_id"]].append((r["position"], r["similar_patent_id"], r["similarity"]))

    used = {p: (d, Counter(w for w in t.lower().split() if w != "-")) for p, d, t in docs if d and t is not None}
    holding = Counter(w for _, c in used.values() for w in c)
    vectors = {p: (d, {w: n * math.log(len(used) / holding[w]) for w, n in c.items()}) for p, (d, c) in used.items()}

    def cosine(a, b):
        length = math.hypot(*a.values()) * math.hypot(*b.values())
        return sum(v * b.get(w, 0) for w, v in a.items()) / length if length else 0

    for p, (granted, own) in vectors.items():
        scores = {q: cosine(own, v) for q, (d, v) in vectors.items() if d < granted}
        best = sorted((s for s in scores.values() if s > 1e-12), reverse=True)[:4] if granted >= prior_art.SEARCH_FROM else []
        rows = found.pop(p, [])
        assert [r[0] for r in rows] == list(range(1, len(best) + 1)) and len({r[1] for r in rows}) == len(best)
        assert [r[2] for r in rows] == pytest.approx(best) and [scores[r[1]] for r in rows] == pytest.approx(best)
    assert not found


def test_prior_art_reads_the_abstracts_once_for_many_new_patents(spark, monkeypatch):
    draw, passes, store = random.Random(6), [], prior_art.staged
    monkeypatch.setattr(prior_art, "staged", lambda df, label: passes.append(label) or store(df, label))
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(12)) for _ in range(900)]
    docs = [(f"P{i:03}", dt.date(2025, 12, 1 + i // 300), t) for i, t in enumerate(texts)]
    patents = spark.createDataFrame(docs, "patent_id string, grant_date date, abstract string")

    def found():
        return [tuple(r) for r in prior_art.prior_art_search(patents).orderBy("patent_id", "position").collect()]

    usual = found()
    assert passes.count("matches") == 1
    # With few words in the matrices and few looked up in place, the others count as much.
    monkeypatch.setattr(prior_art, "DENSE_WORDS", 5)
    monkeypatch.setattr(prior_art, "KNOWN_WORDS", 20)
    joined = found()
    assert [r[:2] for r in joined] == [r[:2] for r in usual]
    assert [r[3] for r in joined] == pytest.approx([r[3] for r in usual])


def test_rejects_name_every_reason(spark, scratch):
    folder = write_extracts(spark, scratch, {
        "g_patent": [patent("P1", 1, withdrawn=1, date="2001-02-30"), patent("P1", 2), patent("P1", 3, date="NA"), patent(None, 4, withdrawn=1)],
        "g_application": [{"patent_id": "P1", "filing_date": "0000-00-00", "line_no": 1}, {"patent_id": "P2", "filing_date": None, "line_no": 2}],
        "g_inventor_disambiguated": [inventor("P1", "I1", 0, 1), inventor("P2", None, 0, 2, loc="L9"), inventor("P1", "I1", 1, 3, loc=None)],
        "g_assignee_disambiguated": [assignee("P1", "n/a", 0, 1)],
        "g_location_disambiguated": [location("L1", "US")],
        "g_cpc_current": [cpc("P1", 0, "h", 1), {**cpc(None, 0, "H", 2), "cpc_section": None}, cpc("P1", 1, "H", 3)],
    })
    assert sorted(map(tuple, cleaning_rejects(PatentModel(spark, folder)).collect())) == [
        ("g_application", 1, "bad_date"),
        ("g_application", 2, "unknown_patent"),
        ("g_assignee_disambiguated", 1, "missing_id"),
        ("g_cpc_current", 1, "unknown_section"),
        ("g_cpc_current", 2, "missing_id"),
        ("g_inventor_disambiguated", 2, "missing_id"),
        ("g_inventor_disambiguated", 2, "unknown_location"),
        ("g_inventor_disambiguated", 2, "unknown_patent"),
        ("g_patent", 1, "bad_date"),
        ("g_patent", 1, "withdrawn"),
        ("g_patent", 3, "superseded"),
        ("g_patent", 4, "missing_id"),
        ("g_patent", 4, "withdrawn"),
    ]
