"""Token counts, packing, page texts, toxicity, secrets and mixing on small
tables that hold nulls, empty, repeated and very long texts. All texts,
credentials and insults are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm.cutting_stock import cut_patterns
from grantlens.llm.layouts import Layout
from grantlens.llm.main_text import extract_main_text, extraction_trees, kept_elements, page_features
from grantlens.llm.dom import read_page
from grantlens.llm.mixing import mix_documents, plan_mix
from grantlens.llm.packing import assign_sequences, cut_documents
from grantlens.llm.secret_scan import RULES, find_secrets, masked, span_list
from grantlens.llm.token_counts import count_tokens
from grantlens.llm.toxicity import fit_toxicity, score_toxicity

TEXTS = [
    (1, "Hello  world, it's 12 o'clock.\n\tNew line", "a"),
    (2, None, None),
    (3, "", "b"),
    (4, " \n ", "b"),
    (5, "été ▁ naïve <s> <|endoftext|> 漢字 🙂", "a"),
    (6, "word " * 5000, "c"),
    (7, "x" * 3000, "c"),
    (7, "repeated id", "c"),
    (None, "no id", "a"),
    (8, "Hello  world, it's 12 o'clock.\n\tNew line", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, "clash", 0.5) for r in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, score double")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = sorted((r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, path).collect())
    want = [(len((t or "").encode()), len(model.encode(t or ""))) for _, t, _ in TEXTS]
    assert got == sorted((b, n, n > 4096) for b, n in want)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packed_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = assign_sequences(cut_documents(docs, path, 64), 64, 4).toPandas()
    kept = sorted(b"".join(p["ids"]) for _, p in got.sort_values("start").groupby(["doc_id", "doc_tokens"], dropna=False))
    want = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t, _ in TEXTS]
    assert kept == sorted(want)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert assign_sequences(cut_documents(docs.limit(0), path)).count() == 0


@pytest.mark.parametrize("longest", [2, 90])
def test_short_pieces_fill_sequences(spark, longest):
    pieces = spark.range(6000).select("id", (1 + F.col("id") * 7 % longest).alias("length"))
    got = assign_sequences(pieces).toPandas()
    assert sorted(got["id"]) == list(range(6000))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 2048 + 1


def test_patterns_use_every_item_and_few_bins():
    counts = {int(s): int(n) for s, n in zip(range(3, 60), np.random.default_rng(1).integers(0, 900, 57), strict=True)}
    patterns = cut_patterns(counts, 128)
    used = dict.fromkeys(counts, 0)
    for pattern, bins in patterns:
        assert sum(s * n for s, n in pattern.items()) <= 128
        for size, n in pattern.items():
            used[size] += n * bins
    assert used == counts
    assert sum(b for _, b in patterns) <= 1.01 * sum(s * n for s, n in counts.items()) / 128 + 20


def test_main_text_of_unseen_layouts():
    trees, exact = extraction_trees(), 0
    for seed in range(9000, 9100):
        html, main = Layout(seed).page()
        page = read_page(html)
        blocks, rows = page_features(page)
        kept = kept_elements(page, blocks, trees.log_odds(rows))
        exact += all(kept[i] == [True, *main][i] for i in blocks)
    assert exact >= 90


def test_main_text_of_odd_pages(spark):
    page = (
        "<html><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One  two\nthree, and some more words."
        "<p>Second paragraph &eacute;.</article><script>var x='</p>';</script><footer>(c)</footer></body></html>"
    )
    rows = [(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "just text", "old"), (None, "<p>", "old")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts == {1: "A & B\nOne two three, and some more words.\nSecond paragraph é.", 2: "", 3: "", 4: "just text", None: ""}


def test_main_text_after_an_open_head_and_closed_drawings(spark):
    start, body = "<html><head><title>T</title><meta charset=utf-8>", "<article><h1>A title</h1>{}<p>Some words of the main text, and more.</p></article>"
    want = "A title\nSome words of the main text, and more."
    pages = [
        f"{start}</head><body>{body.format('')}</body></html>",
        f"{start}<body>{body.format('')}</body></html>",
        start + body.format(""),
        *(f"{start}</head><body>{body.format(drawing)}" for drawing in ("<svg/>", '<svg width="9" />', "<math hidden/>", "<svg id=a/>x</svg>")),
    ]
    got = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict.fromkeys(range(len(pages)), want)


def test_toxicity_of_held_out_texts(spark):
    random = np.random.default_rng(3)

    def text(toxic: bool) -> str:
        words = ["".join(random.choice(list("abcdefgh"), 4)) for _ in range(60)]
        return " ".join([*words, *(["zorgling", "blarfed"] if toxic else [])])

    marked = random.random(900) < 0.2
    texts = [text(m) for m in marked]
    model = fit_toxicity([t for t, m in zip(texts[:600], marked, strict=False) if m], texts[:600], 0.2)
    rows = [(i, t, "clash") for i, t in enumerate(texts[600:])] + [(None, None, None), (-1, "", None)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert all((r["score"] >= 0.7) == bool(marked[600 + i]) for i, r in enumerate(scored[:300]))
    assert all(0 <= r["score"] < 0.7 for r in scored[300:])
    assert fit_toxicity([], ["a"], 0.1).weights == {}


def test_secrets_equal_a_plain_scan(spark):
    secrets = [
        (1, 'PASSWORD = "hunter2hunter2" and é token: abc, secret:token:abcdefgh'),
        (2, "AKIA" + "Z" * 16 + " AKIAZZ " + "0123456789abcdef" * 3),
        (3, None), (3, "api_key='0123456789abcdef0123456789'"), (None, "passwd=AKIA" + "B" * 20), (4, ""),
    ]
    found = find_secrets(spark.createDataFrame(secrets, "doc_id int, text string"))
    rows = found.select("text", span_list(F.col("secrets")).alias("spans"), masked(F.col("text"), F.col("secrets")).alias("masked"))
    for text, spans, hidden in rows.collect():
        want = []
        for place, rule in enumerate(RULES):
            for m in re.finditer(rule.pattern, text or "", re.A | (re.I if rule.ignore_case else 0)):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), place, f"{rule.kind}:{m.start()}:{m.end()}"))
        assert spans == ",".join(s for _, _, s in sorted(want))
        assert (hidden == text) == (not want)
        assert "hunter2" not in (hidden or "")


def test_mix_meets_targets(docs):
    planned = plan_mix(docs, (3.0, 1.0, 2.0)).toPandas()
    assert len(planned) == len(TEXTS) and (planned["taken"] <= 2 * planned["size"]).all()
    for _, own in planned.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2
        assert own["target"].iloc[0] <= 2 * own["source_size"].iloc[0]
    mixed = mix_documents(docs.select("doc_id", "text", "source"), (3.0, 1.0, 2.0)).toPandas()
    assert sum(len((t or "").split()) for t in mixed["text"]) == planned["taken"].sum()
    assert plan_mix(docs.limit(0), (3.0, 1.0, 2.0)).count() == 0


def test_held_out_ids_follow_their_checksum(spark):
    from grantlens.llm.toxicity import held_out

    got = {r["id"]: r["h"] for r in spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(50)}


FIRST = "This is the first paragraph of the page and it has some length, with commas."
BROKEN = [
    (f"<body><div><p>{FIRST}</p><p>The second paragraph says more.</p></div></body>", f"{FIRST}\nThe second paragraph says more."),
    (f"<body><table><tr><td><p>{FIRST}</p><p>And this.</p></td></tr></table></body>", f"{FIRST}\nAnd this."),
    (f"<article><p>{FIRST} See <a title=it's href=/x>this</a> and <a href=\"/y\"\">that</a>.</p></article>", f"{FIRST} See this and that."),
    (f'<article><h1>Head</h1><p>{FIRST} With <a href="/x>an unclosed</a> quote.</p></article>', f"Head\n{FIRST} With an unclosed quote."),
    (f"<article><h1>1 < 2 & 3</h1><p>{FIRST}<!-- never closed", f"1 < 2 & 3\n{FIRST}"),
    (f"<article><p>{FIRST}</p></article><a href='", FIRST),
]


def test_short_paragraphs_stay_and_broken_tags_go(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, (h, _) in enumerate(BROKEN)], "page_id int, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(BROKEN)}
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("broken", ["<a ", "<b>", "<b></i>", "<li><b>", '="', '<a =" ', "<div>", "<p><div>"])
def test_a_broken_page_is_read_in_one_pass(broken):
    """A reader that looks back for each tag would take hours."""
    page = read_page(f"<article>{FIRST}{broken * 100_000}")
    assert "".join(text for _, text in page.texts).startswith(FIRST)
