"""Vector codes, offset-preserving encoding and the manifest against brute force and
the tokenizer library, on small tables that hold nulls, repeated rows, columns with
clashing names and very long texts. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import id_bitmaps, manifest
from grantlens.llm.char_map import Normalizer
from grantlens.llm.queries import dataset_manifest, encoded_documents, vector_codes
from grantlens.llm.sentence_pieces import PieceCoder, encode_pieces
from grantlens.llm.vector_codes import compress_vectors, nearest_entries

TEXTS = [
    "Hello  wörld, it's 12 o'clock.\n\tNew line", None, "", " ", "  two  spaces ", "▁ marks▁", "𐍈 ☃ 漢字 🙂 \x00", "word " * 5000,
    "x" * 3000, "<s> </s> <unk> <0x0A>", "é is e with a mark", "Hello  wörld, it's 12 o'clock.\n\tNew line",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_pieces_spans_and_decoding_equal_the_library(spark, model_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i % 9 or None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    got = sorted(map(tuple, encode_pieces(docs, model_path).select("decoded", "ids", "starts", "ends").collect()))
    want = []
    for text in TEXTS:
        pieces = library.encode(text or "", return_type="proto").pieces
        ids = [p.id for p in pieces]
        want.append((library.decode(ids) if ids else "", ids, [p.begin for p in pieces], [p.end for p in pieces]))
    assert got == sorted(want)
    assert encode_pieces(docs.limit(0), model_path).count() == 0


def test_decoding_any_ids_equals_the_library(model_path):
    from sentencepiece import SentencePieceProcessor

    library, own, draw = SentencePieceProcessor(model_file=model_path), PieceCoder(model_path), random.Random(1)
    for _ in range(3000):
        ids = [draw.choice([0, 1, 2, 28705, draw.randrange(3, 259), draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(draw.randint(0, 6))]
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)


@pytest.mark.parametrize("options", [{}, {"remove_extra_whitespaces": False}, {"add_dummy_prefix": False}])
def test_character_map_and_alignment_equal_the_library(options):
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library, draw = SentencePieceNormalizer(rule_name="nmt_nfkc", **options), random.Random(2)
    own = Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    ranges = [(32, 600), (0x2000, 0x3400), (0xFF00, 0xFFC0), (32, 33), (32, 33)]
    texts = ["ｆｕｌｌ ①  ﬁ　㍿ x", "", "   ", "ｶﾞ が é "] + ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(9)) for _ in range(500)]
    for text in texts:
        want, places = library.normalize(text, with_offsets=True)
        found, origin = own(text)
        assert (found, origin.tolist()) == (want, [len(text[:p].encode()) for p in places])


def brute_codes(rows: list[tuple], entries: int = 256) -> tuple[list[tuple], np.ndarray]:
    """Codes of (id, label, vector) rows by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, np.floor(1024 * np.array(r[2])).tolist()))
    parts = np.array([np.floor(1024 * np.array(r[2])) for r in rows]).astype(int).reshape(len(rows), 4, -1)
    books = parts[:entries].swapaxes(0, 1).copy()

    def nearest(p: int) -> tuple[np.ndarray, np.ndarray]:
        distances = ((parts[:, p, None] - books[p]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(4):
        for p in range(4):
            best, _ = nearest(p)
            for e in set(best.tolist()):
                books[p, e] = parts[best == e, p].sum(0) // (best == e).sum()
    found = [nearest(p) for p in range(4)]
    return [(r[0], r[1], "".join(f"{f[0][i]:02x}" for f in found), int(sum(f[1][i] for f in found))) for i, r in enumerate(rows)], books


def order(row: tuple) -> tuple:
    return tuple((v is None, v) if not isinstance(v, str) else (False, v) for v in row)


def test_vector_codes_equal_brute_force(spark, scratch):
    draw = np.random.default_rng(4)
    rows = [(i, i % 3 or None, draw.choice([-0.5, 0.25, 0.1, 0.7], 8).tolist()) for i in range(300)]
    rows += [(500, 1, rows[0][2])] * 40 + [(None, None, rows[1][2])]
    odd = [(600, 1, None), (601, 1, [0.1] * 7 + [None]), (602, 1, [0.1] * 7 + [float("nan")]), (603, 1, [0.1] * 7 + [float("-inf")]), (604, 1, [0.1]), (605, 1, [])]
    schema = "vec_id long, label int, embedding array<float>, code string"
    stored = [(*r[:2], None if r[2] is None else [None if x is None else float(x) for x in r[2]], "clash") for r in rows + odd]
    table = spark.createDataFrame(stored, schema)
    single = [(i, label, np.float32(v).astype(float)) for i, label, v in rows]
    want, books = brute_codes(single)
    found = compress_vectors(table)
    assert sorted(map(tuple, found.codes.collect()), key=order) == sorted(want, key=order)
    assert found.codebooks.tolist() == books.tolist()
    assert compress_vectors(table.limit(0)).codes.count() == 0

    table.write.parquet(f"{scratch}/embeddings.parquet")
    of_label = Counter()
    for _, label, _, error in want:
        of_label[label] += error
    checksum = digest(",".join(map(str, books.ravel().tolist())))
    result = [(i, code, error, of_label[label], checksum) for i, label, code, error in want]
    assert sorted(map(tuple, vector_codes(spark, scratch).collect()), key=order) == sorted(result, key=order)


def test_trie_takes_the_first_of_equal_entries():
    parts = np.unique(np.random.default_rng(5).integers(-3, 3, (400, 5)), axis=0)
    entries = np.random.default_rng(6).integers(-3, 3, (40, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    best, distance = nearest_entries(parts, entries)
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_bitmaps_rank_lists_and_full_ranges():
    for size in (1, id_bitmaps.SHORT - 1, id_bitmaps.SHORT, 4096):
        ids = np.sort(np.random.default_rng(size).permutation(4096)[:size])
        packed = id_bitmaps.pack(ids)
        assert len(packed) <= 512
        assert id_bitmaps.ranks(id_bitmaps.unpack(packed), np.arange(4096)).tolist() == np.searchsorted(ids, np.arange(4096)).tolist()


def test_manifest_equals_trees_built_by_hand(spark):
    draw = random.Random(7)
    ids = {"a": [1], "b": draw.sample(range(-9000, 90000), 300), None: [5, 3], "B": list(range(17)), "é": [7, 7, 7, None, None, 2]}
    leaves = [(s, i, digest(str(s), str(i), str(n if s == "é" else "")), n) for s, own in ids.items() for n, i in enumerate(own)]
    table = spark.createDataFrame(leaves, "tree string, id long, digest string, place int").repartition(5)
    found = manifest.build_manifest(table).select("*", manifest.folded(F.col("digest"), F.col("path")).alias("again"))
    got = {(r["tree"], r["digest"]): r for r in found.collect()}
    assert len(got) == len(leaves)

    def tree(nodes: list[str]) -> tuple[str, list[str]]:
        """The root, and the joined siblings of every node."""
        beside, above = [""] * len(nodes), list(range(len(nodes)))
        while len(nodes) > 1:
            for i, at in enumerate(above):
                first = at // 16 * 16
                beside[i] += "".join(n for j, n in enumerate(nodes[first : first + 16], first) if j != at)
            nodes, above = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [at // 16 for at in above]
        return nodes[0], beside

    by_source = defaultdict(list)
    for source, i, leaf, _ in leaves:
        by_source[source].append((i is not None, i or 0, leaf))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, beside = tree([trees[s][0] for s in sources])
    for s, above in zip(sources, beside, strict=True):
        for (*_, leaf), own in zip(sorted(by_source[s]), trees[s][1], strict=True):
            row = got[s, leaf]
            assert (row["subroot"], row["root"], row["again"]) == (trees[s][0], root, root)
            assert "".join(level["before"] + level["after"] for level in row["path"]) == own + above
    assert manifest.build_manifest(table.limit(0)).count() == 0


def test_altered_records_are_found(spark, scratch):
    docs = [(i, "TEXT" if i % 2 else "text", "en", "web", 4) for i in range(40)] + [(50, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in dataset_manifest(spark, scratch).collect()}

    for i, text, *_ in docs:
        altered = zlib.crc32(str(i).encode()) % 5 == 0 and text == "TEXT"
        assert rows[i]["verified"] == (not altered) == (rows[i]["folded_root"] == rows[i]["root"])
    assert rows[1]["leaf"] == digest("1:1", "3:web", "2:en", "1:4", "4:TEXT") and rows[50]["leaf"] == digest("2:50----")
    assert rows[50]["subroot"] == rows[50]["leaf"]
    tokens = {r["doc_id"]: r["n_tokens"] for r in encoded_documents(spark, scratch).collect()}
    assert tokens[50] == 0 and tokens[0] == 1
