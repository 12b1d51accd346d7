"""Operators on whole tables, on small made-up rows that hold nulls, ties and copies."""

import os
import tempfile
import zlib

import numpy as np
import pytest

from txmetrics.llm import embeddings, packing, quality, simhash, token_files
from txmetrics.llm.components import connected_components
from txmetrics.llm.tokens import encoder

DOCS = "doc_id long, text string, lang string, source string, part string"


def _components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        label = {i: min([label[i], *[label[j] for j in ids if linked(i, j)]]) for i in ids}
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 20)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 4)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    vectors = [(centres[i % 30] + rng.normal(size=12) * 0.2).tolist() for i in range(110)] + [centres[0].tolist()] * 5
    vectors += [[2 * x for x in vectors[3]], None, [], [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11]]
    got = embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    units = np.array([np.array(v) / np.linalg.norm(v) for v in vectors[:116]])
    near = units @ units.T >= 0.9
    wanted = _components(range(116), lambda i, j: near[i, j]) | {i: i for i in range(116, 121)}
    for row in got.collect():
        links = int(near[row.vec_id].sum()) - 1 if row.vec_id < 116 else 0
        assert (row.n_links, row.component_id) == (links, wanted[row.vec_id]), row
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_copies_equal_brute_force(spark):
    base = [f"word{i}" for i in range(300)]  # made-up texts that differ in a few words
    texts = [None, "", "one", "one"] + [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 300, 12)] + [" ".join(base[::-1])]
    docs = spark.createDataFrame([(i, t, "en", "s", "p") for i, t in enumerate(texts)], DOCS)
    prints = [simhash.simhash(t) & (1 << 64) - 1 for t in texts]
    wanted = _components(range(len(texts)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == wanted
    kept = simhash.without_near_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays_where_ids_repeat_or_lack(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]  # made-up texts without common words
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (1, texts[1]), (2, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", "p") for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in simhash.without_near_copies(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3])]


def test_packing_puts_every_id_in_one_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = [None, "", "short", "short", "long text of words " * 700, "x" * 3_000]
    docs = spark.createDataFrame([(i, t, "en", "s", "p") for i, t in enumerate(texts)], DOCS)
    pieces = packing.pack(docs, path, length=256).collect()
    for i, text in enumerate(texts):
        wanted = np.array([*encoder(path).encode(text or ""), packing.END_OF_DOCUMENT], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == wanted and all(p.length == len(p.ids) // 4 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(size == 256 or size < 256 and size.bit_count() == 1 for size in sequences.values())
    assert packing.pack(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("bits, dimensions", [(4, 2), (3, 3), (2, 4)])
def test_the_hilbert_curve_visits_every_cell_by_single_steps(bits, dimensions):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_document_lengths_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"a": [5, 6, 7, 0, 0, 8, 0], "b": [1] * 23 + [0, 2, 3], "c": [], "d": [0], "e": [4]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{folder}/{name}")
    got = token_files.document_lengths(spark, folder, end_id=0, block_bytes=8)
    found = {(r.file[-1], r.document): (r.start, r.n_tokens) for r in got.collect()}
    assert found == {("a", 0): (0, 3), ("a", 1): (4, 0), ("a", 2): (5, 1), ("b", 0): (0, 23), ("b", 1): (24, 2), ("d", 0): (0, 0), ("e", 0): (0, 1)}


def test_outliers_of_a_source_are_rejected(spark):
    rng = np.random.default_rng(2)
    words = np.array([f"w{zlib.crc32(bytes([i])) % 9999}" for i in range(256)])
    prose = lambda: " ".join(rng.choice(words, 120))  # made-up prose, and rows of symbols among it
    rows = [(i, prose(), "en", None if i % 2 else "web", "p") for i in range(160)]
    rows += [(1000 + i, " ".join(f"{w} ### $$$ ***" for w in rng.choice(words, 60)), "en", "web", "p") for i in range(20)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "web", "p"), (2002, prose(), "xx", "rare", "p")]
    kept = quality.without_outliers(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "source", "part"]
    assert sorted(r.doc_id for r in kept.collect()) == [*range(160), 2002]
    assert quality.without_outliers(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("common", [0, 100])
def test_outliers_of_a_rare_language_are_rejected(spark, common):
    rng = np.random.default_rng(3)
    prose = lambda ending: " ".join(f"w{n}{ending}" for n in rng.integers(100, 999, 120))  # made-up prose, and rows of symbols
    rows = [(i, prose(""), "en", "web", "p") for i in range(common)]
    rows += [(1000 + i, prose("en"), "fi", "web", "p") for i in range(12)] + [(1100, prose("en"), "et", "web", "p")]
    rows += [(2000 + i, " ".join(f"w{n} ###" for n in range(100, 160)), "fi", "web", "p") for i in range(2)]
    found = quality.without_outliers(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in found.collect()) == [*range(common), *range(1000, 1012), 1100]
