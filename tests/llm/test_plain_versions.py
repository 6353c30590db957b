"""Packing of related documents, the dataset manifest and vector codes against plain versions.

All texts below are made up for these tests.
"""

import math
import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorecard.llm import merkle, quantization, queries, retrieval, tokens

ODD = [
    "", None, " \t\n ", "'s", "'", "it's x\x85y \x1c z　᠎​ q <|endoftext|> 's ''s I'll\n\nx ½² ª ⅷ é é 🙂 b 's\r\n",
    "He's'sing 're've 'llama 'R 'RE I'M x'", "ΣΑΣ ΟΔΟΣ İstanbul K Å ﬁ ǅ", "̈a\n̈", "日本語 12 ３４ x_y __ 'dx", "don''t 9's 't9", "a" * 30_000, "- " * 9000,
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def library(name):
    return Tokenizer.from_file(queries.vocabulary(name))


@pytest.mark.parametrize("name, ids", [("byte_bpe_50k.json", tokens.ByteIds), ("word_bpe_49k.json", tokens.WordIds)])
def test_ids_equal_the_library(name, ids):
    with open(queries.vocabulary(name), encoding="utf-8") as file:
        found = ids(file.read()).of(ODD)
    assert [x.tolist() for x in found] == [library(name).encode(t or "", add_special_tokens=False).ids for t in ODD]


def check_packed(rows, texts, capacity):
    """Every id is in one piece; sequences have no gaps and need no padding."""
    whole = [np.array(library("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]
    for i, ids in enumerate(whole):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and {r.doc_tokens for r in own} == {len(ids)}
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids == ids[r.start : r.start + r.length].tobytes()
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        at = sequences.setdefault(r.sequence_id, 0)
        assert r.offset == at
        sequences[r.sequence_id] = at + r.length
    assert all(n <= capacity and n & (n - 1) == 0 for n in sequences.values())
    return sequences


def test_related_documents_share_sequences(spark):
    path = queries.vocabulary("word_bpe_49k.json")
    topics = [[f"{a}{b}" for b in ("ship", "stone", "river", "cloud", "paper", "glass")] for a in ("red", "old", "far", "wet")]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(topics[i % 4], 14)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = retrieval.pack_related(docs, path, 1, 128).collect()
    sequences = check_packed(rows, texts, 128)
    alike = [len({r.doc_id % 4 for r in rows if r.sequence_id == s}) == 1 for s, n in sequences.items() if n == 128]
    assert np.mean(alike) > 0.7  # by chance, hardly any
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    check_packed(retrieval.pack_related(docs, path, 1, 64).collect(), ODD, 64)
    assert retrieval.pack_related(docs.limit(0), path, 1, 64).count() == 0
    repeated = spark.createDataFrame([(None, "same words"), (None, "same words"), (7, None)], "doc_id long, text string")
    assert sum(r.length for r in retrieval.pack_related(repeated, path, 1, 64).collect()) == 7


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 30, n) for n in rng.integers(5, 60, 20)]
    lengths, worth = np.array([len(d) for d in docs]), rng.uniform(0.1, 3, 30)
    flat = (np.repeat(np.arange(20), lengths) << 32) + np.concatenate(docs)
    shard = retrieval.Shard(flat, lengths, worth, 30.0)
    for i, d in enumerate(docs):
        def score(other):
            times = {t: (other == t).sum() for t in set(d.tolist())}
            norm = retrieval.K1 * (1 - retrieval.B + retrieval.B * len(other) / 30)
            return sum(worth[t] * n * (retrieval.K1 + 1) / (n + norm) for t, n in times.items() if sum(t in o for o in docs) > 1)

        want = sorted(range(20), key=lambda j: (-round(score(docs[j]), 9), j))
        assert shard.related(shard.terms[i]).tolist() == want


def test_packed_documents_of_a_folder(spark, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.related_documents_packed(spark, folder).collect()
    encode, held = library("word_bpe_49k.json").encode, 0
    ids = {i: np.array(encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in docs.items()}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        held += r.length
    assert held == sum(map(len, ids.values()))


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def steps(tree, i):
    found = []
    for level in tree[:-1]:
        first = i // 16 * 16
        found.append((i - first, level[first:i] + level[i + 1 : first + 16]))
        i //= 16
    return found


def expected_proofs(groups):
    """For lists of leaves by group: the subroot, root and proof of each leaf."""
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels(groups[g]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    return {
        (g, i): (leaf, trees[g][-1][0], top[-1][0], steps(trees[g], i) + steps(top, n))
        for n, g in enumerate(names)
        for i, leaf in enumerate(groups[g])
    }


def test_manifest_equals_brute_force(spark):
    sizes = {None: 1, "": 2, "é": 16, "z": 17, "Z": 4097, "aa": 300} | {f"g{i}": 1 for i in range(20)}
    rows = [(g, i, joined(str(g), str(i // 2))) for g, n in sizes.items() for i in range(n)]
    want = expected_proofs({g: [r[2] for r in rows if r[0] == g] for g in sizes})
    table = spark.createDataFrame(rows, "place string, number long, digest string").repartition(5)
    found = merkle.manifest(table, "place", "number").proofs()
    found = found.withColumn("again", merkle.folded(found.digest, found.proof)).collect()
    assert len(found) == len(want)
    for r in found:
        leaf, subroot, root, path = want[r.place, r.number]
        assert (r.digest, r.subroot, r.root, r.again) == (leaf, subroot, root, root)
        assert [(s.place, s.siblings) for s in r.proof] == [(p, "".join(s)) for p, s in path]


def test_manifest_of_odd_tables(spark):
    schema = "place string, number long, digest string"
    assert merkle.manifest(spark.createDataFrame([], schema), "place", "number").proofs().count() == 0
    alone = merkle.manifest(spark.createDataFrame([("a", 1, joined("x"))], schema), "place", "number").proofs().first()
    assert (alone.subroot, alone.root, alone.proof) == (joined("x"), joined("x"), [])
    same = merkle.manifest(spark.createDataFrame([(None, None, joined("x"))] * 3, schema), "place", "number").proofs().collect()
    assert {r.root for r in same} == {joined(*[joined("x")] * 3)} and sorted(r.proof[0].place for r in same) == [0, 1, 2]


def test_addresses_are_a_permutation():
    for height in range(1, 5):
        places = np.concatenate([merkle.address(d, np.arange(16**d), height) for d in range(height)])
        assert sorted(places.tolist()) == list(range(len(places)))


def test_document_manifest_finds_changed_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    groups = {}
    for r in sorted(docs):
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]
        groups.setdefault(r.source, []).append((r, joined(*fields)))
    want = expected_proofs({g: [d for _, d in rows] for g, rows in groups.items()})
    found = {r.doc_id: r for r in queries.document_manifest(spark, folder).collect()}
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    for (g, i), (leaf, subroot, root, path) in want.items():
        doc, got = groups[g][i][0], found[groups[g][i][0].doc_id]
        changed = zlib.crc32(str(doc.doc_id).encode()) % 5 == 0 and doc.text is not None and doc.text.translate(lower) != doc.text
        assert (got.leaf, got.subroot, got.root, got.verified) == (leaf, subroot, root, not changed)
        assert got.proof_sha256 == joined(*(x for _, s in path for x in s)) and (got.folded_root == root) == got.verified
    assert len(found) == len(docs)


def plain_codes(vectors, parts, entries, rounds):
    v = vectors.reshape(len(vectors), parts, -1)
    books = [v[:entries, p].copy() for p in range(parts)]

    def assigned(p):
        distance = ((v[:, p, None] - books[p]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            near = assigned(p)[0]
            for e in set(near.tolist()):
                books[p][e] = v[near == e, p].sum(axis=0) // (near == e).sum()
    near, distance = zip(*map(assigned, range(parts)))
    return np.stack(near, axis=1), np.sum(distance, axis=0), np.array(books)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 3, (200, 8)).astype(float)  # many ties and shared prefixes
    vectors[50:120] = vectors[3]
    odd = [(900, None), (901, [None] * 8), (902, [float("inf")] * 8), (903, [math.nan] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, "kept", b"") for r in rows], "vec_id long, embedding array<double>, n string, code binary")
    found, books = quantization.compress(table.repartition(4), parts=4, entries=5, rounds=3, scale=2)
    codes, error, want = plain_codes(np.floor(2 * vectors).astype(int), 4, 5, 3)
    assert (books == want).all()
    assert {r.vec_id: (list(r.code), r.error, r.n) for r in found.collect()} == {i: (codes[i].tolist(), error[i], "kept") for i in range(200)}
    for rows in (table.limit(0), table.where("vec_id >= 900")):
        assert quantization.compress(rows)[0].count() == 0
    few, books = quantization.compress(table.where("vec_id < 2"), parts=4, scale=2)
    assert [r.error for r in few.collect()] == [0, 0] and books.shape == (4, 2, 2)


def test_compressed_vectors_of_a_folder(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").orderBy("vec_id").collect()
    table = [r for r in table if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, error, books = plain_codes(np.floor(4096 * np.array([r.embedding for r in table], float)).astype(int), 8, 16, 6)
    by_label = {}
    for r, e in zip(table, error.tolist()):
        by_label[r.label] = by_label.get(r.label, 0) + e
    digest = joined(",".join(str(x) for x in books.ravel()))
    want = {r.vec_id: (bytes(c.tolist()).hex(), e, by_label[r.label], digest) for r, c, e in zip(table, codes, error.tolist())}
    assert {r[0]: tuple(r[1:]) for r in queries.compressed_vectors(spark, folder).collect()} == want
