"""The queries over a folder of documents and pages, against plain versions of what they return."""

import os
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from scorecard.llm import queries

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def digest(text):
    return sha256(text.encode()).hexdigest()


def words(text):
    return [w for w in re.split(SPACE, text) if w]


def shingles(text, size):
    w = words(text)
    return [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_documents_with_secrets(spark, folder, texts):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for r in queries.documents_with_secrets(spark, folder).collect():
        spans = []
        for i, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            found = [m.span() for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(found)
            spans += [(start, i, f"{kind}:{start}:{end}") for start, end in found]
        assert r.base_sha256 == digest(",".join(s[2] for s in sorted(spans)))


def test_fingerprints_of_near_duplicates(spark, folder, texts):
    for r in queries.near_duplicate_documents(spark, folder).collect():
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles(lower(texts[r.doc_id]), 3)], np.uint64)
        votes = [int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)]
        assert int(r.fingerprint, 16) == sum(1 << bit for bit, n in enumerate(votes) if 2 * n > len(hashes))


def test_document_fingerprints(spark, folder, texts):
    ids, errors, same = list(texts), [], defaultdict(set)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    for r in queries.document_fingerprints(spark, folder).collect():
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        end = len(text) // 4
        edited = text[: len(text) - end] + after[:end]
        assert (r.n_chars, r.edited_sha256) == (len(text), digest(edited))
        same[text].add(r.fingerprint)
        own = set(shingles(text.lower(), 5))
        for near, other in ((r.near_edited, edited), (r.near_next, after)):
            assert 0 <= near <= 1
            if own:
                errors.append(abs(near - len(own & set(shingles(other.lower(), 5))) / len(own)))
    assert all(len(f) == 1 for f in same.values())
    assert np.mean(errors) < 0.03


def test_documents_without_repeats(spark, folder, texts):
    first, want = {}, {}
    for i, text in texts.items():
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert {r[0]: tuple(r[1:4]) for r in queries.documents_without_repeats(spark, folder).collect()} == want


def test_url_verdicts(spark, folder):
    urls = dict(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect())
    for r in queries.url_verdicts(spark, folder).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r.page_id] or "").partition("://")[2], re.S).groups()
        host = lower(host)
        assert (r.host, r.path) == (host, path)
        fits = [rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        if fits:
            best = max(fits, key=lambda rule: (len(rule[0]), len(rule[1])))
            assert (r.rule, r.verdict) == (best[0] + best[1], best[2])
        else:
            assert r.rule is None
