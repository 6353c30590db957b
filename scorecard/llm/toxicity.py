"""Toxic texts by a subsequence string kernel, trained on labelled texts.

Two words are alike if they share subsequences of three characters, gaps allowed: ``id-iot`` and
``idiiot`` are close to ``idiot``. Each gap lowers the weight. Landmark words span the space of
the kernel (Nyström), and a support vector machine in it tells insults from other words. Only
texts are labelled, not words, so training and choosing the words that make a text toxic take
turns. A text scores as its two worst words do, as many a harmless word is like an insult by chance.

As the machine is linear in the kernel, its landmarks add up to one weight for each subsequence.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of each character that a subsequence skips, and how far it reaches.
DECAY, REACH = 0.6, 5
#: Characters of a word looked at together; longer words are taken in overlapping parts.
PART = 24
#: Words whose scores a worker remembers.
REMEMBERED = 1_000_000

#: Words below this score are all the same to a text.
FLOOR = -0.5
#: Sample texts of a class whose words with the least hashes, so many, are the same count once.
KEY = 2

OFFSETS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
#: Three or more characters that stand alone, as in ``i d i o t``.
SPACED = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return text.split() + ["".join(m.split()) for m in SPACED.findall(text)]


def _characters(words: list[str]) -> np.ndarray:
    """A row of codes for each word, after a mark for its start; -1 is behind its end."""
    codes = np.full((len(words), PART + 1), -1, np.int64)
    codes[:, 0] = 0
    for row, w in zip(codes, words):
        row[1 : len(w) + 1] = [1 + ord(c) % 63 for c in w]
    return codes


def _subsequences(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Codes of subsequences and their weights, an array of words at a time; each word has length one."""
    codes = _characters(words)
    long = (codes >= 0).sum(axis=1)
    norm = np.sqrt(sum(np.maximum(0, long - b) * DECAY ** (2 * (b - 2)) for _, b in OFFSETS))
    norm[norm == 0] = 1
    for a, b in OFFSETS:
        for at in range(min(PART + 1, int(long.max(initial=0))) - b):
            there = codes[:, at + b] >= 0
            code = (codes[:, at] * 64 + codes[:, at + a]) * 64 + codes[:, at + b]
            yield np.where(there, code, 0), np.where(there, DECAY ** (b - 2) / norm, 0.0)


def _parts(word: str) -> list[str]:
    word = EDGES.sub("", word)
    return [word[i : i + PART] for i in range(0, max(1, len(word) - PART // 2), PART // 2)]


@dataclass
class Model:
    """Weights by subsequence, and the cut between clean and toxic."""

    weights: np.ndarray
    bias: float
    cut: float
    slope: float

    def of_words(self, words: list[str]) -> np.ndarray:
        parts = [_parts(w) for w in words]
        flat = list(chain.from_iterable(parts))
        score = np.full(len(flat), self.bias)
        for start in range(0, len(flat), 4096):
            for code, weight in _subsequences(flat[start : start + 4096]):
                score[start : start + 4096] += weight * self.weights[code]
        return np.maximum.reduceat(score, np.cumsum([0, *map(len, parts[:-1])])) if parts else score

    def of_text(self, words: Iterable[float]) -> float:
        """The score of a text from those of its words: one word counts once, in whatever marks it stands."""
        distinct = set(words)
        worst = max(distinct)
        return worst + max(FLOOR, max(distinct - {worst}, default=FLOOR))

    def chance(self, score: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (score - self.cut), -30, 30))))


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(30):
        weighted = x[active] * cost[active, None]
        w = np.linalg.solve(weighted.T @ x[active] + np.eye(len(w)), weighted.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _telling(bags: list[set[str]], odds: dict[str, float], n: int) -> list[str]:
    """Words with high odds that together are in many bags: each counts less the more of its words
    are chosen, so that rarer groups of insults get their share."""
    inside: dict[str, list[int]] = {}
    for i, bag in enumerate(bags):
        for w in bag:
            if odds.get(w, 0) > 2:
                inside.setdefault(w, []).append(i)
    words, share, chosen = sorted(inside), np.ones(len(bags)), []
    while words and len(chosen) < n:
        best = max(words, key=lambda w: (odds[w] * share[inside[w]].sum(), w))
        words.remove(best)
        chosen.append(best)
        share[inside[best]] *= 0.7
    return chosen


def fit(texts: list[str | None], toxic: list[int], landmarks: int = 160, rounds: int = 2) -> Model:
    """Train on a bounded sample of texts; without both kinds of them, nothing is toxic."""
    bags = [{p for w in words_of(t) for p in _parts(w) if len(p) > 2} for t in texts]
    # Of copies and near copies one is kept, or all their words would look like insults.
    seen, kept = set(), []
    for b, t in zip(bags, toxic):
        key = (t, *sorted(b, key=lambda w: zlib.crc32(w.encode()))[:KEY])
        if b and key not in seen:
            seen.add(key)
            kept.append((b, t))
    bags, toxic = [b for b, _ in kept], [t for _, t in kept]
    bad = [b for b, t in zip(bags, toxic) if t and b]
    good = [b for b, t in zip(bags, toxic) if not t and b]
    if not bad or not good:
        return Model(np.zeros(64**3), 0.0, 1.0, 10.0)
    in_bad, in_good = Counter(chain.from_iterable(bad)), Counter(chain.from_iterable(good))
    odds = {w: np.log((n / len(bad) + 1e-4) / (in_good[w] / len(good) + 1e-4)) for w, n in in_bad.items() if n > 2}
    usual = sorted(in_good, key=lambda w: (-in_good[w], w))
    marks = _telling(bad, odds, landmarks // 2) or [max(odds or in_bad, key=lambda w: (odds.get(w, 0), w))]
    harmless = [w for w in usual if odds.get(w, 0) < 1]
    starts = {w[:4] for w in marks}
    marks += harmless[: landmarks // 2]
    known = set(marks)
    marks += [w for w in harmless if w[:4] in starts and w not in known][: landmarks // 2]  # those that are most alike

    flat = np.zeros((len(marks), 64**3), np.float32)
    for code, weight in _subsequences(marks):
        np.add.at(flat, (np.arange(len(marks)), code), weight)
    used = np.flatnonzero(flat.any(axis=0))
    place = np.zeros(64**3, np.int64)
    place[used] = np.arange(1, len(used) + 1)
    by_code = np.vstack([np.zeros(len(marks), np.float32), flat[:, used].T])
    del flat
    values, vectors = np.linalg.eigh((by_code.T @ by_code).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))  # landmarks that are nearly alike add nothing

    def features(words: list[str]) -> np.ndarray:
        near = np.zeros((len(words), len(marks)), np.float32)
        for code, weight in _subsequences(words):
            near += by_code[place[code]] * weight[:, None].astype(np.float32)
        return np.hstack([near @ root, np.ones((len(words), 1))])

    witness = [max((w for w in b if w in odds), key=lambda w: (odds[w], w), default=None) for b in bad]
    witness = [w for w in witness if w is not None and odds[w] > 2] or marks[:1]
    against = set(usual[:3000]) | {min(b) for b in good} | {max(b, key=len) for b in good}
    # Words that stand in toxic texts too often for chance are insults, also where a text has several.
    usual_share = len(bad) / (len(bad) + len(good))
    surprise = {w: in_bad[w] * np.log(in_bad[w] / (in_bad[w] + in_good[w]) / usual_share) for w in odds}
    telling = {w: in_bad[w] for w in odds if odds[w] > 2 and surprise[w] > 9}
    for _ in range(rounds):
        against -= telling.keys()
        counts = Counter(witness) | Counter(telling)
        words = [*counts, *sorted(against)]
        x = features(words)
        y = np.where(np.arange(len(words)) < len(counts), 1.0, -1.0)
        cost = np.array([1 + np.log(counts[w]) for w in counts] + [1.0] * len(against)) * 3
        w = _machine(x, y, cost)
        model = Model(np.zeros(64**3), float(w[-1]), 0.0, 4.0)
        model.weights[used] = by_code[1:] @ (root @ w[:-1])
        every = sorted(in_bad.keys() | in_good.keys())
        score = dict(zip(every, model.of_words(every)))
        witness = [max(b, key=lambda v: (score[v], v)) for b in bad]
        witness = [v for v in witness if score[v] > -0.5 and in_good[v] <= 0.01 * len(good)] or witness
        against |= {max(b, key=lambda v: (score[v], v)) for b in good}
    best = np.array([model.of_text(score[v] for v in b) for b in bad + good])
    is_bad = np.arange(len(best)) < len(bad)
    order = np.argsort(best)
    # The share of toxic texts missed counts as much as that of clean texts taken for toxic.
    wrong = max(1.0, len(good) / len(bad)) * np.append(0, np.cumsum(is_bad[order])) + np.append(0, np.cumsum(~is_bad[order][::-1]))[::-1]
    edges = np.concatenate([[best.min() - 1], best[order], [best.max() + 1]])
    gap = np.where(wrong == wrong.min(), np.diff(edges), -1)
    at = int(np.argmax(gap))
    model.cut = float((edges[at] + edges[at + 1]) / 2)
    return model


def train(docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 3000, most_chars: int = 20_000) -> Model:
    """Train on at most ``per_class`` labelled texts of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Rows where ``held_out`` is true (it may refer to
    ``doc_id``), the label is null, or the text has over ``most_chars`` characters aren't used.
    """
    usable = labels.where(~held_out).select("doc_id", "toxic").dropna().distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [usable.where(F.col("toxic") == t).orderBy(*order).limit(per_class) for t in (0, 1)]
    sample = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= most_chars)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # 2 x per_class rows at most
        .orderBy(*order, "toxic", "text")
        .limit(2 * per_class)
        .toPandas()
    )
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def add_scores(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add how toxic each whole text is, from 0 to 1; null, empty and wordless texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, float] = {}

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        model, out = shared.value, []
        for start in range(0, len(texts), 256):
            found = [words_of(t) for t in texts.iloc[start : start + 256]]
            new = set().union(*found)
            if len(known) + len(new) > REMEMBERED:
                known.clear()
            new = [w for w in new if w not in known]
            known.update(zip(new, model.of_words(new).tolist()))
            out += [model.chance(model.of_text(map(known.__getitem__, words))) if words else 0.0 for words in found]
        return pd.Series(out, dtype="float64")

    return docs.withColumn(into, of(F.col(text)))
