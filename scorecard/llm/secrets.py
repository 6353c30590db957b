"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams: any text it matches has all
trigrams of at least one clause. Postings list the documents of each such trigram by blocks;
a clause's candidates are in all of its postings. Only these are searched with the expression.
Rules that can match without any fixed trigram are searched for everywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of a posting at most, as each block of postings covers so many ids.
BLOCK = 4096
#: Between two pieces of a literal that may be apart.
GAP = "\0"
#: Literals that one expression is expanded into at most; beyond it, a part counts as a gap.
LITERALS = 64
#: Matches that are placed together.
RUN = 256


@dataclass(frozen=True)
class Rule:
    """What to look for: group ``group`` of a match must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials in assignments, cloud access keys, long hexadecimal strings; then further kinds of tokens.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
]


def _literals(pattern: str) -> set[str]:
    """The literals that a match may consist of, for the syntax that rules use; the rest is a gap."""
    branches, at = [{""}], 0

    def closing(start: int) -> int:
        depth, i = 0, start
        while True:
            i += 2 if pattern[i] == "\\" else 1
            depth += {"(": 1, ")": -1}.get(pattern[i], 0) if pattern[i - 1] != "\\" else 0
            if pattern[i] == ")" and depth < 0:
                return i

    while at < len(pattern):
        c = pattern[at]
        if c == "|":
            branches.append({""})
            at += 1
            continue
        if c == "(":
            end = closing(at)
            part = _literals(re.sub(r"^\?(:|<\w+>)", "", pattern[at + 1 : end]))
        elif c == "[":
            end = pattern.index("]", at + 2)
            inside = pattern[at + 1 : end]
            part = set(inside) if inside.isalnum() and len(inside) < 8 else {GAP}
        elif c == "\\":
            end = at + 1
            code = re.match(r"x([0-9A-Fa-f]{2})", pattern[end:])
            part = {chr(int(code[1], 16))} if code else {GAP if pattern[end].isalnum() else pattern[end]}
            end += 2 if code else 0
        else:
            end, part = at, {GAP if c in ".^$" else c}
        at = end + 1
        if times := re.match(r"[*?+]|\{\d+(,\d*)?\}", pattern[at:]):
            part = part | {""} if times[0] == "?" else {GAP}
            at += times.end()
        joined = {a + b for a, b in product(branches[-1], part)}
        branches[-1] = joined if len(joined) <= LITERALS else {a + GAP for a in branches[-1]}
    return set().union(*branches)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of which one holds in every text that matches, in lower case; none: any text may."""
    pieces = [s.lower().split(GAP) for s in _literals(pattern.removeprefix("(?i)"))]
    clauses = {frozenset(p[i : i + 3] for p in ps for i in range(len(p) - 2)) for ps in pieces}
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start and end of each match that is long enough, in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    told = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # The text between matches and the matches take turns, so their lengths add up to places.
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("skip"),
        F.transform(found, F.length).alias("length"),
        F.transform(told, F.length).alias("told"),
    )
    span = "array<struct<start:int,kind_order:int,end:int>>"

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + s["skip"]
        end = begin + F.coalesce(s["length"], F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"))
        fits = F.coalesce(s["told"] >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(one))).otherwise(done["spans"]).alias("spans"))

    def moved(s: Column, by: Column) -> Column:
        return F.struct((s["start"] + by).alias("start"), s["kind_order"].alias("kind_order"), (s["end"] + by).alias("end"))

    def join_run(done: Column, run: Column) -> Column:
        spans = F.transform(run["spans"], lambda s: moved(s, done["at"]))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["spans"], F.array(spans)).alias("spans"))

    def places(steps: Column) -> Column:
        # Adding to a list copies it, so matches are placed within short runs, and then the runs.
        starts = F.sequence(F.lit(1), F.size(steps), F.lit(RUN))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
        runs = F.transform(starts, lambda i: F.aggregate(F.slice(steps, i, RUN), empty, step))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        return F.aggregate(runs, none, join_run, lambda done: F.flatten(done["spans"]))

    # The steps are the one element of a list, so that they are computed once and not for each run.
    spans = F.get(F.transform(F.array(steps), places), F.lit(0))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(span))


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]], id_: str, text: str) -> DataFrame:
    """The ``id`` of the documents that may match, and the ``kinds`` of their rules."""
    trigrams = sorted(set().union(*(clause for clauses in queries.values() for clause in clauses)))
    small = F.lower(text)
    present = F.filter(F.array(*[F.when(F.contains(small, F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)]), F.isnotnull)
    postings = (
        docs.where(F.col(id_).isNotNull())
        .select(F.col(id_).alias("id"), F.explode(present).alias("trigram"))
        .groupBy(F.expr(f"floor(id / {BLOCK})").alias("block"))
        .agg(*[F.collect_set(F.when(F.col("trigram") == i, F.col("id"))).alias(f"t{i}") for i in range(len(trigrams))])
    )
    number = {t: i for i, t in enumerate(trigrams)}

    def any_clause(clauses: list[frozenset[str]]) -> Column:
        each = [reduce(F.array_intersect, [F.col(f"t{number[t]}") for t in sorted(c)]) for c in clauses]
        return reduce(F.array_union, each)

    def hits(kind: str, clauses: list[frozenset[str]]) -> Column:
        return F.transform(any_clause(clauses), lambda i: F.struct(i.alias("id"), F.lit(kind).alias("kind")))

    found = postings.select(F.explode(F.concat(*[hits(*q) for q in queries.items()])).alias("hit"))
    return found.groupBy("hit.id").agg(F.collect_set("hit.kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive, in code points) of every match in each text.

    Matches are the leftmost that don't overlap, rule by rule; those that are too short are
    dropped afterwards. They are in the order of their start, then of ``rules``. Null and empty
    texts have none. Rows without an id aren't in the index and are searched for every rule;
    rows that share an id are each searched if one of them is a candidate. A column named
    ``secrets`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {k: clauses for k, clauses in queries.items() if clauses}
    docs = docs.drop("secrets", "_kinds")
    if indexed:
        hits = candidates(docs, indexed, id_, text).select(F.col("id").alias(id_), F.col("kinds").alias("_kinds"))
        docs = docs.join(hits, id_, "left")
    else:
        docs = docs.withColumn("_kinds", F.array().cast("array<string>"))
    body, none = F.coalesce(F.col(text), F.lit("")), F.array().cast("array<struct<start:int,kind_order:int,end:int>>")
    parts = []
    for i, r in enumerate(rules):
        wanted = F.coalesce(F.array_contains("_kinds", r.kind), F.lit(False)) | F.col(id_).isNull()
        parts.append(F.when(wanted, _spans(body, r, i)).otherwise(none) if r.kind in indexed else _spans(body, r, i))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    ordered = F.transform(
        F.array_sort(F.concat(*parts)),
        lambda s: F.struct(F.get(kinds, s["kind_order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return docs.withColumn("secrets", ordered).drop("_kinds")
