"""Secrets in texts, found by rules through an inverted index of trigrams.

Each rule is a regular expression.  From it follows which trigrams (of lower-case text) a
match must hold: a choice of sets, of which one must be there whole.  The index has a row
for each document and trigram that rules ask for.  A rule's candidates are the documents
in which the postings of all trigrams of a set meet; only they are searched for it.  A
rule from which no trigram follows, such as a run of digits, searches all texts.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str  #: with the same meaning in Python, which derives trigrams, and Java, which searches
    part: int = 0  #: the group that must have at least
    least: int = 0  #: so many characters; a shorter match is dropped, and the search goes on behind it


#: Assignments of credentials, access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Key files and tokens with a well-known form.
TOKEN_RULES = (
    Rule("private_key", "-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
)
#: Strings that a part of a pattern may stand for are listed up to so many; a clause has at most 63 trigrams.
_MOST_STRINGS, _MOST_TRIGRAMS = 64, 63
_BLOCK = 512
_SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def _segments(pattern) -> list[set[str] | None]:
    """Parts of a parsed pattern in order: all strings that a part may be, or None if they can't be listed."""
    out: list[set[str] | None] = []
    for code, value in pattern:
        if code is op.LITERAL:
            out.append({chr(value).lower()})
        elif code is op.IN and all(kind is op.LITERAL for kind, _ in value):
            out.append({chr(char).lower() for _, char in value})
        elif code is op.SUBPATTERN:
            out += _segments(value[3])
        elif code is op.BRANCH:
            ways = [_joined(_segments(way)) for way in value[1]]
            out.append(set().union(*(way[0] for way in ways)) if all(len(way) == 1 and way[0] is not None for way in ways) else None)
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            low, high, inner = value
            once = _joined(_segments(inner))
            if (low, high) == (0, 1) and len(once) == 1 and once[0] is not None:
                out.append(once[0] | {""})
            else:
                out += [*once, None] if low else [None]
        elif code is not op.AT:
            out.append(None)
    return out


def _joined(parts: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring lists of strings as one, as long as it stays short."""
    out: list[set[str] | None] = [{""}]
    for part in parts:
        if part is not None and out[-1] is not None and len(out[-1]) * len(part) <= _MOST_STRINGS:
            out[-1] = {a + b for a in out[-1] for b in part}
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds whole; empty if none follow."""
    clauses = {frozenset()}
    for part in _joined(_segments(parser.parse(pattern))):
        if part is not None and all(len(s) > 2 for s in part):
            found = {frozenset([s[i:i + 3] for i in range(len(s) - 2)][:_MOST_TRIGRAMS]) for s in part}
            both = {a | b for a, b in product(clauses, found)}
            if len(both) <= _MOST_STRINGS and all(len(c) <= _MOST_TRIGRAMS for c in both):
                clauses = {c for c in both if not any(other < c for other in both)}
    return sorted(clauses, key=sorted) if frozenset() not in clauses else []


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``doc_id, trigram``: which texts hold which of the trigrams, in any case."""
    held = _once(F.lower("text"), lambda low: F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), t) for t in trigrams))))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: the documents in which all postings of one of a kind's trigram sets meet."""
    asked: dict[str, list[Column]] = {}
    for kind, clauses in queries.items():
        for number, clause in enumerate(clauses):
            for bit, trigram in enumerate(sorted(clause)):
                term = (F.lit(kind).alias("kind"), F.lit(number).alias("clause"), F.lit(1 << bit).cast("long").alias("bit"), F.lit((1 << len(clause)) - 1).cast("long").alias("all"))
                asked.setdefault(trigram, []).append(F.struct(*term))
    terms = F.create_map(*(c for trigram, found in asked.items() for c in (F.lit(trigram), F.array(*found))))
    met = index.select("doc_id", F.inline(F.element_at(terms, F.col("trigram")))).groupBy("doc_id", "kind", "clause", "all").agg(F.bit_or("bit").alias("bits"))
    return met.where(F.col("bits") == F.col("all")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _sums_before(values: Column) -> Column:
    """The sum of the numbers before each place of an array; in blocks, so that long arrays don't cost their square."""
    def add_up(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))
    starts = add_up(F.transform(blocks, lambda part: F.aggregate(part, zero, lambda a, b: a + b)), zero)
    return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda part, start: F.slice(add_up(part, start), 1, F.size(part))))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule matches: what stands between the matches tells where they begin."""
    length = lambda s: F.char_length(s).cast("long")
    fits = lambda s: F.char_length(F.regexp_extract(s, rule.pattern, rule.part)) >= rule.least

    def placed(matches: Column) -> Column:
        """Each match with its gap's end as start: behind its gap, and all gaps and matches before it."""
        gaps = F.transform(F.split(text, rule.pattern, -1), length)
        steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), F.coalesce(length(match), F.lit(0)).alias("size"), fits(match).alias("fits")))
        return _once(steps, lambda steps: F.zip_with(_sums_before(F.transform(steps, lambda s: s["gap"] + s["size"])), steps, lambda before, s: F.struct(
            (before + s["gap"]).alias("start"), F.lit(rank).alias("rank"), (before + s["gap"] + s["size"]).alias("end"), F.when(s["fits"], rule.kind).alias("kind"))))

    found = F.filter(_once(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed), lambda span: span["kind"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """``doc_id, spans`` of every row: each secret's ``start``, ``end`` (in code points, the end outside) and ``kind``.

    Whole texts are searched, null ones as empty.  Matches of one rule don't overlap,
    those of different rules may.  Spans come by start, then in the order of the rules,
    whose place is a span's ``rank``.  Rows with the same or no ``doc_id`` are searched
    each on its own.  Other columns aren't read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        index = trigram_index(docs, sorted({t for query in queries.values() for clause in query for t in clause}))
        found = candidates(index, queries).withColumnRenamed("doc_id", "candidate")
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left").drop("candidate")
    spans = []
    for rank, rule in enumerate(rules):
        own = _spans(F.col("text"), rule, rank)
        spans.append(F.when(F.array_contains("kinds", rule.kind), own).otherwise(F.array().cast(_SPANS)) if rule.kind in queries else own)
    return docs.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))
