"""Merkle manifest, spelling variants and secret scans against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainops.llm import merkle, secrets, spelling


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root of a tree, and each leaf's siblings as (before, after) from the leaf upwards."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            run = nodes[first:first + 16]
            paths[i].append(("".join(run[:place - first]), "".join(run[place - first + 1:])))
            at[i] = place // 16
        nodes = [_sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _manifest(rows):
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, tops = _tree([trees[g][0] for g in names])
    return sorted((leaf, trees[g][0], root, path + top) for g, top in zip(names, tops, strict=True) for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True))


def test_manifest_equals_plain_trees(spark):
    # One large group, groups whose last run has a single node, a single row, a null group and null and repeated keys.
    rows = [("big", i) for i in range(4100)] + [("17", i) for i in range(17)] + [("257", i) for i in range(257)] + [(None, 1), (None, 2), ("", 5), ("é", None), ("é", None), ("é", 3), ("Z", 1)]
    rows = [(g, k, _sha(f"{g}{k}")) for g, k in rows]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "name string, id long, leaf string").withColumns({"root": F.lit("old"), "place": F.lit(7), "tree": F.lit("x")})
    found = merkle.merkle_manifest(table, "name", ["id"], "leaf").withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    got = sorted((r.leaf, r.subroot, r.root, [(p.before.hex(), p.after.hex()) for p in r.path]) for r in found)
    assert got == _manifest(rows)
    assert all(r.folded == r.root and r.place == 7 and r.tree == "x" for r in found)


def test_manifest_of_few_rows(spark):
    table = spark.createDataFrame([("a", 1, _sha("x"))], "name string, id long, leaf string")
    row = merkle.merkle_manifest(table, "name", ["id"], "leaf").first()
    assert (row.root, row.subroot, row.path) == (_sha("x"), _sha("x"), [])
    assert merkle.merkle_manifest(table.limit(0), "name", ["id"], "leaf").count() == 0


def test_record_hashes_tell_records_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "-", "a"), (11, "", "a"), (1, "1:", "a"), (1, "é", ""), (1, "", "é")]
    found = spark.createDataFrame(rows, "a int, b string, c string").select(merkle.record_hash(F.col("a"), F.col("b"), F.col("c")).alias("h")).collect()
    want = ["".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row) for row in rows]
    assert [r.h for r in found] == list(map(_sha, want)) and len({r.h for r in found}) == len(rows)


def _variants(texts, shortest=6, least=5, times=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= shortest and k >= least}
    letters, near, form = sorted({c for w in n for c in w}), {}, {}
    for w in n:
        edits = {w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = sorted((e for e in edits if e in n and e != w and abs(len(e) - len(w)) < 2), key=lambda e: (-n[e], e))
        form[w] = near[w][0] if near[w] and n[near[w][0]] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants_equal_all_edits(spark):
    draw = random.Random(2)
    # Words made up for this test: chains of forms, ties, repeated letters, capitals and accents.
    counts = {"planting": 700, "plantin": 130, "plntin": 25, "plantim": 130, "plentim": 5, "aaaaaa": 50, "aaaaaaa": 9, "éclaireé": 60, "éclairee": 8, "Éclaireé": 7, "abcdef": 4, "zzz": 90, "x" * 3000: 30, "x" * 2999 + "y": 5}
    words = [w.upper() if w.isascii() and draw.random() < 0.1 else w for w, k in counts.items() for _ in range(k)]
    draw.shuffle(words)
    texts = [draw.choice([" ", "-", "1", "\n", "中"]).join(words[i:i + 9]) for i in range(0, len(words), 9)] + [None, "", "7"]
    docs = spark.createDataFrame([(t, 0, "n") for t in texts], "text string, n int, word string")
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == _variants(texts)
    assert ("plntin", "plantin", "planting", 25, 1, 130) in found
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_full_filters_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 3)  # so that nearly every edit passes them
    texts = ["planting plantin planing parting panting "] * 5 + ["planting "] * 30
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == _variants(texts)


def test_long_texts_are_cut_between_words():
    text = "ab cdé1" * 50 + "x" * 90 + " y"
    assert [w for part in spelling.runs(text, 7) for w in part] == re.findall("[A-Za-zÀ-ÿ]+", text)


def _python_spans(text, rules):
    found = []
    for rank, rule in enumerate(rules):
        found += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "") if len(m[rule.part]) >= rule.least]
    return sorted(found)


# Credentials made up for this test.
SECRETS = [
    None, "", "no secret here", "password: hunter22", "PassWord = 'hunter22'; toKEN:abcdefg", 'api_key="a" apikey: "abcdef"', "token: token = abcdef12", "token=token=abcdefgh",
    "é中𝄞 AKIA" + "A1B2" * 5 + " AKIAshort AKIA" + "Z" * 15, "x" + "0123456789abcdef" * 3 + "G" + "ab" * 12 + "-" + "a" * 23, "-----BEGIN RSA PRIVATE KEY-----\nsecret: 𝄞", "ghp_" + "a1B2" * 10,
    "xoxb-1234567890-abc https://user:word@host/", "eyJhbGciOiJ9.eyJzdWIiOiIxIn0.abc_-9", "secret token = Key: abcdefgh", "\n".join(["secret = abcdef"] * 1500),
]


def test_secrets_equal_plain_search(spark):
    rules = secrets.BASE_RULES + secrets.TOKEN_RULES
    rows = [(i, t, "x") for i, t in enumerate(SECRETS)] + [(None, "token: abcdef", "x"), (None, "nothing", "x"), (3, "same id, no match", "x"), (3, "password: hunter22", "x")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, kinds string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in found), key=key) == sorted(((i, _python_spans(t, rules)) for i, t, _ in rows), key=key)
    assert {s.kind for r in found for s in r.spans} == {r.kind for r in rules}


@pytest.mark.parametrize("rule", secrets.BASE_RULES + secrets.TOKEN_RULES, ids=lambda r: r.kind)
def test_every_match_holds_its_trigrams(rule):
    query = secrets.trigram_query(rule.pattern)
    for text in filter(None, SECRETS):
        for match in re.finditer(rule.pattern, text):
            held = {match[0].lower()[i:i + 3] for i in range(len(match[0]) - 2)}
            assert not query or any(clause <= held for clause in query)


def test_trigram_queries():
    sets = lambda *clauses: [frozenset(c.split()) for c in clauses]
    assert secrets.trigram_query("abc(de|f)?g+h") == sets("abc bcd cde deg", "abc bcf cfg", "abc bcg")
    assert secrets.trigram_query("ABCD.*xyz") == sets("abc bcd xyz")
    assert secrets.trigram_query("[0-9]{9}") == secrets.trigram_query("ab|cdef") == []


def test_word_filters_know_every_word(spark):
    words = ["planting", "éclair", "aaaaaa"]
    filters = spelling.bloom_filters(spark.createDataFrame([(w,) for w in words], "word string"))
    for word in words:
        letters = np.frombuffer(word.encode("latin-1"), np.uint8)[None]
        block, bits = spelling._bits(np.bitwise_xor.reduce(spelling._keys(np.arange(len(word)), letters), axis=1), len(filters[len(word)]))
        assert filters[len(word)][block] & bits == bits
