"""Spelling variants, host rules and the filter audit against plain loops over small made-up texts."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from snapmetrics.llm import filter_audit, host_rules, spelling
from tests.llm.test_exact import ODD_TEXTS, made_up

WORD = re.compile("[^\x20\x09-\x0d]+")


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_by_pairs(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in close.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(close[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture
def cramped(monkeypatch):
    """Cells of a few words, so that the space of each length is cut."""
    monkeypatch.setattr(spelling, "CELL", 10)


@pytest.mark.parametrize("cut", [False, True])
def test_spelling_groups_equal_a_search_over_all_pairs(spark, request, cut):
    if cut:
        request.getfixturevalue("cramped")
    words = ["".join(made_up(4 + i % 5, "abé", i)) for i in range(400)] + ["House", "ÉCOLE", "école", "x" * 300, "x" * 299]
    texts = [" ".join(made_up(300, words[: 40 + 20 * i], i)) for i in range(20)] + ["house hous houses mouse " * 3, "x" * 300 + " " + "x" * 299] + ODD_TEXTS
    texts += ["x" * 300 + " " + "x" * 299 + "\n" + "x" * 300] * 4
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_groups(docs.repartition(3)).collect()}
    want = spelling_by_pairs(texts)
    assert got == want and any(f and f != r for f, r, *_ in want.values())


def test_no_texts_have_no_spellings(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_groups(empty).count() == 0


def rule_texts():
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(made_up(n, words, n)) for n in range(0, 400, 7)] + ["a b c d\n" * 40, "a b c\n\n a b c\n a b c", "# $x | <b>\tü ☃\r\n# $x | <b>\tü ☃\r\n"]
    return texts + ODD_TEXTS


def test_rule_measures_equal_plain_counts(spark):
    texts = rule_texts()
    docs = spark.createDataFrame([(i, t, f"host{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, failed string")
    rows = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        t = t or ""
        words = WORD.findall(t)
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {j + k for j, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in t.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), sum(line in lines[:j] for j, line in enumerate(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == want
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_a_host_goes_for_many_failures_but_not_for_few_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    hosts = {"clean": [good] * 60, "mixed": [good] * 45 + [bad] * 15, "bad": [good] * 5 + [bad] * 95, "tiny": [good, bad], "other": [good] * 55 + [bad] * 5}
    rows = [(None, t, h) for h, texts in hosts.items() for t in texts] + [(None, good, None), (None, bad, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter((r.host_failure_rate is None, r.kept) for r in host_rules.judge(docs).collect())
    assert kept[(False, True)] == 60 + 45 + 1 + 55 and kept[(True, True)] == 1 and kept[(True, False)] == 1
    rates = {r.host: r.failure_rate for r in host_rules.host_rates(docs.select(docs.source.alias("host"), (docs.text == bad).alias("failed"))).collect()}
    assert rates["clean"] > 0 and 0.5 < rates["bad"] < 0.95 and rates["tiny"] < 0.5
    assert host_rules.judge(docs.limit(0)).count() == 0


def audit_by_loops(docs, labels):
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    out = {}
    fails = []
    for key, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        f = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
        f += "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * any(k < key and (t or "") == text for k, t, _ in docs)
        fails.append((key, part or "", set(f)))
    for part in {p for _, p, _ in fails}:
        total = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = [(k, f) for k, p, f in fails if p == part]
            for step, own in enumerate(order, 1):
                gone = [k for k, f in left if own in f]
                left = [(k, f) for k, f in left if own not in f]
                total[own] += len(gone)
                every = [f for _, p, f in fails if p == part and own in f]
                out[part, order, step] = [len(left), len(gone), len(every) - len(gone), sum(len(f) == 1 for f in every), len(good & set(gone)), len(toxic & set(gone))]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_running_the_filters_in_every_order(spark):
    texts = rule_texts() + [" ".join(f"Word{i}" for i in range(250)), " ".join(f"word{i}" for i in range(250)) + " #"] * 3 + [" ".join(f"word{i}" for i in range(250))] * 2
    docs = [(i * 3, t, ("a", "b", "", None)[i % 4]) for i, t in enumerate(texts)]
    labels = [(i * 3, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)] + [(3, None, None), (99_999, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, docs long, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(frame.repartition(5), marks).collect()}
    assert got == audit_by_loops(docs, labels)


def test_filter_audit_of_repeated_and_missing_keys(spark):
    text = " ".join(f"word{i}" for i in range(250))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "a"), (None, text, "a")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, marks).where("filter_order = 'ABCDE' and step = 5").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(2, 2, 0)]
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
