"""Results of the text operators against brute force on small made-up texts."""

import hashlib
import re
import tracemalloc
from itertools import combinations
from urllib.parse import urlparse

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from snapmetrics.llm import components, fingerprints, line_dedup, phrase_index, sampled_pieces, shards, shingle_join, token_counts, url_filter
from snapmetrics.llm.jobs import piece_model

WORDS = [f"w{i}" for i in range(400)]


def made_up(count, words, seed):
    """Invented texts: a deterministic sequence of made-up words."""
    state, out = seed, []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(words[(state >> 8) % len(words)])
    return out


ODD_TEXTS = [None, "", " ", "\n\n", "one", "ONE", "ünï ▁ cödé ☃", "x" * 3000, "a b c d e f g h i j", "a b c d e f g h i j"]


@pytest.fixture
def odd(spark):
    rows = [(i, t, "src", "row") for i, t in enumerate(ODD_TEXTS)] + [(None, "no key at all", None, None), (3, "\n\n", "src", "row")]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, shard string")


def test_pieces_decode_to_the_text_and_depend_on_the_key_only(spark, odd):
    model = piece_model()
    coded = odd.select("doc_id", "text", sampled_pieces.sample_pieces(odd.text, odd.doc_id, model).alias("p"))
    rows = coded.select("doc_id", "text", "p.*", sampled_pieces.decode_pieces(coded.p.piece_ids, model).alias("back")).collect()
    assert all(r.back == r.text and r.lossless == (None if r.text is None else True) for r in rows)
    one = spark.createDataFrame([(k, "the international weather report") for k in range(200)], "k long, t string")
    first = {r.k: r.p.piece_ids for r in one.select("k", sampled_pieces.sample_pieces(one.t, one.k, model).alias("p")).collect()}
    again = one.repartition(7).select("k", sampled_pieces.sample_pieces(one.t, one.k, model).alias("p")).collect()
    assert all(first[r.k] == r.p.piece_ids for r in again) and len(set(map(tuple, first.values()))) > 5


def test_piece_samples_follow_the_weights_of_all_segmentations():
    lattice = sampled_pieces.PieceSampler(piece_model(), 1.0)
    word = "▁other"
    weights = {}
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)), strict=True)]
            if all(p in lattice.weight for p in parts):
                weights[tuple(lattice.weight[p][0] for p in parts)] = 2.718281828459045 ** sum(lattice.weight[p][1] for p in parts)
    keys = [i * 7919 for i in range(20_000)]
    ids, ends = lattice.sample(["other"] * len(keys), keys)
    seen, start = {}, 0
    for end in ends.tolist():
        drawn = tuple(ids[start:end].tolist())
        seen[drawn] = seen.get(drawn, 0) + 1
        start = end
    total = sum(weights.values())
    assert seen.keys() <= weights.keys()
    assert all(abs(seen.get(k, 0) / len(keys) - w / total) < 0.015 for k, w in weights.items())


def test_long_texts_without_spaces_take_little_memory():
    lattice = sampled_pieces.PieceSampler(piece_model(), 1.0)
    text = "".join(made_up(20_000, "abcdefghij\n", 1))
    tracemalloc.start()
    ids, _ = lattice.sample([text], [1])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lattice.decode(ids.tolist()) == text
    assert peak < 2_000 * len(text)


def test_piece_counts_equal_greedy_matching(spark, odd):
    pieces = ["▁", "▁a", "▁ab", "abc", "b", "bcd", "c", "cde", "cd", "e", "ï"]
    known = set(pieces)

    def greedy(text):
        n = 0
        for word in (text or "").split():
            word = "▁" + word
            while word:
                size = next((k for k in range(len(word), 0, -1) if word[:k] in known), 0)
                n += 1 if size else len(word[0].encode())
                word = word[size or 1 :]
        return n

    letters = [("".join(made_up(9, "abcde", s)) + " " + "".join(made_up(5, "abcde", s + 99)),) for s in range(300)]
    rows = odd.select("text").union(spark.createDataFrame(letters, "text string"))
    for r in rows.select("text", token_counts.piece_counts(rows.text, pieces).alias("c")).collect():
        assert (r.c.n_words, r.c.n_pieces) == (len((r.text or "").split()), greedy(r.text))


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    urls = {
        "http://A.Example.org/es/5?x=/": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "https://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://x.com/de": ("x.com", "/de", None, "allow"),
        "http://bad.example.net/a#b": ("bad.example.net", "/a", None, "block"),
        "http://example.org?x": ("example.org", "", None, "allow"),
        "no scheme/org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in table.select("url", url_filter.url_verdicts(spark, table.url, rules, ["bad.example.net/"]).alias("v")).collect():
        assert tuple(r.v) == urls[r.url]


def test_digests_that_collide_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda x: len(x))
    found = url_filter.DigestList(url_filter.write_digests({"aa.org/": 1, "bb.org/": 0, "cc.org/": 2}, str(tmp_path)))
    assert found.verdicts([("bb.org", "/x"), ("aa.org", "/"), ("cc.org", "/"), ("dd.org", "/")]) == [("bb.org/", "allow"), ("aa.org/", "block"), (None, "block"), (None, "allow")]


def test_benchmark_words_against_brute_force(spark, odd):
    items = [(i, " ".join(made_up(n, WORDS[:30], i))) for i, n in enumerate((25, 12, 10, 4, 1))] + [(9, None), (10, "?!")]
    texts = [" ".join(made_up(40, WORDS, 50 + i)) for i in range(20)]
    for i in range(12):
        words = items[i % 5][1].split()
        texts[i] += "! " + ", ".join(words[i % 3 : i % 3 + 14]).upper() + ". " + " ".join(made_up(9, WORDS, i))
    docs = odd.select("doc_id", "text").where("doc_id is null or doc_id != 3").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = {r.doc_id: r for r in phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc in docs.collect():
        words, hit, names = split(doc.text), set(), set()
        for item, text in items:
            own = split(text)
            for start in range(max(1, len(own) - 9) if own else 0):
                window = own[start : start + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        r = found.pop(doc.doc_id)
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
    assert not found


def test_items_searched_in_parts_give_the_same_matches(spark):
    texts = [" ".join(made_up(60, WORDS[:80], i)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"{t} end") for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{i}", t[: 40 + 20 * i]) for i, t in enumerate(texts[:6])], "item_id string, text string")
    whole, parts = (phrase_index.phrase_matches(docs, items, words_at_once=n)[1].collect() for n in (1000, 40))
    assert sorted(whole) == sorted(parts) and {r.item_key for r in whole} == {f"i{i}" for i in range(6)}


def test_near_matches_stay_within_a_document(spark):
    item = made_up(10, WORDS, 3)
    texts = [" ".join(item[:2]), " ".join(item[2:4]), None, " ".join(made_up(30, ["other"], 1)), " ".join(reversed(item[:4]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = phrase_index.contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.n_near for r in found} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1}


def shingle_sets(texts, size):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    return sets


@pytest.mark.parametrize(("size", "percent", "few"), [(3, 90, 20), (5, 80, 20), (3, 90, 1), (5, 80, 1)])
def test_near_duplicates_against_all_pairs(spark, odd, monkeypatch, size, percent, few):
    monkeypatch.setattr(shingle_join, "FEW", few)
    monkeypatch.setattr(shingle_join, "LONG", 20 * few)
    texts = []
    for base in range(12):
        words = made_up(10 + 17 * base, WORDS, base)
        for copy in range(12):
            changed = list(words)
            for edit in range(copy // 2):
                changed[(edit * 31 + copy * 7) % len(changed)] = f"new{copy % 3}"
            texts.append(" ".join(changed[: len(changed) - copy % 2]))
    docs = odd.select("doc_id", "text").where("doc_id is null or doc_id != 3").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.where("doc_id is not null").collect()
    sets = shingle_sets([r.text for r in rows], size)
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root(i), root(j)))
            group[high] = low
    least = {}
    for i, r in enumerate(rows):
        least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    expected = {r.doc_id: (len(sets[i]), least[root(i)]) for i, r in enumerate(rows)}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs, size, percent).collect()}
    assert found.pop(None)[1] is None
    assert found == expected


def test_near_copies_of_texts_that_differ_in_case_and_white_space_only(spark):
    rows, expected = [], {}
    for group in range(0, 200, 10):
        words = made_up(40, WORDS, group)
        text = " ".join(words)
        variants = [" ".join([*words, "more"]), text.upper(), text.title(), text, "  ".join(words), "\n".join(words)]
        rows += [(group + i, t) for i, t in enumerate(variants)] + [(None, f" {text}")]
        expected |= {group + i: group for i in range(len(variants))}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = shingle_join.near_duplicate_groups(docs, 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert sorted(r.component_id for r in found if r.doc_id is None) == list(range(0, 200, 10))


def test_texts_of_one_repeated_word_have_equal_sets(spark):
    docs = spark.createDataFrame([(1, "ha ha ha"), (2, "ha ha ha ha"), (3, "ha ha")], "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs, 3, 90).collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3)}


def words_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines_against_all_pairs(spark, odd):
    lines = [" ".join(made_up(n, WORDS[:60], n)) for n in (3, 5, 7, 8, 9, 15, 16, 17, 31, 33)]
    texts = []
    for i in range(40):
        words = lines[i % 10].split()
        edit = (i * 13) % len(words)
        kinds = (words, [*words[:edit], "new", *words[edit + 1 :]], [*words[:edit], "more", *words[edit:]], words[:edit] + words[edit + 1 :])
        texts.append("\n".join([" ".join(kinds[i // 10]), " ".join(made_up(12, WORDS, i)), lines[(i * 3) % 10]]))
    docs = odd.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(texts)], odd.schema))
    rows = sorted({(r.doc_id is not None, r.doc_id or 0, r.text) for r in docs.collect() if r.text is not None})
    earlier, expected = [], {}
    for known, key, text in rows:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            near = any(line == e or min(len(words), len(e.split(" "))) >= 8 and words_apart(words, e.split(" ")) <= 1 for e in earlier)
            if not line.strip() or not near:
                kept.append(line)
                earlier.append(line)
        expected[key if known else None, text] = "\n".join(kept)
    result = line_dedup.without_repeated_lines(docs.withColumnRenamed("text", "body"), text="body")
    assert result.columns == ["doc_id", "body", "line", "shard", "lines_removed"] and result.count() == docs.count()
    joined = {r.doc_id: r for r in result.collect()}
    for (key, text), kept in expected.items():
        assert joined[key].body == kept, (key, text)
    assert joined[0].body is None


def test_repeated_lines_with_few_spaces(spark):
    long = ["未经许可不得转载本网站的任何内容", "All rights reserved.", "ห้ามคัดลอกโดยไม่ได้รับอนุญาต"]
    short = ["目录", "Contents", "* * *"]
    docs = spark.createDataFrame([(i, "\n".join([*long, f"{i}", *short])) for i in range(3)], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeated_lines(docs, least_chars=12).collect()}
    assert found == {0: [*long, "0", *short], 1: ["1", *short], 2: ["2", *short]}
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {0: "\n".join([*long, "0", *short]), 1: "1", 2: "2"}


def test_every_removed_line_is_near_one_that_stays(spark):
    words = made_up(12, WORDS, 5)
    chain = [" ".join([*(f"new{j}" for j in range(i)), *words[i:]]) for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect() if r.text}
    assert kept == {0, 2, 4, 6, 8}


@pytest.mark.parametrize("held", [2, 200_000])
def test_components_of_paths_stars_and_rings(spark, monkeypatch, held):
    monkeypatch.setattr(components, "HELD_NODES", held)
    path = [(i, i + 1) for i in range(100, 160)]
    ring = [(i, i + 7) for i in range(200, 270, 7)] + [(200, 270)]
    star = [(399, i) for i in range(300, 399)]
    edges = [*path, *ring, *star, (500, 500), (path[3])]
    for kind, name in (("long", int), ("string", str), ("binary", lambda x: str(x).encode())):
        table = spark.createDataFrame([(name(a), name(b)) for a, b in edges], f"a {kind}, b {kind}").repartition(5)
        found = {r.node if kind != "binary" else bytes(r.node): r.component if kind != "binary" else bytes(r.component) for r in components.connected_components(table).collect()}
        assert found == {name(x): name(first) for first, nodes in ((100, path), (200, ring), (300, star)) for edge in nodes for x in edge}


def test_shards_are_whole_gapless_and_grow_into_the_new_one(spark, odd):
    docs = odd.union(spark.range(100, 2100).selectExpr("id", "repeat('copy ', 20)", "'x'", "'y'"))
    placed = shards.shuffled_shards(docs, 8, bucket_bytes=4000)
    rows = placed.select("row.*", placed["shard"].alias("at"), "slot", shards.shard_of(placed.row.doc_id, 9).alias("grown")).collect()
    key = lambda r: (str(r.doc_id), str(r.text), str(r.line))
    assert sorted(map(key, rows)) == sorted(map(key, docs.collect()))
    for s in range(8):
        assert sorted(r.slot for r in rows if r["at"] == s) == list(range(sum(r["at"] == s for r in rows)))
    assert all(r.grown in (r["at"], 8) for r in rows) and 150 < sum(r.grown == 8 for r in rows) < 300
    again = placed.select("row.doc_id", "shard", "slot").where("doc_id >= 100").collect()
    assert {(r.doc_id, r.slot) for r in again} == {(r.doc_id, r.slot) for r in rows if (r.doc_id or 0) >= 100}
    first = [r.doc_id for r in sorted(rows, key=lambda r: r.slot) if r["at"] == 0]
    assert first != sorted(first, key=lambda x: x or 0)


def test_written_shards_keep_every_row(spark, odd, tmp_path):
    shards.write_shards(odd, f"{tmp_path}/out", 3)
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.columns == [*odd.columns, "shard_"] and written.drop("shard_").exceptAll(odd).count() == 0 and written.count() == odd.count()


def test_the_seed_alone_decides_the_order_of_shards(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat('text ', 20) text")

    def order(seed=0):
        return {r.row.doc_id: (r["shard"], r.slot) for r in shards.shuffled_shards(docs, 4, seed=seed, bucket_bytes=8000).collect()}

    first = order()
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert order() == first
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert order(seed=1) != first


def test_fingerprints_find_edited_texts(spark, odd):
    texts = [" ".join(made_up(20 + 40 * i, WORDS, i)) for i in range(25)]
    docs = odd.select("doc_id", "text").where("doc_id is null or doc_id != 3").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = sorted(fingerprints.edit_survey(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    for r, after in zip(rows, rows[1:] + rows[:1], strict=True):
        text = source[r.doc_id]
        n = len(text) // 4
        changed = text[: len(text) - n] + source[after.doc_id][:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprints.fingerprint(text), fingerprints.fingerprint(changed))
        if r.doc_id and 100 <= r.doc_id < 124:
            assert r.near_edited > 0.5 > r.near_next
    assert fingerprints.likeness(["1:abc:x", "1:kitten:q", "2:abcd:e"], ["1:abc:x", "1:sitting:z", "1:zz:abxd"]).round(3).tolist() == [1.0, round(1 - 3 / 7, 3), 0.75]


@pytest.mark.parametrize("run", [
    lambda d, s: phrase_index.contamination(d, s.createDataFrame([], "item_id long, text string")),
    lambda d, s: shingle_join.near_duplicate_groups(d),
    lambda d, s: line_dedup.without_repeated_lines(d),
    lambda d, s: shards.shuffled_shards(d, 8),
    lambda d, s: fingerprints.edit_survey(d),
    lambda d, s: d.select(sampled_pieces.sample_pieces(d.text, d.doc_id, piece_model())),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string"), spark).count() == 0


def test_index_is_stored_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "_BLOCK_WORDS", 3)
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text")).coalesce(1)
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    documents, found = phrase_index.phrase_matches(docs, items)
    groups = [ParquetFile(urlparse(name).path).metadata for name in documents.inputFiles()]
    assert sum(group.num_rows for group in groups) == 40
    assert max(group.row_group(i).num_rows for group in groups for i in range(group.num_row_groups)) <= 4
    assert found.where("kind = 'exact'").count() == 40
