"""SimHash groups, line deduplication and vector links against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from adpulse.llm import lines, simhash, vectors
from adpulse.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, fingerprint string"


def groups_of(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def some_texts(n, seed):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 150))) for _ in range(n)]
    for _ in range(n // 2):  # near copies
        copy = rnd.choice(texts).split()
        copy[rnd.randrange(len(copy))] = "Changed"
        texts.append(" ".join(copy))
    return [*texts, None, "", " \n\t", "É É É", *texts[:5]]


def test_simhash_groups_match_all_pairs(spark):
    texts = some_texts(150, 1)
    rows = [(i * 3, t, "en", "clash") for i, t in enumerate(texts)]
    prints = {d: slow_fingerprint(t) for d, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups_of(prints, links)
    assert len(set(expected.values())) < len(expected)
    for block_rows in (2048, 2):  # small blocks cut every group into parts
        found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), block_rows=block_rows).collect()
        assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
        assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_close_fingerprints_are_found_by_keys_and_pivots():
    random_bits = np.random.default_rng(0)
    values = random_bits.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in random_bits.choice(64, k % 5, replace=False)) for k in range(300)], dtype=np.uint64)
    values = np.concatenate([values, values ^ flips])
    a, b = simhash.close_pairs(values, np.zeros(600, dtype=int), 3)
    expected = {(i, j) for i in range(600) for j in range(i + 1, 600) if int(values[i] ^ values[j]).bit_count() <= 3}
    assert set(zip(a.tolist(), b.tolist())) == expected


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5), (1, 0)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(50)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_dedup(rows):
    """Texts without lines equal to, or one edit from, an earlier line."""
    seen, out = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            again = any(w == words or slow_near(w, words) for w in seen)
            if words:
                seen.append(words)
            if not again:
                kept.append(line)
        out[doc] = "\n".join(kept)
    return out


def slow_near(a, b):
    if max(len(a), len(b)) >= 10:
        return slow_edits(a, b) <= 1
    a, b = " ".join(a), " ".join(b)
    numbers = [[c for c in t if c.isnumeric()] for t in (a, b)]
    return (min(len(a), len(b)) >= 15 and abs(len(a) - len(b)) <= 1 and numbers[0] == numbers[1]
            and slow_edits(a, b) <= 1)


def slow_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_line_dedup_matches_all_pairs(spark):
    rnd = random.Random(3)
    pool = [[rnd.choice("abcdef") * 2 for _ in range(rnd.randint(2, 16))] for _ in range(60)]
    for _ in range(150):  # edited lines: a word replaced, deleted or inserted, once or twice
        line = list(rnd.choice(pool))
        for _ in range(rnd.randint(1, 2)):
            at = rnd.randrange(len(line))
            line[at:at + rnd.randint(0, 1)] = rnd.choice([[], ["new"], ["é"]])
            line = line or ["x"]
        pool.append(line)
    for _ in range(150):  # misspelt lines, made up for the test
        text = " ".join(rnd.choice(pool))
        at = rnd.randrange(len(text))
        pool.append((text[:at] + rnd.choice(["", "x", "é", "7", "8", " "]) + text[at + rnd.randint(0, 1):]).split() or ["x"])
    rnd.shuffle(pool)
    rows = [(i, "\n".join(" ".join(w) for w in pool[5 * i:5 * i + 5])) for i in range(len(pool) // 5)]
    rows += [(900, rows[0][1]), (901, "")]
    docs = spark.createDataFrame([(d, t, "row", None) for d, t in rows], "doc_id long, text string, row string, gone string")
    found = lines.dedup_lines(docs)
    assert found.columns == ["doc_id", "text", "row", "gone", "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == slow_dedup(rows)


def test_line_dedup_odd_rows(spark):
    same = "one two three four five six"
    docs = spark.createDataFrame([(1, None), (2, same), (2, same), (3, f"{same}\nshort\nshort"), (None, same)], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in lines.dedup_lines(docs).collect()), key=str)
    assert found == [(0, same, 0), (1, None, 0), (2, "", 1), (2, "", 1), (3, "short", 2)]
    assert lines.dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_repeats_go(spark):
    menu = "Read more\n\n你好，欢迎光临我们的网站\nHome"
    docs = spark.createDataFrame([(1, menu), (2, f"Home\n{menu}\nAbout us"), (3, " \n\n")], "doc_id long, text string")
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.dedup_lines(docs).collect()} == {
        1: (menu, 0), 2: ("\nAbout us", 4), 3: (" \n\n", 0)}


def test_misspelt_short_lines_go(spark):
    # Made up for the test, with misspellings on purpose.
    nine = "we print the news of the town every day"
    rows = ["please read the whole story", "please raed the whole story", "please reed the whole story", "please read the whole storyy",
            "please read the first story", "chapter 1 of the story", "chapter 2 of the story",
            "今天天气很好我们一起去公园散步吧", "今天天汽很好我们一起去公园散步吧", nine, f"{nine} here"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    gone = {r["doc_id"] for r in lines.dedup_lines(docs).where("removed_lines > 0").collect()}
    assert gone == {2, 3, 8, 10}


def test_only_rows_with_shared_keys_are_shuffled(spark):
    rnd = random.Random(8)
    keys = [rnd.getrandbits(64) - (1 << 63) for _ in range(20_000)]
    rows = list(enumerate([*keys, *keys[:300], *keys[:100]]))
    found = {tuple(r) for r in lines._sharing(spark.createDataFrame(rows, "id long, key long"), "key").collect()}
    shared = {(i, k) for i, k in rows if k in set(keys[:300])}
    assert shared <= found <= set(rows)
    assert len(found) < len(shared) + 20  # a few others have the bit of a shared key
    assert lines._sharing(spark.createDataFrame([], "id long, key long"), "key").count() == 0


def test_line_dedup_with_a_full_bitmap(spark, monkeypatch):
    """However many rows pass the bitmap, the same lines go."""
    rnd = random.Random(4)
    pool = [" ".join(rnd.choice(["read", "more", "about", "this", "town"]) for _ in range(rnd.randint(2, 12))) for _ in range(40)]
    pool += [line.replace("town", "towns", 1) for line in pool] + pool[:9]
    rows = [(i, "\n".join(pool[3 * i:3 * i + 3])) for i in range(len(pool) // 3 + 1)]
    monkeypatch.setattr(lines, "_marked", lambda chosen: np.full(lines.FILTER_BITS // 8, 255, dtype=np.uint8))
    found = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == slow_dedup(rows)


def slow_vector_links(rows, similarity=0.98):
    ok = [(i, np.array(v, dtype=np.float64), lab) for i, v, lab in rows if v and lab is not None and None not in v
          and np.isfinite(np.array(v, dtype=np.float64)).all() and np.any(v)]
    return [(a, b) for k, (a, x, la) in enumerate(ok) for b, y, lb in ok[k + 1:]
            if la == lb and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= similarity]


def check_vectors(spark, rows, block_rows, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    links = slow_vector_links(rows)
    expected = groups_of([r[0] for r in rows], links)
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    for r in found:
        assert r["n_links"] == sum(r["vec_id"] in pair for pair in links)
        assert r["kept"] == (r["vec_id"] == r["component_id"])


def test_vector_links_match_all_pairs(spark, monkeypatch):
    random_rows = np.random.default_rng(5)
    base = random_rows.standard_normal((300, 16)).astype(np.float32)
    near = (base[:200] + 0.12 * random_rows.standard_normal((200, 16))).astype(np.float32)
    hot = (base[0] + 0.03 * random_rows.standard_normal((80, 16))).astype(np.float32)  # one large group
    rows = [(i, v.tolist(), int(i) % 2) for i, v in enumerate([*base, *near, *hot])]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [1.0, None] + [0.0] * 14, 1), (1003, [float("nan")] * 16, 1),
             (1004, [float("inf")] * 16, 1), (1005, base[0].tolist(), None), (1006, [1.0], 1), (1007, [2.0], 1), (1008, [], 1)]
    check_vectors(spark, rows, 1024, monkeypatch)
    check_vectors(spark, rows, 16, monkeypatch)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(empty).count() == 0


def test_vectors_that_share_an_id(spark):
    near, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(4, near, "a"), (4, near, "a"), (4, near, "b"), (5, near, "b"), (3, other, "a"), (3, near, "b"), (None, near, "a"), (9, other, "b")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label string, row string")
    found = sorted((tuple(r) for r in vectors.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 2, 4, True), (4, 2, 4, True), (4, 2, 3, False), (5, 2, 3, False), (3, 0, 3, True), (3, 2, 3, True),
                            (None, 2, 4, False), (9, 0, 9, True)], key=str)


def test_forest_recall(spark):
    """With leaves far smaller than the data, nearly all close pairs still share a leaf."""
    random_rows = np.random.default_rng(1)
    rows = random_rows.standard_normal((4000, 64))
    rows = np.concatenate([rows, rows + 0.18 * random_rows.standard_normal(rows.shape)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    together = np.zeros(4000, dtype=bool)
    for storeys in vectors.fit_forest(rows[::4], 60 * vectors.LEAF_ROWS, 0.98, trees=6):
        at, leaf = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for tree in storeys:
            reached, node = tree.leaves(rows[at])
            at, leaf = at[reached], leaf[reached] * 1_000_003 + node
        leaves = {}
        for row, number in zip(at.tolist(), leaf.tolist()):
            leaves.setdefault(row, set()).add(number)
        together |= np.array([bool(leaves[i] & leaves[i + 4000]) for i in range(4000)])
    close = (rows[:4000] * rows[4000:]).sum(axis=1) >= 0.98
    assert close.sum() > 1000 and together[close].mean() >= 0.97
