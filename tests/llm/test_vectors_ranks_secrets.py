"""Vector codes, target sampling with its radix sort, and the secret scan, against plain versions."""

import base64
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.compression import books_digest, compress_vectors, exact_products, with_group_sum
from starforge.llm.radix import radix_ranked
from starforge.llm.secret_scan import discovery_limit, find_secrets
from starforge.llm.target_sampling import draw_like_target

VECTORS = "vec_id long, embedding array<float>, label int, code string"
DOCUMENTS = "doc_id long, text string, rank int"
BIG_ID = (1 << 60) + 1


def test_limb_products_are_exact():
    draw = np.random.default_rng(1)
    for bits in (5, 26, 29):
        a, b = (draw.integers(-(1 << bits), 1 << bits, (40, 12)) for _ in range(2))
        assert (exact_products(a, b) == a @ b.T).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and books, one vector at a time with Python's integers."""
    rows = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(rows[0]) // parts
    cut = [[row[p * width:(p + 1) * width] for row in rows] for p in range(parts)]
    books = [[list(part) for part in own[:entries]] for own in cut]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for own, book in zip(cut, books):
            held = [[] for _ in book]
            for part in own:
                held[assign(part, book)[1]].append(part)
            for at, members in enumerate(held):
                if members:
                    book[at] = [sum(column) // len(members) for column in zip(*members)]
    found = [[assign(own[i], book) for own, book in zip(cut, books)] for i in range(len(rows))]
    return ["".join(f"{at:02x}" for _, at in row) for row in found], [sum(d for d, _ in row) for row in found], books


def test_vector_codes_equal_a_plain_version(spark):
    draw = random.Random(2)
    good = [[draw.choice([0.5, draw.uniform(-1, 1), -900.25]) for _ in range(8)] for _ in range(60)]
    good[7] = good[3]
    rows = [(i, v, draw.choice([1, 2, None]), "own") for i, v in enumerate(good)]
    rows += [(90, None, 1, ""), (91, [], 1, ""), (92, [1.0] * 7 + [None], 1, ""), (93, [math.nan] * 8, 1, ""), (94, [math.inf] * 8, None, "")]
    rows[59] = (BIG_ID, *rows[59][1:])
    rows[58] = (None, *rows[58][1:])
    exact = [np.float32(v).tolist() for v in good]
    # A null key comes last.
    codes, errors, books = plain_codes([*exact[:58], exact[59], exact[58]], 4, 9, 3)
    coded, found = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), parts=4, entries=9, rounds=3)
    assert found.tolist() == books
    assert books_digest(found) == hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    keys = [*range(58), BIG_ID, None]
    assert {(r["vec_id"], r["code"], r["error"]) for r in coded.collect()} == set(zip(keys, codes, errors))
    label = {row[0]: row[2] for row in rows}
    sums = {}
    for key, error in zip(keys, errors):
        sums[label[key]] = sums.get(label[key], 0) + error
    for share in (1, 3, 1000):  # no, some and all groups are large
        summed = with_group_sum(coded, "label", "error", "total", share).collect()
        assert len(summed) == 60 and all(r["total"] == sums[r["label"]] for r in summed)


def test_vectors_that_cannot_be_coded(spark):
    empty, books = compress_vectors(spark.createDataFrame([], VECTORS))
    assert empty.count() == 0 and empty.columns == ["vec_id", "label", "code", "error"] and books.size == 0
    for vectors in ([[1.0] * 8, [1.0] * 4], [[1.0] * 6], [[1e9] * 8]):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(vectors)], VECTORS))


@pytest.mark.parametrize("bits", [3, 16])
def test_radix_ranks_equal_a_plain_sort(spark, bits):
    draw = random.Random(3)
    ends = [-(1 << 63), (1 << 63) - 1, None, 0]
    rows = [(draw.choice([5, 5, 5, draw.randrange(-40, 40), None]), draw.choice(ends) if bits == 16 else draw.randrange(100), i)
            for i in range(400)]
    found = radix_ranked(spark.createDataFrame(rows, "a long, b long, rank long").withColumn("i", F.col("rank")), ["a", "b", "i"], "rank", bits)
    want = sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))
    assert [r["i"] for r in sorted(found.collect(), key=lambda r: r["rank"])] == [i for *_, i in want]
    assert sorted(r["rank"] for r in found.collect()) == list(range(1, 401))
    same = radix_ranked(spark.createDataFrame([(7,)] * 5, "a long"), ["a"], "place")
    assert sorted(r["place"] for r in same.collect()) == [1, 2, 3, 4, 5]


def plain_draw(docs, target, buckets, longest, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for row in rows:
        at = next((i for i, other in enumerate(able) if other is row), len(able))
        row[4] = at + 1 if at < percent * len(able) // 100 else None
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_target_draw_equals_a_plain_version(spark, longest):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["alpha", "Beta-2", "gämmä", "x", "ÄÖ", "\0"]) for _ in range(draw.randrange(60))) for _ in range(150)]
    docs = [*enumerate(texts), (BIG_ID, texts[0]), (BIG_ID + 2, texts[0]), (None, texts[1] + " alpha" * 20), (3, texts[3]), (200, None), (201, "")]
    target = ["alpha alpha x", None, "new word"]
    found = draw_like_target(spark.createDataFrame([(*d, 1) for d in docs], DOCUMENTS).repartition(4),
                             spark.createDataFrame([(t,) for t in target], "text string"), percent=40, longest=longest, buckets=50)
    assert {tuple(r) for r in found.collect()} == plain_draw(docs, target, 50, longest, 40)
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert draw_like_target(nothing, nothing).count() == 0


def plain_secrets(text):
    """The kinds found by pattern, as (start, order, end)."""
    found = []
    named = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (pattern, group, least) in enumerate([(re.compile(named, re.A), 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]):
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(("assign", "access", "hex")[order], start, end) for start, order, end in sorted(found)]


def test_secrets_by_pattern_equal_a_plain_search(spark):
    # All credentials here are made up for the test.
    hexes = hashlib.sha1(b"a").hexdigest()
    parts = ["token=", "Token : '", "PASSWORD=\"", "api_key =", "apikey:", "secret", "abcde", "abcdefg", "AKIA", "AKIA" + "Z9" * 8, hexes, "=", " ",
             "🙂", "é", "\n", "ſecret=abcdefgh", "toKen=abcdefgh", "0" * 23, "f", "'", "token:token:abcdefgh"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(400)] + [None, "", f"token={hexes}", "token=abcdef " * 3000]
    found = find_secrets(spark.createDataFrame([(i % 300, t, i) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")).collect()
    found = [(r["doc_id"], *[tuple(s) for s in r["secrets"] if s["kind"] != "random"]) for r in found]
    assert sorted(found) == sorted((i % 300, *plain_secrets(t)) for i, t in enumerate(texts))


def test_random_pieces_are_told_from_names(spark):
    draw = random.Random(6)
    # Made-up keys in several encodings, and made-up names as programs and addresses have them.
    keys = [base64.b64encode(draw.randbytes(30)).decode().rstrip("=") for _ in range(60)]
    keys += [draw.randbytes(20).hex().upper() for _ in range(60)]
    keys += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(60)]
    stems = ["order", "customer", "handler", "Servlet", "Request", "mapping", "archive", "2024", "index", "Adapter", "v2", "HTTP"]
    names = [draw.choice(["", "_", "-", "/"]).join(draw.choices(stems, k=6)) for _ in range(1500)] + ["4929168372650184" * 2, "-" * 40, "aaaa" * 9]
    texts = [f"é {piece} end" for piece in keys + names]
    found = find_secrets(spark.createDataFrame([*enumerate(texts)] + [(None, texts[0])] * 50, "doc_id long, text string"))
    hits = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found.where("size(secrets) > 0").collect()}
    caught = [i for i in range(len(keys)) if hits.get(i) == [("random", 2, 2 + len(keys[i]))]]
    assert len(caught) >= 0.95 * len(keys)
    assert sum(i >= len(keys) for i in hits if i is not None) <= 3
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_discovery_limit_follows_the_step_up_rule():
    draw = random.Random(7)
    for _ in range(200):
        counts = {draw.randrange(60): draw.randrange(1, 50) for _ in range(8)}
        total = sum(counts.values())
        fits = [s for s in counts if math.exp(-s / 4) * total <= 0.05 * sum(n for at, n in counts.items() if at >= s)]
        assert discovery_limit(counts.items(), 0.05) == min(fits, default=None)
