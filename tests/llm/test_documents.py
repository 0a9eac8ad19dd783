"""Operators on documents, against brute-force versions over small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.fingerprints import fingerprint_with_edits, shown, within_radius
from starforge.llm.lines import LINE_END, common_passages, cut_lines, line_runs, remove_repeated_lines
from starforge.llm.mixing import _random, mix_sources, mixed_documents
from starforge.llm.neardup import band_keys, band_shape, near_duplicates, signature
from starforge.llm.quality import count_rules, judge_quality
from starforge.llm.selection import highest, resample
from starforge.llm.shards import assign_shards, place_arcs, ring

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def words(seed, n, vocabulary=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    """Made-up texts with copies, edits, nulls, blanks, very short and very long ones."""
    base = [" ".join(words(i, 60)) for i in range(12)]
    edited = [" ".join([*text.split()[:-1], f"x{i}"]) for i, text in enumerate(base[:5] * 4)]
    return [*base, *base[:4], base[1].upper(), *edited, None, "", " \t\n", "one", "ONE", "two words", " ".join(words(99, 5000))]


def test_near_duplicates_equal_all_pairs(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("band", F.lit(1)).withColumn("node", F.lit("x"))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + 3]) for i in range(max(len(found) - 2, 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(docs, width=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_pairs_at_the_threshold_share_a_band_for_every_percent():
    assert band_shape(85) == (30, 6)
    for percent in (5, 30, 50, 70, 80, 90, 99, 100):
        bands, rows = band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 7e-7
    draw = np.random.default_rng(1)
    bands, rows = band_shape(50)
    for _ in range(100):
        both = draw.integers(0, 1 << 63, 400).astype(np.uint64)
        a, b = (band_keys(signature(part, bands * rows), bands) for part in (both[:300], both[100:]))
        assert (a == b).any()


def test_shards_are_even_and_mostly_stay(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id").withColumn("cell_rank_of", F.lit(0))
    before, after = (assign_shards(rows, ["doc_id"], n).collect() for n in (7, 8))
    for found, n in ((before, 7), (after, 8)):
        slots = {}
        for row in found:
            slots.setdefault(row["shard"], []).append(row["slot"])
        assert len(slots) == n and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    then = {r["doc_id"]: r["shard"] for r in before}
    moved = sum(then[r["doc_id"]] != r["shard"] for r in after)
    assert moved < 0.5 * 5000  # dealing anew by remainder would move seven eighths


def test_arcs_overflow_clockwise():
    _, owners = ring(3, 4)
    placed = place_arcs([12] + [0] * 11, owners, 3)
    assert sum(end - first for _, first, end, _, _ in placed) == 12
    assert placed[0][3] == owners[0]


def test_mix_meets_targets(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(3000)] + [None, ""]
    sources = ["big"] * 20 + ["small", None]
    docs = documents(spark, texts, sources).withColumn("mix_total", F.lit(1))
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes = {}
    for row in rows:
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["mix_size"]
    # Shared by weight 1, 2, 3; the two small sources stop at three times their size.
    goal = {"small": 3 * sizes["small"], None: 3 * sizes[None]}
    goal["big"] = sum(sizes.values()) - sum(goal.values())
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["mix_target"] == pytest.approx(goal[source])
        assert abs(sum(r["mix_size"] * r["mix_copies"] for r in own) - goal[source]) <= 40
        assert max(r["mix_copies"] for r in own) <= 3
    assert mixed_documents(docs).count() == sum(r["mix_copies"] for r in rows)


def test_mix_takes_the_documents_of_a_plain_ranking(spark):
    draw = random.Random(9)
    texts = [" ".join(["w"] * draw.choice([1, 3, 9, 40, 300])) for _ in range(900)]
    docs = documents(spark, texts, ["a"] * 6 + ["b", "c"])
    rows = mix_sources(docs).collect()
    uniform = {r["doc_id"]: r["u"] for r in docs.select("doc_id", _random(["doc_id", "text"], 11).alias("u")).collect()}
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        target = own[0]["mix_target"]
        low, high = 0.0, 10.0
        for _ in range(200):  # expected copies are proportional to the length's binary digits and stop at 3
            factor = (low + high) / 2
            total = sum(r["mix_size"] * min(3, factor * r["mix_size"].bit_length()) for r in own)
            low, high = (factor, high) if total < target else (low, factor)
        copies = {r["doc_id"]: min(3, high * r["mix_size"].bit_length()) for r in own}
        odds = lambda p: p / (1 - p)
        chances = [r for r in own if 1e-9 < copies[r["doc_id"]] % 1 < 1 - 1e-9]
        chances.sort(key=lambda r: odds(uniform[r["doc_id"]]) / odds(copies[r["doc_id"]] % 1))
        more = [r["mix_copies"] > int(copies[r["doc_id"]]) for r in chances]
        assert more == sorted(more, reverse=True)
        assert abs(sum(r["mix_size"] * r["mix_copies"] for r in own) - target) <= 300
    assert len({r["mix_copies"] for r in rows if r["source"] == "a"}) > 1


def test_repeated_words_equal_a_plain_count():
    draw = random.Random(4)
    for _ in range(60):
        found = [draw.choice("abc") for _ in range(draw.randrange(60))]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert count_rules(" ".join(found))[4] == len(inside)
    assert count_rules("a b\n\na b\n c# \n") == (5, 6, 1, 1, 0)
    assert count_rules(None) == (0, 0, 0, 0, 0)


def test_quality_rules_reject_junk_of_unlabelled_documents(spark):
    clean = [" ".join(words(i, 80)) for i in range(300)]
    junk = [" ".join(w + "$$$" for w in words(i, 80)) for i in range(40)]
    texts = [*clean, *junk, None, "short"]
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 340, 2)], LABELS)
    kept = {r["doc_id"] for r in judge_quality(documents(spark, texts), labels).where("kept").collect()}
    assert len(kept & set(range(300))) >= 298 and not kept & set(range(300, 342))
    assert judge_quality(documents(spark, clean), labels.limit(0)).where("kept").count() == 300


def test_quality_rules_learn_from_few_labels_among_many_documents(spark):
    texts = [" ".join(w + "$$$" * (i % 2) for w in words(i, 80)) for i in range(1000)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(60)], LABELS)
    kept = {r["doc_id"] for r in judge_quality(documents(spark, texts), labels, sample_rows=30).where("kept").collect()}
    assert len(kept & set(range(0, 1000, 2))) >= 490 and not kept & set(range(1, 1000, 2))


def test_line_dedup_cuts_the_later_passage_only(spark):
    passage = "\n".join(" ".join(words(s, 20)) for s in (1, 2, 3))
    own = [" ".join(words(s, 30)) for s in range(10, 16)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}", own[4], None, "", passage, "hi\nhi", "hi"]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == dict(enumerate([texts[0], f"{own[2]}\n{own[3]}", own[4], None, "", "", "hi\nhi", "hi"]))


def plain_line_dedup(texts, least=20):
    """Each text without the lines in any passage of ``least`` words that one earlier text has; compares all pairs."""
    cut = [re.split(LINE_END, t or "") for t in texts]
    full = [[(i, line.strip(" \r\n"), len(line.encode().split())) for i, line in enumerate(lines) if line.encode().split()] for lines in cut]
    for at, lines in enumerate(cut):
        own, gone = full[at], set()
        for other in full[:at]:
            for i in range(len(own)):
                for j in range(len(other)):
                    if own[i][1] == other[j][1] and not (i and j and own[i - 1][1] == other[j - 1][1]):
                        size = 0
                        while i + size < len(own) and j + size < len(other) and own[i + size][1] == other[j + size][1]:
                            size += 1
                        if sum(n for *_, n in own[i:i + size]) >= least:
                            gone |= set(range(i, i + size))
        numbers = {own[i][0] for i in gone}
        for i, (a, b) in enumerate(zip(own, own[1:])):
            if i in gone and i + 1 in gone:
                numbers |= set(range(a[0], b[0]))
        yield None if texts[at] is None else "".join(line for i, line in enumerate(lines) if i not in numbers)


def test_line_dedup_equals_all_pairs(spark):
    draw = random.Random(11)
    lines = [" ".join(words(i, draw.choice([1, 2, 6, 9, 25]))) + draw.choice([".", "", "!"]) for i in range(30)] + ["", " "]
    texts = [None, "", " \n"]
    for _ in range(120):
        made = draw.choices(lines, k=draw.randrange(12))
        if draw.random() < 0.7 and len(texts) > 5:
            made += (draw.choice(texts) or "").split("\n")[draw.randrange(3):][:draw.randrange(9)] + draw.choices(lines, k=2)
        texts.append("\n".join(made) if draw.random() < 0.6 else " ".join(made))
    want = list(plain_line_dedup(texts))
    assert sum(a != b for a, b in zip(texts, want)) > 30
    found = remove_repeated_lines(documents(spark, texts).repartition(7)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(want))


def test_line_dedup_leaves_texts_whose_sentences_are_scattered(spark):
    # Made up: each of four documents starts with one sentence of the fifth.
    starts = [" ".join(words(i, 6)) + "." for i in range(4)]
    texts = [*(f"{start} {' '.join(words(20 + i, 30))}." for i, start in enumerate(starts)), " ".join(starts)]
    docs = documents(spark, texts).withColumn("removed_lines", F.lit("own"))
    assert {(r["doc_id"], r["text"], r["n_cut"], r["removed_lines"]) for r in remove_repeated_lines(docs, count="n_cut").collect()} == {
        (i, text, 0, "own") for i, text in enumerate(texts)}


def test_lines_are_cut_alike_in_python_and_spark(spark):
    texts = ["", "\n", "a. b.\n\nc! ? d? ", " .  \r\n x", "é. \0b. c\n", "...! . \n. "]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.split("text", LINE_END).alias("lines"))
    for row in frame.collect():
        assert cut_lines(row["text"].encode()) == [line.encode() for line in row["lines"]]


def test_line_dedup_finds_moved_repeated_and_inner_passages(spark):
    own = [" ".join(words(i, 30)) + "." for i in range(8)]
    first, second = " ".join(words(50, 60)) + ".", " ".join(words(51, 60)) + "."
    texts = [f"{own[0]} {first} {own[1]}\n{second}\n{second}", f"{own[2]}\n{second} {own[3]}\n{first}", f"{first}\n{own[4]}"]
    docs = documents(spark, texts).union(documents(spark, [own[5]]).withColumn("doc_id", F.lit(2)))
    found = sorted((r["doc_id"], r["text"]) for r in remove_repeated_lines(docs).collect())
    # Of the two texts with the id 2, one is compared with others and the other stays.
    assert found[:2] == [(0, texts[0]), (1, f"{own[2]}\n{own[3]}\n")]
    assert (2, own[5]) in found and {text for at, text in found if at == 2} <= {own[5], own[4], texts[2]}


def test_every_line_of_a_passage_lies_in_a_run_inside_it():
    draw = random.Random(5)
    for _ in range(50):
        counts = np.array([draw.choice([1, 1, 3, 7, 25]) for _ in range(30)])
        lines = np.array([draw.getrandbits(62) for _ in counts])
        first, last = sorted(draw.sample(range(30), 2))
        part = slice(first, last + 1)
        at, end, keys = line_runs(lines[part], counts[part], 20)
        assert set(keys) <= set(line_runs(lines, counts, 20)[2])
        inside = {i for a, b in zip(at, end) for i in range(a, b)}
        assert inside == (set(range(last + 1 - first)) if counts[part].sum() >= 20 else set())


def test_line_dedup_finds_copies_whose_long_lines_are_common(spark):
    common = [" ".join(words(i, 8)) + "." for i in range(6)]
    copied = " ".join(f"{line} Short {i}." for i, line in enumerate(common))
    # Made up: every long line of the copied text is in a still earlier document, too.
    texts = [*(f"{line} {' '.join(words(20 + i, 30))}" for i, line in enumerate(common)), copied, copied]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == dict(enumerate([*texts[:-1], ""]))


def test_line_dedup_finds_passages_of_short_lines(spark):
    own = [" ".join(words(i, 30)) + "." for i in range(3)]
    # Made up: a list, verse of lines said twice, and a stop after each word.
    for passage in ("\n".join(words(5, 40)), "\n".join(w for w in words(6, 15) for _ in "ab"), ". ".join(words(7, 25)) + "."):
        texts = [f"{own[0]}\n{passage}\n{own[1]}", passage, f"{own[2]}\n{passage}\n"]
        found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}
        assert found == {0: texts[0], 1: "", 2: f"{own[2]}\n"}


def test_fingerprints_of_edited_texts(spark):
    texts = odd_texts() + ["ü🙂" * 9]
    rows = fingerprint_with_edits(documents(spark, texts)).collect()
    texts = [t or "" for t in texts]
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[12]["fingerprint"]


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(20)]
    near = [b ^ sum(1 << bit for bit in draw.sample(range(64), k)) for b in base for k in range(6)]
    table = spark.createDataFrame([(shown(v),) for v in near] + [(None,)], "fingerprint string")
    asked = spark.createDataFrame([(shown(v),) for v in base], "fingerprint string")
    want = {(shown(a), shown(b)) for a in base for b in near if (a ^ b).bit_count() <= 3}
    assert {(r["query"], r["fingerprint"]) for r in within_radius(table, asked, 3).collect()} == want


def test_highest_takes_exactly_k_with_ties(spark):
    draw = random.Random(8)
    values = [(i, float(draw.choice([draw.random(), 0.5]))) for i in range(500)]
    rows = spark.createDataFrame(values, "doc_id long, v double")
    for k in (0, 1, 120, 499, 500, 900):
        want = {i for i, _ in sorted(values, key=lambda r: (-r[1], r[0]))[:k]}
        assert {r["doc_id"] for r in highest(rows, "v", k, ["doc_id"], bins=7).collect()} == want


def test_resampling_prefers_unlabelled_documents_like_the_target(spark):
    good = [" ".join(words(i, 60, 200)) for i in range(300)]
    bad = [" ".join([*words(i, 40, 200), *["vile", "nasty"] * 10]) for i in range(100)]
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(0, 400, 2)], LABELS)
    found = {r["doc_id"] for r in resample(documents(spark, good + bad), labels).collect()}
    assert len(found) == 300
    held_out = set(range(1, 400, 2))
    assert len(found & held_out & set(range(300))) >= 0.95 * 150


@pytest.mark.parametrize("operator", [
    near_duplicates, mix_sources, remove_repeated_lines, fingerprint_with_edits,
    lambda docs: assign_shards(docs, ["doc_id"], 3),
    lambda docs: judge_quality(docs, docs.sparkSession.createDataFrame([], LABELS)),
    lambda docs: resample(docs, docs.sparkSession.createDataFrame([], LABELS))])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
