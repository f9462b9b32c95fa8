"""Operators that compare documents, against brute force over small rows and the odd tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerflow.llm import components, decontamination, near_duplicates, repeated_passages, spot_signatures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, bucket long"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, long repeats, empty and null texts, a repeated row and a null key."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(200), text(120)
    texts = [base, base, base + " more words here", base.replace("a", "b", 2).upper(), text(90) + " " + passage, passage + " " + text(40), text(3), text(3), "a" * 1500, "ab " * 600]
    texts += [base[:600] + " " + word() + base[600:] for _ in range(12)] + ["", None, "!!!", "é" * 230, "x" * 399, "y" * 400]
    found = [(i, t) for i, t in enumerate(texts)]
    return [*found, found[5], (None, text(100))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clashing", 1) for i, t in rows], SCHEMA)


def _brute_links(texts):
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {t or ""})
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    return [[j for j in range(len(sets)) if j != i and alike(sets[i], sets[j])] for i in range(len(sets))]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_NGRAMS, 300])
def test_near_duplicates_equal_brute_force(docs, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", block)
    links = _brute_links([t for _, t in rows])
    got = near_duplicates.near_duplicates(docs).collect()
    want = sorted((str(i), len(found)) for (i, _), found in zip(rows, links))
    assert sorted((str(r.doc_id), r.n_links) for r in got) == want
    group = {r.doc_id: r.class_id for r in got}
    for (i, _), found in zip(rows, links):
        assert all(group[rows[j][0]] == group[i] for j in found)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.group for r in got})


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_and_rows(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= near_duplicates.MOST_HASHES


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300, 300)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in range(200, 207)}}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_repeated_passages_equal_brute_force(docs, rows):
    n, texts = repeated_passages.LENGTH, [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + n] for _, b in texts for k in range(len(b) - n + 1))
    want = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - n + 1):
            gone[k : k + n] |= seen[b[k : k + n]] > 1
        spans = int((np.diff(gone, prepend=False) & gone).sum()) if len(b) else 0
        want.append((str(i), len(b), int(gone.sum()), spans, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


@pytest.mark.parametrize("most_sent", [decontamination.MOST_SENT, 0])
def test_item_windows_equal_brute_force(spark, docs, rows, most_sent):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER)))
    taken = words(rows[4][1])
    items = [(1, " ".join(taken[95:115]).upper()), (2, "!".join(taken[100:112])), (3, taken[3]), (4, ""), (5, None), (6, "nowhere to be found"), (2, taken[0])]
    got = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), most_sent).collect()
    want = []
    for i, t in rows:
        have, hit, found = words(t), set(), set()
        for item, text in items:
            w = words(text)
            for window in [w[k : k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for k in range(len(have) - len(window) + 1):
                    if have[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(item)
        want.append((str(i), len(have), len(hit), sorted(found)))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in got) == sorted(want)


@pytest.mark.parametrize("parts", [1, 5])
def test_neighbours_and_fingerprints(docs, rows, parts):
    unique = [r for k, r in enumerate(rows) if r not in rows[:k]]
    order = sorted(unique, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {}
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        t, half = t or "", len(t or "") // 2
        want[i] = (len(t), hashlib.sha256((t[: len(t) - half] + (after or "")[:half]).encode()).hexdigest())
    got = spot_signatures.edited_neighbours(docs.dropDuplicates(["doc_id", "text"]), parts).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(want)
    near = {r.doc_id: r for r in got}
    assert near[0].fingerprint == near[1].fingerprint and near[0].near_next == 1
    assert all(0 <= v <= 1 for r in got for v in (r.near_edited, r.near_next))


def test_signatures_follow_anchors(spark):
    df = spark.sql("SELECT 'Big dogs, the old house of a red fox' AS a, 'the OLD house red fox' AS b")
    chains = ["big dogs old", "old house red", "red fox"]
    got = df.select(spot_signatures.signatures(F.col("a")), F.sort_array(F.array(*(F.hash(F.lit(c)) for c in chains)))).first()
    assert got[0] == got[1]
    assert df.select(spot_signatures.likeness(F.array(F.lit(1)), F.array(*map(F.lit, range(9))), 0.5)).first()[0] == 0


@pytest.mark.parametrize("text", [" ".join(f"w{i}" for i in range(60)), "the a of and " * 2 + "to in is der", "昨天城里新开了一家图书馆很多人带着孩子来看书"])
def test_every_part_of_a_text_without_anchors_has_signatures(spark, text):
    """Six words changed anywhere change the fingerprint, and those of a long text leave most of it."""
    words = list(text) if " " not in text else text.split()
    edited = [" ".join([*words[:i], *(f"new{k}" for k in range(6)), *words[i + 6 :]]) for i in range(len(words) - 5)]
    rows = spark.createDataFrame([(text, e) for e in edited], "a string, b string")
    alike = [r[0] for r in rows.select(spot_signatures.likeness(spot_signatures.signatures(F.col("a")), spot_signatures.signatures(F.col("b")))).collect()]
    assert max(alike) < 1 and (len(words) < 60 or min(alike) > 0.5)


def test_scripts_without_spaces_are_looked_up_from_their_first_character_on(spark):
    below, scripts = "".join(map(chr, range(1, 0xE00))), "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
    first = F.lit("".join(map(chr, range(0xE00, 0xD800))) + "\U00020000")
    plain = "[" + "".join(rf"\p{{Is{s}}}" for s in scripts) + "]"
    got = spark.range(1).select(F.lit(below).rlike(plain), F.regexp_replace(first, spot_signatures.UNSPACED, "") == F.regexp_replace(first, plain, "")).first()
    assert tuple(got) == (False, True)
    assert spot_signatures.UNSPACED.startswith(r"([\u0E00-")


def test_long_runs_of_anchors_are_read(spark):
    found = spark.createDataFrame([("fox " + "the of " * 50_000 + "dog",)], "text string").select(spot_signatures.signatures(F.col("text")), F.array(F.hash(F.lit("fox dog")), F.hash(F.lit("dog")))).first()
    assert sorted(found[0]) == sorted(found[1])


def test_anchors_are_counted_over_all_texts(spark):
    texts = spark.createDataFrame([(f"og x{i} er y{i} og z{i}",) for i in range(50)] + [(None,)], "text string")
    assert spot_signatures.frequent_words(texts) == ["og", "er"]
    assert spot_signatures.frequent_words(texts.limit(0)) == []


def test_many_windows_shuffle_words_but_no_texts(spark, docs, capsys):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    windows = decontamination.item_windows(items)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), decontamination._words(F.col("text")).alias("words"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decontamination._occurrences(keyed, decontamination.with_prefix(windows, docs, False), False).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(word#", capsys.readouterr().out)
    assert moved and not any("words#" in columns for columns in moved)


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert decontamination.find_items(none, items).count() == 0
    assert decontamination.without_items(docs, items).count() == docs.count()
    assert spot_signatures.edited_neighbours(none, 4).count() == 0


def test_pipeline_stages_take_effect(spark, odd_dir):
    docs = corpus_pipeline.documents(spark, odd_dir)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = components.stored(stage(spark, docs, odd_dir), name)
        assert after.columns == docs.columns
        docs, sizes = after, [*sizes, after.count()]
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.6 * sizes[0]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert tokens.count() == sizes[-1]


def test_signatures_equal_those_of_a_plain_loop(spark):
    draw, anchors = random.Random(4), ["the", "of", "und"]
    vocabulary = anchors * 3 + ["a", "cat", "Dog", "runs", "42", "über", "river", "stone", "light", "paper"]
    texts = [draw.choice([" ", ", "]).join(draw.choices(vocabulary[draw.choice([0, 7]) :], k=n)) for n in [*range(12), *range(20, 60)]]
    chains, long_chains = [], []
    for text in texts:
        words = text.lower().replace(",", "").split()
        stretches = [[]]
        for before, word in zip([None, *words], words):
            if word not in anchors:
                stretches[-1].append(word)
            elif before not in anchors:
                stretches.append([])
        if not any(stretches):
            stretches = [words]
        chains.append([" ".join(sum(stretches[i : i + 3], [])[:3]) for i in range(len(stretches))])
        long_chains.append([[" ".join(s[i : i + 3]) for i in range(len(s) - 2)] for s in stretches if len(s) >= 6])
    every = {c for some in chains for c in some} | {c for some in long_chains for s in some for c in s}
    hashed = {r.c: r.h for r in spark.createDataFrame([(c,) for c in every], "c string").select("c", F.hash("c").alias("h")).collect()}
    want = {}
    for text, after_anchors, in_long in zip(texts, chains, long_chains):
        least = {min(hashed[c] for c in s[i : i + 4]) for s in in_long for i in range(len(s) - 3)}
        want[text] = sorted({hashed[c] for c in after_anchors} | least)
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", spot_signatures.signatures(F.col("text"), anchors).alias("s"))
    assert {r.text: r.s for r in found.collect()} == want
