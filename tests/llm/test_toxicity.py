"""Toxic terms against plain edit distances, quotations against abuse, and held-out accuracy. All insults are made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import text_jobs, toxicity


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances():
    draw, terms = random.Random(2), {"abba": 1, "abc": 0, "bacabab": 2, "éa": 0}
    words = ["".join(draw.choice("abcé*") for _ in range(draw.randint(1, 9))) for _ in range(4_000)] + ["ABBA", "Éa", "abcabc"]
    text = ", ".join(words)
    found = {(h.start, h.stop): h for h in toxicity.find_terms(toxicity.automaton(terms), text)}
    for word in re.finditer(r"[^, ]+", text):
        small = word[0].lower()
        edits = {t: 0 if small.startswith(t) else _distance(small, t) for t in terms}
        near = [(n, list(terms).index(t)) for t, n in edits.items() if n <= terms[t]]
        hit = found.get(word.span())
        assert (hit and (hit.edits, hit.term)) == (min(near) if near else None), word[0]


@pytest.fixture(scope="module")
def model():
    draw = random.Random(3)
    common = ["".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(400)]
    clean = [" ".join(draw.choices(common, k=60)) for _ in range(400)]
    toxic = [f"{' '.join(draw.choices(common, k=30))} {draw.choice(['blornak', 'blornaks', 'zwiffel'])} {' '.join(draw.choices(common, k=30))}" for _ in range(60)]
    return toxicity.train([*clean, *toxic, *toxic[:1] * 50], [0] * 400 + [1] * 110)


def test_terms_are_learned_but_not_the_words_of_copies(model):
    assert model.terms == ["blornak", "zwiffel"]


@pytest.mark.parametrize("text", ["You blornak", "you are a blorn4k and a zwifel", "so BLORNAKISH of you", "« ah » zwiffel « oh »"])
def test_abuse_is_found_in_any_spelling(model, text):
    assert toxicity.toxicity(model, text) > 0.5


@pytest.mark.parametrize("text", [None, "", "nothing of it", 'The word "blornak" is an insult.', "She wrote: “what a zwiffel he is”, and left.", "blo rnak"])
def test_quotations_and_clean_texts_are_not_toxic(model, text):
    assert toxicity.toxicity(model, text) < 0.5


def test_very_long_texts_are_read_to_the_end(model):
    assert toxicity.toxicity(model, "ab " * 2_000_000 + "you blornak") > 0.5
    assert toxicity.toxicity(model, "blorna" * 1_000_000) < 0.5


def test_places_of_terms(spark, model):
    docs = spark.createDataFrame([("é \U0001f600 zwifel!",), (None,)], "text string")
    found = [r[0] for r in docs.select(toxicity.toxic_terms(F.col("text"), model)).collect()]
    assert [tuple(t)[:4] for t in found[0]] == [("zwiffel", 4, 10, 1)] and found[1] == []


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = text_jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = np.array([r.predicted == r.toxic for r in rows])
    toxic = np.array([r.toxic == 1 for r in rows])
    assert right[toxic].mean() >= 0.85 and right[~toxic].mean() >= 0.98


def test_odd_rows_and_empty_tables(spark, odd_dir):
    scored = text_jobs.document_toxicity(spark, odd_dir)
    assert scored.where("score is null or score < 0 or score > 1 or held_out is null").count() == 0
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    for labels in ([], [(1, None)], [(None, 1)], [(9, 1)]):
        untrained = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.select(toxicity.toxicity_score(F.col("text"), untrained)).first()[0] == 0.5


def test_training_stays_within_its_bound(spark):
    docs = spark.createDataFrame([(i, "word " * 100) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, labels, max_chars=499).base == 0.5
