"""Toxicity of documents, from abusive terms in any spelling and from what stands around them.

Terms are word stems learned from labelled documents and kept in a trie. The Levenshtein automata of all terms
are intersected with that trie into one table of states, so that reading a word once tells whether it is a
term with some ending, or one with few enough wrong, missing or surplus letters. Texts are read in bulk: each
step moves all words of a text on by one letter, and most words drop out after two or three.

Every term found is weighed by its surroundings. Quotation marks around it and words of reporting speak for
a quotation, words of address and further terms for abuse. A document is as toxic as it is likely that one
of its terms is meant.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Signs that stand in for letters count as part of a word.
STAND_INS = "*@$"
#: Letters in a stem.
SHORTEST, LONGEST = 3, 12
WORD = re.compile(r"[^\W_]+")
#: Characters on either side of a term that count as its surroundings.
WINDOW = 60
OPENING = re.compile(r'(?:^|[\s(\[:\-–—])(?:«|["“„»](?!\s))[^"“”„«»\n]*$')
CLOSING = re.compile(r'^[^"“”„«»\n]*["”“«»]')
#: Words that report what others say, and words that address the reader, in English, German, French and Spanish.
REPORTING = frozenset("said says called calls calling named word term quote quoted wrote sagte nannte genannt wort schrieb dit disait appelé mot dijo llamó palabra".split())
ADDRESS = frozenset("you your youre du dich dein ihr euch tu toi ton vous votre tú eres te usted".split())

#: What each trait of a term adds to the log-odds that it is meant, before labelled documents move it.
TRAITS = {"always": 3.0, "edits": -1.0, "quoted": -6.0, "reported": -1.5, "addressed": 1.0, "repeated": 0.5}
#: A term with so many innocent words around it is only found as it is written.
CROWDED = 5
DEAD = 0


class Hit(NamedTuple):
    start: int
    stop: int
    term: int
    edits: int


def usual_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class Automaton:
    """classes: by code point, 0 outside words. moves[state, class]: next state. accepts[state]: term and edits, -1 if none."""

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """By code point, whether it belongs to a word."""
    return np.array([chr(c).isalnum() or chr(c) in STAND_INS for c in range(0x110000)])


def _classes(alphabet: str) -> np.ndarray:
    classes = _letters().astype(np.uint8)
    for number, letter in enumerate(alphabet, 2):
        classes[[ord(c) for c in (letter, letter.upper()) if len(c) == 1]] = number
    return classes


def automaton(terms: dict[str, int]) -> Automaton:
    """The Levenshtein automata of all terms and the edits they allow, run along their common trie.

    A state holds the trie nodes that the letters so far can have reached, each with the fewest edits. After
    a term without edits any ending may follow.
    """
    children, ends, room = [{}], {}, [0]
    for number, (term, edits) in enumerate(terms.items()):
        node = 0
        for letter in term:
            room[node] = max(room[node], edits)
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                room.append(0)
            node = children[node][letter]
        room[node] = max(room[node], edits)
        ends[node] = number, edits

    def closed(nodes: dict[int, int]) -> frozenset:
        """With the nodes reached by leaving letters out."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            for child in children[node].values():
                if (edits := nodes[node] + 1) < nodes.get(child, room[child] + 1):
                    nodes[child] = edits
                    todo.append(child)
        return frozenset(nodes.items())

    def after(state: frozenset, letter: str | None) -> frozenset:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits < nodes.get(node, room[node] + 1):
                nodes[node] = edits

        for node, edits in state:
            reach(node, edits + bool(edits or node not in ends))
            for other, child in children[node].items():
                reach(child, edits + (other != letter))
        return closed(nodes)

    alphabet = "".join(sorted({letter for term in terms for letter in term}))
    start = closed({0: 0})
    numbers, moves, todo = {frozenset(): DEAD, start: 1}, {}, [start]
    while todo:
        state = todo.pop()
        row = moves[numbers[state]] = [DEAD]
        for letter in [None, *alphabet]:
            reached = after(state, letter)
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
    table = np.zeros((len(numbers), len(alphabet) + 2), np.int32)
    accepts = np.full((len(numbers), 2), -1, np.int32)
    for state, number in numbers.items():
        table[number] = moves.get(number, DEAD)
        found = [(edits, ends[node][0]) for node, edits in state if node in ends and edits <= ends[node][1]]
        if found:
            accepts[number] = min(found)[::-1]
    return Automaton(_classes(alphabet), table, accepts)


def find_terms(machine: Automaton, text: str) -> list[Hit]:
    """All words of the text that are a term or nearly one, in order."""
    classes = np.append(machine.classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)], 0)
    inside = classes > 0
    start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    at, state, found = start, np.ones(len(start), np.int32), []
    while len(at):
        letter = classes[at]
        ended = (letter == 0) & (machine.accepts[state, 0] >= 0)
        found += zip(start[ended], at[ended], *machine.accepts[state[ended]].T)
        state = machine.moves[state, letter]
        alive = state != DEAD
        start, at, state = start[alive], at[alive] + 1, state[alive]
    return [Hit(*map(int, hit)) for hit in sorted(found)]


@dataclass
class ToxicityModel:
    """innocent: words near a term that clean texts use. weights: by trait. base: toxicity of a text without terms."""

    terms: list[str]
    machine: Automaton
    innocent: frozenset[str]
    weights: np.ndarray
    base: float


def meant_terms(model: ToxicityModel, text: str | None) -> list[Hit]:
    found = find_terms(model.machine, text or "")
    return [hit for hit in found if not hit.edits or text[hit.start : hit.stop].lower() not in model.innocent]


def traits(text: str, hits: list[Hit]) -> np.ndarray:
    """A row of TRAITS for each term found."""
    rows = []
    for i, hit in enumerate(hits):
        before, behind = text[max(0, hit.start - WINDOW) : hit.start], text[hit.stop : hit.stop + WINDOW]
        around = set(WORD.findall(f"{before} {behind}".lower()))
        near = hits[max(0, i - 1) : i] + hits[i + 1 : i + 2]
        repeated = any(abs(hit.start - other.start) <= WINDOW for other in near)
        rows.append((1, hit.edits, bool(OPENING.search(before) and CLOSING.search(behind)), bool(around & REPORTING), bool(around & ADDRESS), repeated))
    return np.array(rows, float).reshape(-1, len(TRAITS))


def _none_meant(weights: np.ndarray, rows: np.ndarray) -> float:
    """Log-probability that none of the terms is meant."""
    return -float(np.logaddexp(0, rows @ weights).sum())


def toxicity(model: ToxicityModel, text: str | None) -> float:
    """Probability that one whole text is toxic."""
    hits = meant_terms(model, text)
    return 1 - (1 - model.base) * float(np.exp(_none_meant(model.weights, traits(text, hits)))) if hits else model.base


def learn_terms(texts: list[str], toxic: list[int], surroundings: int = 5, share: float = 0.02, times: float = 20) -> list[str]:
    """Word stems that toxic texts use at least `times` as often as clean ones.

    A stem counts once for each pair of words around its first place in a text, so copies of a text count
    once. It needs `surroundings` such pairs in toxic texts, and `share` of their number. The shortest stems are taken, made as long as nearly
    all their words allow.
    """

    def uses(label: bool, wanted: dict | None = None) -> dict[str, int]:
        pairs = defaultdict(set)
        for text in (t for t, l in zip(texts, toxic) if bool(l) == label):
            words = ["", *WORD.findall(text.lower()), ""]
            first: dict[str, tuple] = {}
            for before, word, behind in zip(words, words[1:], words[2:]):
                first.setdefault(word, (before, behind))
            stems: dict[str, tuple] = {}
            for word, pair in first.items():
                for n in range(SHORTEST, min(len(word), LONGEST) + 1):
                    if wanted is None or word[:n] in wanted:
                        stems.setdefault(word[:n], pair)
            for stem, pair in stems.items():
                pairs[stem].add(pair)
        return {stem: len(found) for stem, found in pairs.items()}

    uses_of, n_toxic = uses(True), sum(map(bool, toxic))
    often = {stem: n for stem, n in uses_of.items() if n >= max(surroundings, share * n_toxic)}
    clean = uses(False, often)
    rate = times * n_toxic / max(1, len(toxic) - n_toxic)
    longer = defaultdict(list)
    for stem in uses_of:
        longer[stem[:-1]].append(stem)
    taken: set[str] = set()
    for stem in sorted(often, key=lambda stem: (len(stem), stem)):
        if often[stem] + 0.5 >= rate * (clean.get(stem, 0) + 0.5) and not any(stem[:n] in taken for n in range(SHORTEST, len(stem))):
            taken.add(stem)
    found = []
    for stem in taken:
        while longer[stem] and uses_of[child := max(longer[stem], key=uses_of.get)] >= 0.9 * uses_of[stem]:
            stem = child
        found.append(stem)
    return sorted(found)


def train(texts: list[str | None], toxic: list[int], steps: int = 300, rate: float = 0.5, hold: float = 0.01) -> ToxicityModel:
    """Learn terms, innocent words and weights from labelled texts.

    Weights start at TRAITS and are held there as strongly as `hold` says, so traits that the texts don't show
    keep their value. With no rows to learn from, every text scores 0.5.
    """
    texts = [text or "" for text in texts]
    terms = {term: usual_edits(term) for term in learn_terms(texts, toxic)}
    start = np.array(list(TRAITS.values()))
    model = ToxicityModel(list(terms), automaton(terms), frozenset(), start, 0.5)
    near: dict[tuple[int, str], list[int]] = defaultdict(lambda: [0, 0])
    for text, label in zip(texts, toxic):
        for term, word in {(hit.term, text[hit.start : hit.stop].lower()) for hit in find_terms(model.machine, text) if hit.edits}:
            near[term, word][bool(label)] += 1
    innocent = [(term, word) for (term, word), (clean, abusive) in near.items() if clean > abusive]
    crowded = {model.terms[term] for term, n in Counter(term for term, _ in innocent).items() if n >= CROWDED}
    model.machine = automaton({term: 0 if term in crowded else edits for term, edits in terms.items()})
    model.innocent = frozenset(word for _, word in innocent)

    rows, labels, without = [], [], []
    for text, label in zip(texts, toxic):
        if hits := meant_terms(model, text):
            rows.append(traits(text, hits))
            labels.append(bool(label))
        else:
            without.append(bool(label))
    model.base = (sum(without) + 0.5) / (len(without) + 1)
    if rows:
        owner, all_rows, label = np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate(rows), np.array(labels)
        for _ in range(steps):
            meant = 1 / (1 + np.exp(-(all_rows @ model.weights)))
            none = (1 - model.base) * np.exp(np.bincount(owner, np.log1p(-np.minimum(meant, 1 - 1e-9))))
            pull = np.where(label, none / np.maximum(1 - none, 1e-9), -1.0)
            slope = (pull[owner] * meant) @ all_rows / len(rows)
            model.weights = model.weights + rate * (slope - hold * (model.weights - start))
    return model


def is_held_out(key: Column) -> Column:
    """Rows kept out of training: a fifth of all, by a checksum of the key. Null keys are never trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_chars: int = 40_000_000) -> ToxicityModel:
    """Train on labelled documents that aren't held out.

    The sample is bounded: `max_rows` documents, picked evenly by a hash of the key, and of those as many as
    have `max_chars` characters together. If a document has several labels, the toxic one wins.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    labelled = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows).collect()
    toxic = {row.doc_id: row.toxic for row in labelled}
    if not toxic:
        return train([], [])
    held = docs.where(F.col("doc_id").isin(list(toxic)))
    sizes = {row.doc_id: row.n or 0 for row in held.groupBy("doc_id").agg(F.sum(F.length("text")).alias("n")).collect()}
    picked = [key for key in toxic if key in sizes]
    picked = picked[: int(np.searchsorted(np.cumsum([sizes[key] for key in picked]), max_chars, "right"))]
    texts = docs.where(F.col("doc_id").isin(picked)).select("doc_id", "text").collect()
    texts.sort(key=lambda row: (row.doc_id, row.text or ""))
    return train([row.text for row in texts], [toxic[row.doc_id] for row in texts])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic. Null and empty texts score alike."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(model, t) for t in texts], dtype=float)

    return score(text)


def toxic_terms(text: Column, model: ToxicityModel) -> Column:
    """The terms found in a text: the term, its place in characters, and the probability that it is meant."""

    @pandas_udf("array<struct<term string, start int, stop int, edits int, meant double>>")
    def found(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            hits = meant_terms(model, text)
            meant = 1 / (1 + np.exp(-(traits(text, hits) @ model.weights)))
            rows.append([(model.terms[h.term], h.start, h.stop, h.edits, float(m)) for h, m in zip(hits, meant)])
        return pd.Series(rows, dtype=object)

    return found(text)
