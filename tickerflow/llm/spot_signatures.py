"""Document fingerprints from spot signatures, computed with DataFrame functions alone.

Common words are the anchors of a text. The signature of an anchor is the chain of the next content
words after it. In longer stretches without anchors, the words themselves choose where further chains
start, so every part of a text has signatures. Edits change only the chains they touch. A fingerprint is
the set of a text's signatures, and two are as alike as their sets (Jaccard).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most frequent words of English, German, French and Spanish, for texts without a corpus to count.
ANCHORS = "the a of and to in is der die das und von le la les de et que el los en y".split()
CHAIN = 3
#: Of so many neighbouring chains in a stretch without anchors, at least one is a signature.
NEIGHBOURS = 4
#: How many words become anchors at most. They are OUTSTANDING times as frequent as the word at rank COMMON, or the last one.
MOST_ANCHORS, COMMON, OUTSTANDING = 40, 320, 3
#: Scripts without spaces between words; each character counts as a word. None of them has a character
#: below U+0E00, and looking up the script of every Latin letter would take most of the time.
UNSPACED = r"([\u0E00-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"
FIRST_KEY = -(2**63)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def plain_words(text: Column) -> Column:
    """The words in lower case with one space between them, and one or two at both ends."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, UNSPACED, " $1 ")).otherwise(lower)
    return F.concat(F.lit(" "), F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def frequent_words(texts: DataFrame, text: str = "text") -> list[str]:
    """Words that stand out by their number in all the texts together, most frequent first."""
    words = texts.select(F.explode(F.split(plain_words(F.col(text)), " ")).alias("word")).where("word <> ''")
    top = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON).collect()
    return [r.word for r in top[:MOST_ANCHORS] if r.n >= OUTSTANDING * top[-1].n]


def _chosen_chains(stretch: Column) -> Column:
    """The least hash of every NEIGHBOURS neighbouring chains. It depends on nothing but their words."""
    chain = lambda words: lambda word, i: F.hash(F.concat_ws(" ", word, *(F.get(words, i + k) for k in range(1, CHAIN))))
    chains = bind(F.split(F.trim(stretch), " "), lambda words: F.transform(F.slice(words, 1, F.size(words) - (CHAIN - 1)), chain(words)))
    least = lambda c: lambda first, i: F.least(first, *(F.get(c, i + k) for k in range(1, NEIGHBOURS)))
    return bind(chains, lambda c: F.transform(F.slice(c, 1, F.size(c) - (NEIGHBOURS - 1)), least(c)))


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """Sorted distinct hashes of chains of CHAIN content words: after each anchor, at the start, and in long stretches without anchors.

    Letter case, punctuation and white space don't matter. A shorter chain at the end of the text counts as
    well. In texts of anchors alone, these count as content. Null and empty texts have the hash of an empty chain.
    """
    least = CHAIN + NEIGHBOURS - 1
    is_long = lambda part: (F.length(part) >= 2 * least - 1) & (F.size(F.split(F.trim(part), " ")) >= least)
    chain = lambda all_of: lambda part, i: F.hash(F.substring_index(F.trim(F.concat_ws(" ", part, *(F.get(all_of, i + k) for k in range(1, CHAIN)))), " ", CHAIN))
    found = lambda all_of: F.concat(F.transform(all_of, chain(all_of)), F.flatten(F.transform(F.filter(all_of, is_long), _chosen_chains)))
    # The possessive ++ loops where + would recurse for each anchor of a long run and overflow the stack.
    between = lambda words: F.split(words, f" (?:(?:{'|'.join(anchors)}) )++") if anchors else F.array(words)
    stretches = lambda words: bind(between(words), lambda parts: F.when(F.concat_ws("", parts) == "", F.array(words)).otherwise(parts))
    return bind(plain_words(text), lambda words: bind(stretches(words), lambda all_of: F.sort_array(F.array_distinct(found(all_of)))))


def fingerprint_text(found: Column) -> Column:
    return F.array_join(found, " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1.

    It can't exceed the ratio of the set lengths: pairs whose ratio is under `least` get 0 without a comparison.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    exact = bind(F.size(F.array_intersect(a, b)), lambda both: both / (shorter + longer - both))
    return F.when(shorter < least * longer, F.lit(0.0)).otherwise(exact)


def with_next_row(rows: DataFrame, key: str, values: list[str], parts: int) -> DataFrame:
    """Each row with `next_` values from the row after it by key; the last row is followed by the first.

    Equal keys are ordered by a hash of the values, and null keys come first. The rows are dealt once, into
    `parts` key ranges of about equal size. The first rows of a range also visit the range before it, so
    that its last row finds its successor there.
    """
    keyed = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(FIRST_KEY)))
    cuts = [i / parts for i in range(1, parts)]
    first, bounds = keyed.agg(F.min("_key"), F.percentile_approx("_key", cuts or [0.5], 10_000)).first()
    bounds = sorted({b for b in bounds or [] if b > first}) if cuts else []
    home = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("_key"))) if bounds else F.lit(0)
    visits = [F.struct(F.col("_home").alias("part"), F.lit(0).alias("visit"))]
    visits.append(F.when(F.col("_key").isin(bounds), F.struct((F.col("_home") - 1).alias("part"), F.lit(1).alias("visit"))))
    visits.append(F.when(F.col("_key") == F.lit(first), F.struct(F.lit(len(bounds)).alias("part"), F.lit(2).alias("visit"))))
    dealt = keyed.withColumn("_home", home).withColumn("_at", F.explode(F.filter(F.array(*visits), lambda v: v.isNotNull())))
    in_order = Window.partitionBy("_at.part").orderBy("_at.visit", "_key", F.xxhash64(*values))
    followed = dealt.select("*", *(F.lead(v).over(in_order).alias(f"next_{v}") for v in values))
    return followed.where(F.col("_at.visit") == 0).drop("_key", "_home", "_at")


def edited_neighbours(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of every document and of its text with the second half taken from the next document.

    The last half of the characters (rounded down) gives way to as many from the start of the next text by
    doc_id, or to all of it if it is shorter. Both fingerprints are compared, and so are those of neighbours.
    The anchors are the frequent words of these documents, so fingerprints of different corpora don't compare.
    """
    anchors = frequent_words(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("found", signatures(F.col("text"), anchors))
    pairs = with_next_row(rows, "doc_id", ["text", "found"], parts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    both = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "found", "next_found", edited.alias("edited")).withColumn("edited_found", signatures(F.col("edited"), anchors))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("found")).alias("fingerprint"),
        fingerprint_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )
