"""Fill-in-the-middle outputs against texts put together by hand, and their way back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tickerflow.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\U0001f600\r\n" * 5 + "end", "x<S>y\nz", "<\n<S\n<P", "line\n" * 50_000, "long " * 300_000, "a\nb"]


def _plain(key, text, percent, seed=7):
    """The output as text, from a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or chosen % 100 >= percent:
        return len(lines), "plain", None, None, text
    first, second = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_outputs_equal_plain_ones_and_lead_back(spark, percent):
    rows = [(i, t, "clashing", 5) for i, t in enumerate(TEXTS * 3)] + [(None, "a\nb\nc", None, None), (4, "one line", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, pieces int")
    text = F.col("text")
    made = fim.rearranged(docs, percent=percent).withColumns({"output": fim.text_of(text, F.col("pieces")), "digest": fim.digest_of(text, F.col("pieces"))})
    made = made.withColumn("back", fim.text_of(F.col("output"), fim.original_pieces(F.col("output"), F.col("form"))))
    got = made.select("doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars", "output", "digest", "back").collect()
    assert len(got) == len(rows)
    for key, text, *found, digest, back in got:
        assert tuple(found) == _plain(key, text, percent)
        assert digest == hashlib.sha256(found[-1].encode()).hexdigest() and back == (text or "")
    assert len({r.form for r in got}) == 3


def test_no_documents(spark):
    assert fim.rearranged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
