"""Counts against plain loops, and a cascade that keeps the same texts in any order."""

import itertools
import re
from collections import Counter

import pyarrow as pa
import pytest

from smolt.llm import quality_rules as rules

# Made-up texts, odd ones included.
TEXTS = [
    "", " \n ", "one two three one two three", "a a a a a", "x | y | z $ # *", "line one\nline one\n\n\nline one\nother", "a b c a b",
    " ".join(f"word{i} is" for i in range(80)), "BUY NOW " * 60, "buy now or never " * 60, "é ñ\x0bü\x85ß 漢字", "1 2 3 4 " * 30,
    "\n".join(f"line {i % 9} has some words of its own" for i in range(30)), "w" * 4000,
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts():
    seen = rules.Texts(pa.array(TEXTS, pa.large_string()))
    found = zip(*(getattr(seen, name).tolist() for name in rules.COUNTS))
    assert [list(x) for x in found] == [plain(text) for text in TEXTS]


@pytest.mark.parametrize("first", range(len(rules.RULES)))
def test_order_changes_no_verdict(first):
    texts = pa.array(TEXTS, pa.large_string())
    alone = [any(rule.broken(rules.Texts(texts))[i] for rule in rules.RULES) for i in range(len(TEXTS))]
    for turn in itertools.islice(itertools.permutations(rules.RULES), first * 700, first * 700 + 12):
        named = rules.first_broken(texts, turn)
        assert [name is not None for name in named] == alone


def test_documents(spark, small):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate([*TEXTS, None, TEXTS[2]])], "doc_id long, text string, n_words int")
    judged = rules.judge(docs).orderBy("doc_id").collect()
    assert len(judged) == len(TEXTS) + 2 and judged[7].broken_rule is None and judged[-2].broken_rule == "few_words"
    assert rules.judge(docs.limit(0)).collect() == []
    found = rules.document_quality(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet")
    wrong = found.join(labels, "doc_id").where("kept != (quality = 1) and not base_failed")
    assert wrong.count() == 0 and found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
