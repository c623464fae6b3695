"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if it breaks no rule, so a rule need only look at documents that all rules before it let pass. What
each rule costs and how much it rejects is measured on a sample, and the rules run in the order of rejections per second.
The order changes the time taken, never the documents kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt.llm.words import documents, per_text, word_numbers

#: Documents that the costs and rejections of the rules are measured on.
SAMPLE_ROWS = 500
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Texts:
    """An array of texts and what rules may ask of them, worked out when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        return word_numbers(self.texts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text's words of a value given for each distinct word."""
        codes, ends, _ = self.words
        return np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends], prepend=0)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words[1], prepend=0)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.per_word(pc.utf8_length(self.words[2]).to_numpy(zero_copy_only=False).astype(np.int64))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return pc.count_substring_regex(self.texts, SYMBOLS).to_numpy(zero_copy_only=False)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and how many of them equal an earlier one of the same text."""
        lists = pc.split_pattern(self.texts, "\n")
        rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        coded = pc.list_flatten(lists).dictionary_encode()
        number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        full = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
        rows, number = rows[full[number]], number[full[number]]
        n = np.bincount(rows, minlength=len(lists))
        different = np.unique(rows * len(coded.dictionary) + number) // max(1, len(coded.dictionary))
        return n, n - np.bincount(different, minlength=len(lists))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self.lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that lie in a run of three words which the text has twice or more."""
        codes, ends, distinct = self.words
        owner = np.repeat(np.arange(len(ends)), self.n_words)
        if len(codes) < 3:
            return np.zeros(len(ends), np.int64)
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        codes = codes.astype(np.int64)
        pair = np.unique(codes[inside] * len(distinct) + codes[inside + 1], return_inverse=True)[1]
        run = np.unique(pair * len(distinct) + codes[inside + 2], return_inverse=True)[1]
        _, which, times = np.unique(owner[inside] * (run.max(initial=0) + 1) + run, return_inverse=True, return_counts=True)
        again = inside[times[which] > 1]
        covered = np.zeros(len(codes), bool)
        for place in range(3):
            covered[again + place] = True
        return np.bincount(owner[covered], minlength=len(ends))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        letters = pc.match_substring_regex(self.words[2], r"\p{L}").to_numpy(zero_copy_only=False)
        return self.per_word(letters.astype(np.int64))

    @cached_property
    def n_shouted_words(self) -> np.ndarray:
        shouted = pc.match_substring_regex(self.words[2], r"^\P{L}*\p{Lu}[\p{Lu}\P{L}]*\p{Lu}\P{L}*$")
        return self.per_word(shouted.to_numpy(zero_copy_only=False).astype(np.int64))


@dataclass(frozen=True)
class Rule:
    """A named test; `broken` gives True for each text to reject."""

    name: str
    broken: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few_words", lambda t: t.n_words < MIN_WORDS),
    Rule("repeated_runs", lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    # One refrain in a text of a few lines is no fault.
    Rule("repeated_lines", lambda t: (t.lines[1] >= 4) & (10 * t.lines[1] > 3 * t.lines[0])),
    Rule("words_without_letters", lambda t: 10 * t.n_letter_words < 7 * t.n_words),
    Rule("shouting", lambda t: 10 * t.n_shouted_words > 3 * t.n_words),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on the first `rows` texts of `docs`, best first."""
    texts = pa.array([row.text or "" for row in docs.select("text").take(rows)], pa.large_string())

    def rejections_per_second(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = int(np.sum(rule.broken(Texts(texts))))
        return rejected / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=rejections_per_second, reverse=True))


def first_broken(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Name of the first rule that each text breaks, None where it breaks none; later rules see only the rest."""
    names = np.full(len(texts), None, object)
    left, seen = np.arange(len(texts)), Texts(texts)
    for rule in rules:
        broken = rule.broken(seen)
        names[left[broken]] = rule.name
        if broken.any():
            left = left[~broken]
            if not len(left):
                break
            # What is known of the texts is worked out anew only once enough of them have gone.
            seen = Texts(texts.take(pa.array(left))) if broken.sum() > len(broken) // 8 else _without(seen, broken)
    return names


def _without(seen: Texts, broken: np.ndarray) -> Texts:
    """The texts that are left, with the counts already made of them."""
    left = Texts(seen.texts.filter(pa.array(~broken)))
    for name, value in vars(seen).items():
        if isinstance(value, np.ndarray):
            vars(left)[name] = value[~broken]
        elif name == "lines":
            left.lines = tuple(x[~broken] for x in value)
        elif name == "words":
            codes, ends, distinct = value
            sizes = np.diff(ends, prepend=0)
            left.words = codes[np.repeat(~broken, sizes)], np.cumsum(sizes[~broken]), distinct
    return left


def judge(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """`docs` with `broken_rule`, the first rule of the cascade that its column `text` breaks, null for texts to keep.

    Without `rules` the cascade is ordered on a sample of `docs`. A null text counts as empty. All rows and other columns
    are kept; a column of that name is replaced. Which of several broken rules is named depends on the order.
    """
    ordered = order_rules(docs) if rules is None else rules
    verdict = per_text("rule string", lambda texts: [first_broken(texts, ordered)])
    return docs.withColumn("broken_rule", verdict("text")["rule"])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    ordered = order_rules(docs)

    def work(texts: pa.Array) -> list:
        seen = Texts(texts)
        counts = [getattr(seen, name) for name in COUNTS]
        failed = (seen.n_words < MIN_WORDS) | (100 * seen.n_repeat_words > MAX_REPEAT_PERCENT * seen.n_words)
        return [*counts, failed, first_broken(texts, ordered)]

    found = per_text(", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, broken_rule string", work)
    return docs.select("doc_id", found("text").alias("found")).select(
        "doc_id", *(f"found.{name}" for name in COUNTS), "found.base_failed",
        F.expr("found.broken_rule is null").alias("kept"), "found.broken_rule",
    )
