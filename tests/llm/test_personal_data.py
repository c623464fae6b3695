"""Checked formats against plain matching, and strings that only the classifier finds."""

import hashlib
import re
import time

from smolt.llm import personal_data

# Texts with invented addresses, numbers and keys, made up for the test.
TEXTS = [
    "write to a.b+c@mail.example.com_x@y.example or @no or a@b", "1.2.3.4 and 256.1.1.1, 1.2.3.4.5.6.7.8 or 0255.01.1.1 999",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111", "call +1 (504) 555-2652, or +12 or +1234567890123456789 +",
    "é🙂 x@example.org 🙂 10.0.0.1", "", None, "1 " * 3000, "9" * 5000, "a" * 30000 + "@", "1-" * 9 + "1 4111\x011111\x011111\x011111",
    "a@b.c.d.-e@f.g", "same x@example.org", "same x@example.org", "+1.2.3.4.5.6.7.8.9 5",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sound(kind, match):
    digits = [int(x) for x in match if x.isdigit()]
    luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits)))
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def plain(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if sound(kind, m[0])]


def test_checked_formats(spark, small):
    folder = small.replace("sf0.001", "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x.startswith(k) for x in expected) for k in PATTERNS]
        assert row.spans.split(",")[: len(expected)] == (expected or row.spans.split(",")[:0])
    # Every quoted key after an equals sign is found, and no plain number of a few digits.
    for row in rows:
        own = [texts[row.doc_id][int(a) : int(b)] for k, a, b in (x.split(":") for x in row.spans.split(",") if x) if k in personal_data.ADDED_KINDS]
        assert set(re.findall(r'token = "([0-9a-f]{40})"', texts[row.doc_id])) <= set(own)
        assert not any(re.fullmatch(r"[0-9]{1,8}", x) for x in own)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, x, "s", 1) for i, x in enumerate(TEXTS)], "doc_id long, text string, spans string, _base int")
    found = personal_data.find(docs)
    for row in found.collect():
        own = [f"{x.kind}:{x.start}:{x.stop}" for x in row.spans if x.kind in PATTERNS]
        assert own == plain(row.text), row.text
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[4] == "é🙂 [EMAIL] 🙂 [IP]" and clean[6] is None and clean[2].startswith("card [CARD] or ")
    assert personal_data.find(docs.limit(0)).collect() == []


def test_labelers_that_agree_are_relied_on():
    """Made-up vote counts: three labelers agree, one votes at random."""
    counts = {(1, 1, 1, 1): 50, (1, 1, 1, -1): 50, (-1, -1, -1, 1): 200, (-1, -1, -1, -1): 200, (1, 1, -1, -1): 3}
    chance = personal_data.reliabilities(counts)
    assert min(chance[1, 1, 1, 1], chance[1, 1, 1, -1]) > 0.95 and max(chance[-1, -1, -1, 1], chance[-1, -1, -1, -1]) < 0.05


def test_grouped_numbers_and_values_after_key_words(spark):
    """Invented numbers, keys and passwords, made up for the test, among plain numbers and words."""
    private = {
        "tel 020 7946 0958 now": "020 7946 0958", "call 504 555 2652": "504 555 2652", "phone (504) 555-2652.": "(504) 555-2652",
        "passport X1234567": "X1234567", "password: hunter2secret, then": "hunter2secret",
        "iban GB82 WEST 1234 5698 7654 32": "GB82 WEST 1234 5698 7654 32",
    }
    plain = ["a population of 12 500 000 people", "total 1234567 items", "the key: patience", "page 1234.567 of the volume"]
    texts = [*private, *plain]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts * 20)], "doc_id long, text string")
    for row in personal_data.find(docs).collect():
        own = [row.text[x.start : x.stop] for x in row.spans]
        assert own == ([private[row.text]] if row.text in private else []), row.text


def test_time_grows_with_the_length(spark):
    """Made-up texts of plain numbers, of calls and of addresses, with far more spans than one slice holds."""
    number, call, page = "1234567 20 ", "call +1 (504) 555-2652, ", "at https://example.org/articles/2024/05/some-long-title-of-a-page?x=1 or "
    texts = [number * 90000, call * 30000, page * 10000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = personal_data.find(docs).checkpoint()
    rows = {r.doc_id: r.spans for r in found.collect()}
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert time.monotonic() - began < 60
    assert [(x.kind, x.start, x.stop) for x in rows[1]] == [("phone", 24 * i + 5, 24 * i + 22) for i in range(30000)]
    assert clean[1] == "call [PHONE], " * 30000
    assert rows[2] == [] and clean[2] == texts[2]
