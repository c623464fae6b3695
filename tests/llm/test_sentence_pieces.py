"""Pieces equal the sentencepiece library's for whole texts, and decode to the texts."""

from smolt.llm import sentence_pieces
from smolt.llm.words import tokenizer_file

# Made-up texts, odd ones included.
TEXTS = [
    "The thing is, it works.", "", None, " ", "   three", "tail  ", "two  spaces   three", "line\nline\n\n  x\ttab\r\n", "é ñ 漢字 🙂 ﷽ ",
    "▁ marks ▁▁x", " " * 40 + "a", "a" * 3000, "same", "same", "<s> </s> <unk> <0x0A>", " nb em", "x\x0by",
]


def test_same_pieces_and_texts(spark, small):
    path = tokenizer_file("piece_bpe_32k.model")
    original = sentence_pieces._codec(path).original
    made = spark.createDataFrame([(i, x, 7) for i, x in enumerate(TEXTS)], "doc_id long, text string, restored int")
    docs = made.unionByName(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"), True)
    coded = sentence_pieces.encode(docs, path)
    rows = coded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.piece_ids == original.encode(row.text or ""), row.text
        assert row.restored or "▁" in row.text
    assert sum(row.differing_runs for row in rows) < 20
    for row in sentence_pieces.decode(coded.withColumnRenamed("text", "before"), path).collect():
        assert row.text == (row.before or "").replace("▁", " ")
    assert sentence_pieces.encode(docs.limit(0), path).collect() == []
