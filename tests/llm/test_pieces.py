"""Piece ids equal those of the SentencePiece library, and decode to the text."""

import numpy as np
import sentencepiece

from beatline.llm import pieces

TEXTS = [
    "", " ", "  a  b", "Hello  world\n\n x", "é日本語 😀 ok", "</s>[INST] ok <s>", "a\tb", "<0x0A>", "ﬁ①², x².", "\x00q\r\n", "====----  //",
]


def test_same_as_library(prose):
    raw = pieces.read_model()
    texts = TEXTS + [prose(i, 40) for i in range(30)]
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    model = pieces.PieceModel(raw)
    ids, counts = model.encode([t.encode() for t in texts])
    found = np.split(ids, np.cumsum(counts)[:-1])
    assert [x.tolist() for x in found] == library.encode(texts)
    assert [model.decode(x) for x in found] == texts


def test_columns(table):
    raw = pieces.read_model()
    rows = pieces.encode_documents(table([None, "", "a b", "a b"]).withColumn("token_ids", pieces.F.lit(1)), raw)
    decoded = rows.select("doc_id", "token_ids", pieces.decode_pieces(raw).alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in decoded] == ["", "", "a b", "a b"] and decoded[0].token_ids == []
    assert pieces.encode_documents(table([]), raw).count() == 0
