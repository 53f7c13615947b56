import os

import sentencepiece

from forkline.llm.piece_encoding import decode_pieces, encode_pieces


def test_equal_to_the_library_for_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  ", "  a   b ", "▁a▁▁b", "line\nline\t x", "é e\u0301 \U0001f600 中文 字",
             "</s> <unk> <s>", "x" * 3000, " " * 40, "tab\t \t", "\u00a0a\u00a0 b", "word " * 5000, "\x00 \x01", "12345 67"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = docs.select("id", encode_pieces("text", path).alias("ids")).select("id", "ids", decode_pieces("ids", path).alias("back"))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["id"]: r for r in rows.collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert found[i]["ids"] == ids, repr(text)[:40]
        assert found[i]["back"] == model.decode(ids)
