"""The whole preparation of a corpus, on a small table."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cropbook.llm.packing import END_OF_DOCUMENT

WORDS = "river stone market garden window letter summer valley engine paper harbour candle".split()


def test_a_prepared_corpus_holds_each_clean_text_once(spark, tmp_path):
    # Texts, labels and the credential are made up for the test.
    plain = [" ".join(f"{WORDS[(i + k) % 12]}{i}x{k}" for k in range(1, 80)) for i in range(60)]
    toxic = [f"you are stupid idiots and worthless trash number{i}" for i in range(60)]
    near = plain[3] + " afterthought"
    secret = plain[4].replace(" ", " own ", 40) + " pwd: xK9!vQ2#mL7p"
    texts = plain + toxic + [plain[0], plain[1].replace(" ", "\n"), near, secret, None, ""]
    docs = [(i, t, "en", "own", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(60 <= i < 120)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(i.pop() == END_OF_DOCUMENT for i in ids.values())
    got = {doc_id: library.decode(i, skip_special_tokens=False) for doc_id, i in ids.items()}
    kept_near = min(got.keys() & {3, 122})
    want = {i: t for i, t in enumerate(plain) if i != 3} | {
        kept_near: texts[kept_near], 123: secret.replace("xK9!vQ2#mL7p", "[SECRET]"), 124: ""}
    assert got == want
