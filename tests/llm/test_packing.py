import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import corpus, frame
from tillroll.llm import packing


def test_every_token_lies_in_one_piece_and_sequences_are_full(spark):
    rows = corpus(n=150) + [(900, " ".join(t or "" for _, t, _ in corpus(4)) * 3, "a"), (901, "Don't <|endoftext|>x  \t ﬁ É\u0301 中文\u3000字\u00a0z ΟΔΟΣ", "a")]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).encode
    ids = {i: np.array(encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t, _ in rows}
    got = packing.packed(frame(spark, rows), with_ids=True).toPandas()
    for i, pieces in got.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert list(pieces["start"]) == [0, *pieces["length"].cumsum()[:-1]] and set(pieces["doc_tokens"]) == {len(ids[i])}
        assert np.array_equal(np.concatenate(list(pieces["ids"])), ids[i])
        assert list(pieces["ids_crc32"]) == [zlib.crc32(ids[i][s:s + n].tobytes()) for s, n in zip(pieces["start"], pieces["length"])]
    assert set(got["doc_id"]) == set(ids)
    for _, pieces in got.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= packing.CAPACITY
    assert got["length"].sum() > 0.9 * packing.CAPACITY * (got["sequence_id"].nunique() - 1)


def test_cuts_keep_every_token():
    for n in [*range(1, 9000, 7), 4096, 8192, 2049]:
        assert sum(packing.pieces_of(n)) == n and len(packing.pieces_of(n)) <= n // 4096 + 6


def test_empty_tables_null_ids_and_repeated_rows(spark):
    docs = frame(spark, [(1, "a b", "a"), (1, "a b", "a"), (None, None, "a")])
    assert packing.packed(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.length) for r in packing.packed(docs).collect()) == [(0, 1), (1, 3), (1, 3)]


def test_ids_of_words_by_parts_are_those_of_the_whole_text(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    monkeypatch.setattr(packing, "_WORDS", 50)  # so that words are forgotten and met again
    monkeypatch.setattr(packing, "_PARTS", 30)
    encode, by_words = Tokenizer.from_file(path).encode, packing.WordEncoder(path)
    texts = ["It's it'sx THEY'LL. a''s x's! \u0130stanbul. \u0149a \u017fo \u01c4 e\u0301. \u00d7a a\u00d7 \u00e9\u0301 \u00b2a a\u00b2 a_b a_ _a <|endoftext|>. abc<|endoftext|>",
             "a\tb c\xa0d. e... ...f g.h! 12.5a \u1e9e \u00c5 K \ufb01.", *(t or "" for _, t, _ in corpus(9, 80))]
    texts += [" ".join(chr(97 + (i * k) % 26) * (i % 5 + 1) + chr(97 + i % 26) for i in range(500)) + "." for k in (1, 3, 7)]
    for size in (1, 3, 1, 40):
        for at in range(0, len(texts), size):
            some = texts[at:at + size]
            assert by_words(some) == [np.array(encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in some]
