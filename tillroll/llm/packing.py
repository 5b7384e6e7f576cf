"""Pack tokenised documents into training sequences of equal length, by Harmonic packing.

Lengths fall into reciprocal classes: a piece that fits k times into a sequence, but not k + 1 times,
belongs to class k, and each sequence of class k holds k such pieces. Classes need nothing from
each other, so any number of workers pack at once. Documents are cut where that fills
sequences better: a length well below its class's share gives up a piece of exactly the next
smaller share. What is too few for a last full sequence of its class shares sequences with
the rest of other classes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CAPACITY = 4096
END = 2
VOCABULARY = "word_bpe_49k.json"
#: Pieces up to this length are never cut further; a class wastes at most its piece length.
SHORT = 256
#: Share of a sequence that a class may leave empty.
SLACK = 0.01
#: A lane is packed by one task: so many characters and documents at most, on average.
LANE_CHARS, LANE_DOCS = 16_000_000, 4_000
#: Words, and parts of words, that an encoder keeps before it forgets those that it no longer meets. It holds about twice as many.
_WORDS, _PARTS = 100_000, 300_000
#: Latin letters (without the dotted capital I, which is two letters in lower case), then ASCII signs.
_LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")


def pieces_of(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths to cut a document into, in order."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        piece = rest if rest <= SHORT or capacity - k * rest <= SLACK * capacity else capacity // (k + 1)
        out.append(piece)
        rest -= piece
    return out


class _Known(dict):
    """What was encoded before. When it is full, what isn't used again until it is full once more is forgotten."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def forget(self) -> None:
        """Make room, if there is need. Only between calls: in one, everything recalled must stay."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def recall(self, keys: set) -> list:
        """The keys that have to be encoded; all others are at hand afterwards."""
        unknown = []
        for key in keys:
            if key in self:
                continue
            found = self.older.get(key)
            if found is None:
                unknown.append(key)
            else:
                self[key] = found
        return unknown


class WordEncoder:
    """Token ids of whole texts by way of their words, each of which is encoded once.

    The vocabulary lower-cases a text, splits it at white space, and then between letters and signs. So a
    text's ids are those of its words in a row, and those of a word of Latin letters with signs behind it are the ids
    of both parts. Few different parts make up many different words. Parts of letters are
    encoded many at a time: their last tokens, which are marked, tell them apart.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.words, self.parts = Tokenizer.from_file(path), _Known(_WORDS), _Known(_PARTS)
        # Lower-case letters between spaces need no further preparation.
        self.for_letters = Tokenizer.from_file(path)
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        self.words.forget()
        self.parts.forget()
        words = [text.replace("\n", " ").split(" ") for text in texts]
        unknown = self.words.recall(set().union(*words))
        split = [(word, m[1].lower(), m[2]) for word in unknown if (m := _LETTERS_AND_SIGNS.fullmatch(word))]
        self._learn_letters(self.parts.recall({letters for _, letters, _ in split}))
        signs = self.parts.recall({signs for _, _, signs in split})
        self.parts.update(self._encoded(signs))
        self.words.update({word: self.parts[letters] + self.parts[signs] for word, letters, signs in split})
        self.words.update(self._encoded([word for word in unknown if word not in self.words]))
        return [b"".join(map(self.words.__getitem__, each)) for each in words]

    def _encoded(self, some: list[str]) -> dict[str, bytes]:
        out = {}
        for i in range(0, len(some), 5000):
            part = some[i:i + 5000]
            out.update((word, array("I", found.ids).tobytes()) for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        return out

    def _learn_letters(self, some: list[str]) -> None:
        for i in range(0, len(some), 200):
            part = some[i:i + 200]
            ids = np.array(self.for_letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends, data, start = (np.flatnonzero(self.is_last[ids]) + 1) * 4, ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.parts[word], start = data[start:end], end


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process: what it knows serves all tasks that run there."""
    return WordEncoder(path)


def _runs(texts: list, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; null as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text if isinstance(text, str) else "")
        size += len(run[-1])
        if size > chars:
            yield run
            run, size = [], 0
    yield run


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, and its ids if asked for.

    Each document's ids end with the end token; a null or empty text is that token alone.
    ``tokenizer_dir`` holds the vocabulary on every machine; TOKENIZER_DIR names it by default.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            ids_of, done = batch["doc_id"].astype("Int64").array, 0
            for run in _runs(batch["text"]):  # a batch can hold far more tokens than a worker should keep at once
                rows = []
                for i, ids in enumerate(encode(run), done):
                    ids += end
                    start = 0
                    for length in pieces_of(len(ids) // 4):
                        part = ids[4 * start:4 * (start + length)]
                        rows.append((i, start, length, zlib.crc32(part), len(ids) // 4, *([np.frombuffer(part, "<i4")] if with_ids else [])))
                        start += length
                done += len(run)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])])
                yield out.assign(doc_id=ids_of[out["doc_id"].to_numpy(int)])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def lane_packed(pieces: pd.DataFrame, capacity: int = CAPACITY) -> pd.DataFrame:
    """Give every piece of a lane its sequence (from 0) and its offset there."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    length = pieces["length"].to_numpy()
    k = capacity // length
    first = np.searchsorted(-length, -(capacity // k), side="left")  # of the class, as lengths fall
    place = np.arange(len(k)) - first
    count = np.bincount(k, minlength=capacity + 1)[k]
    full = place < count // k * k
    group = np.cumsum(full & (place % k == 0)) - 1
    n, room = int(group[-1]) + 1 if len(group) else 0, []
    for i in np.flatnonzero(~full):  # first fit, longest first
        at = next((j for j, left in enumerate(room) if left >= length[i]), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= length[i]
        group[i] = n + at
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(length[order])
    opens = np.r_[True, np.diff(group[order]) > 0] if len(order) else np.zeros(0, bool)
    offset = np.empty(len(order), np.int64)
    begins = ends - length[order]
    offset[order] = begins - np.maximum.accumulate(np.where(opens, begins, 0))
    return pieces.assign(sequence=group, offset=offset)


def packed(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every token of every document in exactly one piece, every piece in a sequence.

    Adds sequence_id and offset to the pieces; offsets in a sequence run from 0 without gaps.
    Repeated rows and null ids are packed like any others; an empty table gives no pieces.
    """
    n, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    lanes = max(1, -(-chars // LANE_CHARS), -(-n // LANE_DOCS))
    pieces = tokenised_pieces(docs, tokenizer_dir, with_ids)

    def pack(lane: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = lane_packed(rows)
        return out.assign(sequence_id=(int(lane[0]) << 32) + out["sequence"])[[*names, "sequence_id", "offset"]]

    names = pieces.columns
    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return pieces.groupBy(F.pmod(F.xxhash64("doc_id", "start"), F.lit(lanes)).alias("lane")).applyInPandas(pack, schema)
