"""Find every byte string of a given length that occurs more than once, by prefix-free parsing.

Rolling-hash triggers cut texts into phrases: of the short byte runs that start in the first
half of a string, the one with the smallest hash is its trigger, so equal strings have their trigger at the same
place wherever they stand. Strings with one trigger follow each other and share a phrase, the
bytes from the trigger on that all of them hold. A phrase that the dictionary holds once rules out all its
strings at once, which is nearly everything in ordinary text. A phrase with equal surroundings
wherever it occurs repeats all its strings. Where surroundings differ, the strings are cut into
shorter runs with longer phrases of their own, and last into single strings.

Strings are ordered by hash instead of alphabetically: to find equal ones, equal neighbours are all that
an order has to give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved
from tillroll.llm.hashing import Spans, U

LENGTH = 400
TRIGGER = 16
#: Bytes of a text that are parsed at once; the next part begins where this one's last string starts.
PART = 1 << 19
#: Strings of one phrase that are compared at once where surroundings differ, before single ones are.
BLOCK = 16


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive numbers."""
    n = len(h)
    grid = np.full(-(-n // width) * width, np.iinfo(U).max, U)
    grid[:n] = h
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def _cores(spans: Spans, trigger: np.ndarray, first: np.ndarray, last: np.ndarray, width: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut each run of strings into blocks by their distance to the trigger, ``width`` strings a block.

    Returns, per block: the row it comes from, the hash of the bytes that all strings of a whole
    block share, the hash of all bytes the block covers, and its first and last string.
    """
    low = (trigger - last) // width
    count = (trigger - first) // width - low + 1
    row = np.repeat(np.arange(len(count)), count)
    block = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
    core = trigger[row] - width * block
    start, end = np.maximum(first[row], core - width + 1), np.minimum(last[row], core)
    around = spans.of(start, end + length) * U(1_000_003) + (core - start).astype(U)
    return row, spans.of(core, core - width + 1 + length), around, start, end


def phrases(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Per trigger: the hash of its phrase, of its whole surroundings, its place, and the first and last string it governs."""
    width = length // 2 - TRIGGER + 1
    found = []
    for at in range(0, len(data) - length + 1, PART):
        part = data[at : at + PART + length - 1]
        spans = Spans(part)
        count = len(part) - length + 1
        place = np.arange(len(part) - TRIGGER + 1, dtype=U)
        low = U((1 << 20) - 1)  # the hash above, the place below: equal hashes fall to the rightmost
        least = _smallest((spans.every(TRIGGER) & ~low) | (low - place), width)[:count]
        trigger = (low - (least & low)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
        last = np.r_[first[1:], count] - 1
        trigger = trigger[first]
        _, phrase, around, _, _ = _cores(spans, trigger, first, last, width, length)
        found.append((phrase, around, trigger + at, first + at, last + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, U), np.zeros(0, U), *[np.zeros(0, int)] * 3)


def _key() -> list[Column]:
    """A document is its id and its text, so that rows which share an id are told apart."""
    return [F.col("doc_id"), F.xxhash64("text").alias("copy")]


def _bytes(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def parsed(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per phrase of each text: doc_id, copy, phrase, around, trigger, first, last."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, copies = batch["doc_id"].astype("Int64").array, batch["copy"].to_numpy()
            rows, size = [], 0
            for i, text in enumerate(batch["text"]):
                found = phrases(_bytes(text), length)
                rows.append((np.full(len(found[0]), i), *found))
                size += len(found[0])
                if size > 200_000 or i == len(batch) - 1:
                    at, phrase, around, trigger, first, last = (np.concatenate(x) for x in zip(*rows))
                    yield pd.DataFrame({"doc_id": ids[at], "copy": copies[at], "phrase": phrase.astype(np.int64), "around": around.astype(np.int64), "trigger": trigger, "first": first, "last": last})
                    rows, size = [], 0

    return docs.filter(F.length("text") >= length // 4).select(*_key(), "text").mapInPandas(parse, "doc_id long, copy long, phrase long, around long, trigger long, first long, last long")


def _with_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows by (doc_id, copy), each with the text of its document."""
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("of"), "text")
    return rows.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of"))).drop("id", "of")


def _sorted_out(rows: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """Split phrases into those whose strings all repeat, and one of each kind that must be looked at more closely.

    A phrase that occurs once has no repeated string and falls out.
    """
    shared = rows.groupBy(*keys).agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike")).filter("n > 1").drop("n")
    again = saved(rows.join(saved(shared, f"shared_{name}"), keys), f"repeated_{name}")
    # Where surroundings differ: those that occur twice repeat in full, the others in part at most.
    place = ["doc_id", "copy", "trigger", "first", "last"]
    kinds = again.filter("not alike").groupBy(*keys, "around").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one"))
    kinds = saved(kinds, f"kinds_{name}")
    twice = again.filter("not alike").join(kinds.filter("n > 1").select(*keys, "around"), [*keys, "around"])
    spans = again.filter("alike").select("doc_id", "copy", "first", "last").union(twice.select("doc_id", "copy", "first", "last"))
    return spans, kinds.select("phrase", "one.*")


def _finer(docs: DataFrame, kinds: DataFrame, width: int, length: int) -> DataFrame:
    """The same strings in phrases of ``width`` strings each; ``parent`` is the phrase they were in."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, copies = batch["doc_id"].astype("Int64").array, batch["copy"].to_numpy()
            found, size = [], 0
            for i, (text, *own) in enumerate(zip(batch["text"], batch["phrases"], batch["triggers"], batch["firsts"], batch["lasts"])):
                spans = Spans(_bytes(text))
                for at in range(0, len(own[0]), 2000):
                    phrase, trigger, first, last = (np.asarray(x[at:at + 2000], np.int64) for x in own)
                    row, *cores = _cores(spans, trigger, first, last, width, length)
                    found.append((np.full(len(row), i), phrase[row], trigger[row], *cores))
                    size += len(row)
                    if size > 200_000:
                        yield rows(ids, copies, found)
                        found, size = [], 0
            if found:
                yield rows(ids, copies, found)

    def rows(ids: pd.api.extensions.ExtensionArray, copies: np.ndarray, found: list[tuple]) -> pd.DataFrame:
        at, parent, trigger, phrase, around, first, last = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"doc_id": ids[at], "copy": copies[at], "parent": parent, "phrase": phrase.astype(np.int64), "around": around.astype(np.int64),
                             "trigger": trigger, "first": first, "last": last})

    by_text = kinds.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("phrase", "trigger", "first", "last")).alias("own"))
    columns = [F.col(f"own.{c}").alias(f"{c}s") for c in ("phrase", "trigger", "first", "last")]
    schema = "doc_id long, copy long, parent long, phrase long, around long, trigger long, first long, last long"
    return _with_text(docs, by_text).select("doc_id", "copy", "text", *columns).mapInPandas(cut, schema)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, copy, start, end): stretches of bytes that repeated strings cover; they may overlap."""
    spans, kinds = _sorted_out(saved(parsed(docs, length), "phrases"), ["phrase"], "phrases")
    for width, name in ((BLOCK, "blocks"), (1, "strings")):
        finer = saved(_finer(docs, kinds, width, length), name)
        found, kinds = _sorted_out(finer, ["parent", "phrase"], name)
        spans = spans.union(found)
    return spans.select("doc_id", "copy", F.col("first").alias("start"), (F.col("last") + length).alias("end"))


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes outside all repeats.

    Every copy goes, the first one too. Null texts are empty, and texts under ``length`` bytes
    stay whole. Repeated rows count as documents that repeat each other.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("id"), F.col("copy").alias("of"), F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    rows = docs.select(*_key(), "text").join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                data, kept, at, runs = _bytes(text), [], 0, 0
                for start, end in zip(starts if starts is not None else (), ends if ends is not None else ()):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), runs, kept))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "kept": kept})

    return rows.select("doc_id", "text", "starts", "ends").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, the removed ones, their runs, and the SHA-256 and text of what is kept.

    In the text, characters of which only some bytes were removed show as replacement characters.
    """
    kept = F.make_valid_utf8(F.col("kept").cast("string"))
    return without_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), kept.alias("kept_text"))
