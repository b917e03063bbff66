"""Token ids of whole documents, by a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenIds(dict):
    """Token ids of single words as little-endian 32-bit integers, remembered for up to twice ``limit`` words.

    Text repeats its words, so most of a document costs one lookup a word. That is exact for
    tokenizers that drop white space and case and join neither words nor letters and marks,
    which the constructor tries out. When the memory is full, words not seen since it last was
    are forgotten.
    """

    def __init__(self, tokenizer_json: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.limit, self.older = limit, {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = [self._plain("some"), self._plain("words"), *map(self._ids, (",", "12", "more", "!!"))]
        if self._ids("Some words,\n 12 more!!") != b"".join(parts):
            raise ValueError("this tokenizer joins words with others, or with marks, or minds their case")

    def _ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        """Ids of a word of a-z, which is one piece as it stands and needs the vocabulary only."""
        return np.asarray([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            core = word.rstrip(".,!?")
            if core != word and core[-1:].isalpha():
                ids = self[core] + self[word[len(core) :]]
            elif word.isascii() and word.isalpha():
                ids = self._plain(word) if word.islower() else self[word.lower()]
            else:
                ids = self._ids(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def word_token_ids(tokenizer_json: str) -> WordTokenIds:
    """The words already encoded stay known to later tasks of the same Python process."""
    return WordTokenIds(tokenizer_json)


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, keep_ids: bool = True) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and, if wanted, ``ids`` (binary, little-endian 32-bit integers).

    A null or empty text has no ids besides ``end_id``. The other columns of ``docs`` stay; a
    column already named ``n_tokens`` or ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "ids")]
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = b"" if end_id is None else np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_token_ids(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [words.encode(t or "") + end for t in part.column("text").to_pylist()]
                columns = [part.column(c) for c in kept] + [pa.array([len(x) // 4 for x in ids], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * keep_ids, names)

    names = [*kept, "n_tokens", *["ids"] * keep_ids]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_tokens"), *[F.lit(b"").alias("ids")] * keep_ids).schema
    return docs.select(*kept, "text").mapInArrow(encode, schema)
