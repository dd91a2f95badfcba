"""Token ids of whole documents, by a public tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 1_000_000
BATCH_BYTES = 16_000_000
TOKEN_SCHEMA = "doc_id long, before long, n_tokens long, ids binary"

# Marks that may follow a word. No tokenizer used here joins them to a letter or digit, and none
# of them occurs in a special token.
_TAIL = ".,!?;:#*$%&()"
# Python counts these control characters as white space; the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACED_WORD = re.compile(r"\s*\S+|\s+\Z")


def byte_alphabet() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the others for the
    characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids of a text as little-endian 32-bit integers, equal to encoding the whole text.

    Words repeat far more often than texts, so each word is encoded once and remembered, up to
    ``CACHED_WORDS``. This holds where no token spans a change from visible text to white space:
    for byte-level BPE whose words take their leading space, and for BPE that drops white space.
    Texts of any other tokenizer are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts.get("pre_tokenizer") or {}
        steps = [s.get("type") for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        split = [s for s in before.get("pretokenizers", []) if s.get("type") == "Split"]
        self.drops_space = steps == ["NFC", "Replace", "Lowercase"] and len(split) == 1 and split[0]["behavior"] == "Removed"
        self.keeps_space = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not parts.get("normalizer")
        self.alphabet = byte_alphabet()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(_TAIL)
        if stem and len(stem) < len(word) and stem[-1].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif self.drops_space and word.isalpha() and max(word) < "ɐ" and (lower := word.lower()).isalpha():
            # Letters only: what normalising and splitting make of such a word is known.
            spelled = lower.encode().decode("latin-1").translate(self.alphabet)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not (self.drops_space or self.keeps_space) or _SEPARATORS.search(text):
            return self._ids(text)
        words = text.split() if self.drops_space else _SPACED_WORD.findall(text)
        return b"".join(map(self.__getitem__, words))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process; its remembered words serve later tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str) -> str:
    """A file of the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, before, n_tokens, ids`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds the ids of the whole text and then ``end_id``, as little-endian unsigned
    32-bit integers; ``before`` counts the ids of earlier rows in the same partition. A null text counts as empty, so its document has the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = encoder(tokenizer), 0
        for batch in batches:
            doc_ids, out, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + end
                doc_ids.append(doc_id.as_py())
                out.append(ids)
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield _rows(doc_ids, before, out)
                    before += held // 4
                    doc_ids, out, held = [], [], 0
            yield _rows(doc_ids, before, out)
            before += held // 4

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKEN_SCHEMA)


def _rows(doc_ids: list, before: int, ids: list[bytes]) -> pa.RecordBatch:
    counts = np.array([len(x) // 4 for x in ids], np.int64)
    firsts = before + np.cumsum(counts) - counts
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(firsts), pa.array(counts), pa.array(ids, pa.binary())],
        ["doc_id", "before", "n_tokens", "ids"],
    )
