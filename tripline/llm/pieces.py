"""Encoding and decoding with a SentencePiece model of the merge type, by a prefix table.

Merging pairs by score gives every prefix of a text one last token. Whether a token ends a
prefix depends only on the token before it: the two must stay apart when their joined text is
encoded alone. So one pass over the vocabulary entries that end at each character, found by an
automaton, fills a table of last tokens, and the ids are read from its end backwards. The
time is linear in the text, however long a word is.

No entry goes on after a blank that follows other text, so texts are encoded by word (its
blanks first), and each task keeps the words it has seen.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = "▁"
WORDS = re.compile(f"{BLANK}+[^{BLANK}]*")
REPORT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Pieces:
    """A model's vocabulary with the tables for encoding and decoding."""

    def __init__(self, path: str, limit: int = 400_000) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(count)]
        self.plain = {self.text[i]: i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.score = [model.get_score(i) for i in range(count)]
        self.byte = {int(self.text[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        self.value = [self.text[i].replace(BLANK, " ").encode() for i in range(count)]
        for b, i in self.byte.items():
            self.value[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.plain.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.known: dict[str, tuple[str, int, str]] = {}
        self.limit = limit

    def merged(self, text: str) -> list[str]:
        """Parts of a short text after all merges, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            best = max(((self.score[i], -k) for k in range(len(parts) - 1) if (i := self.plain.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: a character outside the vocabulary, or none)."""
        key = (before + 1) * len(self.text) + token
        if (found := self.apart.get(key)) is None:
            own = self.text[token]
            found = self.merged(own) == [own] if before < 0 else self.merged(self.text[before] + own) == [self.text[before], own]
            self.apart[key] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its leading blanks."""
        last: list[tuple[int, int] | None] = [None] * len(word)
        apart, width = self.apart, len(self.text)
        for end, (size, token) in self.automaton.iter(word):
            if last[end] is None:
                start = end - size
                before = -1 if start < 0 or last[start] is None else last[start][1]
                ok = apart.get((before + 1) * width + token)
                if ok or ok is None and self.stay_apart(before, token):
                    last[end] = (size, token)
        ids, end = [], len(word) - 1
        while end >= 0:
            if last[end] is None:
                ids += [self.byte[b] for b in reversed(word[end].encode())]
                end -= 1
            else:
                ids.append(last[end][1])
                end -= last[end][0]
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """Text of ids, with the blank that encoding puts before a text still there."""
        return b"".join([self.value[i] for i in ids]).decode("utf-8", "replace")

    def of(self, word: str) -> tuple[str, int, str]:
        """A word's ids joined by commas, their number, and the text they decode to."""
        found = self.known.get(word)
        if found is None:
            ids = self.encode_word(word)
            found = ",".join(map(str, ids)), len(ids), self.decode(ids)
            if len(word) <= 64:
                if len(self.known) >= self.limit:
                    self.known.clear()
                self.known[word] = found
        return found


_models: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The model at ``path``, loaded once in each process."""
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def words_of(text: str | None) -> list[str]:
    """Words with their leading blanks, after the blank put before every text."""
    return WORDS.findall(BLANK + text.replace(" ", BLANK)) if text else []


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, its ids and the text they decode to. NULL and empty texts have no ids."""

    def run(batches):
        table = pieces(model)
        for batch in batches:
            ids = [[i for w in words_of(t) for i in table.encode_word(w)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array([table.decode(i)[1:] for i in ids])})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digest_report(docs: DataFrame, model: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the decoded text."""

    def run(batches):
        table = pieces(model)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = [table.of(w) for w in words_of(text)]
                ids, decoded = ",".join([f[0] for f in found]), "".join([f[2] for f in found])[1:]
                rows.append((sum([f[1] for f in found]), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            if rows:
                n, ids, decoded = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids), "decoded_sha256": pa.array(decoded)})

    return docs.select("doc_id", "text").mapInArrow(run, REPORT)
