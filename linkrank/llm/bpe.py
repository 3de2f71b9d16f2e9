"""Byte-pair encoding by proposal and check, and decoding.

A greedy longest match proposes the tokens of each new word. The proposal is
the encoding exactly if every adjacent token pair is compatible, that is, if
no merge ever crosses the seam between the two; all pairs of a batch are
tested at once in numpy. Only words with an incompatible pair go through the
merges one by one.

Vocabularies are tokenizer files with end-of-word marks; words are
independent there, so each distinct word is worked out once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.tables import read_table, texts_of, without_gc

NEVER = np.int64(1) << 40
END = "\0"
#: Words a worker remembers before it starts afresh, and text bytes it turns into words at a time.
REMEMBERED, SLICE_BYTES = 400_000, 1 << 21


class WordBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        import json

        self.library = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.size = max(vocab.values()) + 1
        # Printable ASCII text needs no more than the file's split pattern.
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: t.encode() for t, i in [*vocab.items(), *self.special.items()]}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left = np.full(self.size, -1)
        self.right = np.full(self.size, -1)
        self.made = np.full(self.size, NEVER)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            new = vocab[a + b]
            self.merges[vocab[a], vocab[b]] = rank, new
            self.left[new], self.right[new], self.made[new] = vocab[a], vocab[b], rank
        # Surfaces with the end mark as one character, so that it cannot be mistaken for text.
        surface = {}
        for token, i in vocab.items():
            if self.left[i] < 0:
                surface[i] = token if len(token) == 1 else token.removesuffix(suffix) + END
        self.start = {s: i for i, s in surface.items()}
        for _, new in sorted(self.merges.values()):
            surface[new] = surface[self.left[new]] + surface[self.right[new]]
        keys = np.array([a * self.size + b for a, b in self.merges])
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()])[order]
        # A token that its own surface does not encode to is never proposed.
        merged = np.flatnonzero(self.left >= 0)
        merged = merged[np.argsort(self.made[merged])]
        whole = np.ones(self.size, bool)
        fine = self.compatible(self.left[merged], self.right[merged], self.made[merged])
        for new, ok in zip(merged, fine):
            whole[new] = ok and whole[self.left[new]] and whole[self.right[new]]
        self.tokens = {s: i for i, s in surface.items() if whole[i]}
        self.longest = max(map(len, self.tokens))
        self.judged, self.verdicts = np.empty(0, np.int64), np.empty(0, bool)
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.pieces: dict[str, list[int]] = {}

    def merge(self, surface: str) -> list[int]:
        """The exact encoding: apply the earliest merge, leftmost first, until none is left."""
        ids = [self.start[s] for s in re.findall(f".{END}|.", surface, re.S)]
        following = [*range(1, len(ids)), -1]
        previous = [*range(-1, len(ids) - 1)]
        waiting = [(self.merges[p][0], k, *p) for k, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapify(waiting)
        while waiting:
            _, at, a, b = heappop(waiting)
            right = following[at]
            if ids[at] != a or right < 0 or ids[right] != b:
                continue
            ids[at], ids[right] = self.merges[a, b][1], -1
            following[at] = following[right]
            if following[at] >= 0:
                previous[following[at]] = at
            for k in (previous[at], at):
                if k >= 0 and following[k] >= 0 and (pair := (ids[k], ids[following[k]])) in self.merges:
                    heappush(waiting, (self.merges[pair][0], k, *pair))
        return [i for i in ids if i >= 0]

    def propose(self, surface: str) -> list[int]:
        ids, at, end = [], 0, len(surface)
        while at < end:
            stop = min(end, at + self.longest)
            # The end mark stays with the last letter.
            while stop == end - 1 or surface[at:stop] not in self.tokens:
                stop -= 1
            ids.append(self.tokens[surface[at:stop]])
            at = stop
        return ids

    def compatible(self, first: np.ndarray, second: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each token pair, whether no merge (before rank ``until``) crosses the seam between them.

        Before it is whole, the first token shows the seam some symbol of its
        right edge, the second one of its left edge. Such a pair merges if its
        rank comes before the rank at which either symbol is used up.
        """
        fine = np.ones(len(first), bool)
        x, x_used = first.copy(), np.full(len(first), NEVER) if until is None else until
        while (x >= 0).any():
            y, y_used = second.copy(), np.full(len(first), NEVER)
            while (live := fine & (x >= 0) & (y >= 0)).any():
                keys = x[live] * self.size + y[live]
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
                fine[live] = ~((rank < x_used[live]) & (rank <= y_used[live]) & (rank < NEVER))
                y, y_used = np.where(y >= 0, self.left[y], -1), self.made[y]
            x, x_used = np.where(x >= 0, self.right[x], -1), self.made[x]
        return fine

    def encode_surfaces(self, surfaces: list[str]) -> list[list[int]]:
        proposals = [self.propose(s) for s in surfaces]
        lengths = np.array([len(p) for p in proposals])
        flat = np.fromiter((i for p in proposals for i in p), np.int64, int(lengths.sum()))
        word = np.repeat(np.arange(len(surfaces)), lengths)
        seams = np.flatnonzero(word[1:] == word[:-1])
        keys, back = np.unique(flat[seams] * self.size + flat[seams + 1], return_inverse=True)
        new = np.setdiff1d(keys, self.judged, assume_unique=True)
        judged = np.concatenate([self.judged, new])
        verdicts = np.concatenate([self.verdicts, self.compatible(new // self.size, new % self.size)])
        order = np.argsort(judged)
        self.judged, self.verdicts = judged[order], verdicts[order]
        fine = self.verdicts[np.searchsorted(self.judged, keys)][back]
        for k in np.unique(word[seams[~fine]]):
            proposals[k] = self.merge(surfaces[k])
        return proposals

    def _surfaces(self, word: str) -> list[str | int]:
        """A word's pieces as the tokenizer file splits them; special tokens come as their ids."""
        if word.isascii() and word.isprintable() and "<" not in word:
            return [p + END for p in self.pattern.findall(word.lower())]
        out: list[str | int] = []
        for part in self.special_split.split(word) if "<" in word else [word]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out.extend(p + END for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal))
        return out

    def learn(self, words: set[bytes]) -> None:
        """Work out the ids and the decoded text of new words."""
        words = list(words)
        pieces = [self._surfaces(w.decode()) for w in words]
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        new = list({p for ps in pieces for p in ps if isinstance(p, str) and p not in self.pieces})
        if new:
            self.pieces.update(zip(new, self.encode_surfaces(new)))
        for word, ps in zip(words, pieces):
            ids = [i for p in ps for i in (self.pieces[p] if isinstance(p, str) else (p,))]
            self.words[word] = array("I", ids).tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' texts in a row, a blank between: these files name no decoder of their own."""
        return b" ".join([self.names[i] for i in ids])

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids (little-endian 32-bit numbers) and the text decoded from them."""
        split = [t.split() for t in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = {w for ws in split for w in ws if w not in self.words}
        if new:
            self.learn(new)
        for words in split:
            found = [self.words[w] for w in words]
            yield b"".join([ids for ids, _ in found]), b" ".join([text for _, text in found if text])


_loaded: dict[int, WordBpe] = {}


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut to about ``size`` bytes of text, a longer text alone, with the texts in UTF-8."""
    for batch in batches:
        start, total, texts = 0, 0, []
        for k, text in enumerate(batch.column("text")):
            texts.append(text.as_buffer().to_pybytes())
            total += len(texts[-1])
            if total >= size or k + 1 == len(batch):
                yield batch.slice(start, len(texts)), texts
                start, total, texts = k + 1, 0, []


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every document that has an id; a null text is empty.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers,
    without added special tokens; special strings inside a text give their
    own id. ``decoded`` is the text those ids stand for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = WordBpe(shared.value)
        for rows, texts in text_slices(batches, SLICE_BYTES):
            with without_gc():
                ids, decoded = zip(*_loaded[key].encode(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return texts_of(documents).mapInArrow(encode, "doc_id long, ids binary, decoded string")


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
