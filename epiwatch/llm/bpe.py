"""Exact byte-pair encoding and decoding of whole texts.

For every prefix of a word, the last token of its encoding is stored. It is the one token that ends the prefix and is
compatible with the last token of what precedes it, so a single pass and a walk back give the ids."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, read_table, texts_of

#: Unicode white space, spelled out because the standard library's class has further characters.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Parts of a text that are encoded independently and so can be remembered: a word with the space before it.
CHUNKS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: The public split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FOREVER = 1 << 60
#: Chunks, and pairs of tokens, to remember at most; a full memory starts anew.
MEMO = 350_000


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file with its merges in order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            given = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: "".join(chr(letters[c]) for c in token)
        self.ids = {as_bytes(token): i for token, i in given["model"]["vocab"].items() if set(token) <= letters.keys()}
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        for content in self.special:
            self.ids.pop(content, None)
        self.bytes_of = {i: token.encode("latin-1") for token, i in self.ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
        self.parts, self.rank = {}, {}
        for rank, pair in enumerate(merges):
            left, right = (self.ids[as_bytes(part)] for part in pair)
            self.rank[left, right] = rank
            self.parts[self.ids[as_bytes("".join(pair))]] = left, right, rank
        self.compatible: dict[int, bool] = {}
        self.memo: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Gives, at every place of a word, all tokens that end there."""
        automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            automaton.add_word(token, (i, len(token)))
        automaton.make_automaton()
        return automaton

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is merged, with the rank of the merge that ends it."""
        found, until = [(token, FOREVER)], FOREVER
        while token in self.parts:
            *parts, until = self.parts[token]
            token = parts[side]
            found.append((token, until))
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those that build them.

        Of equal merges the leftmost comes first."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            known = self.compatible[pair] = not any(
                rank < left_until and rank <= right_until
                for a, left_until in self.edge(left, 1)
                for b, right_until in self.edge(right, 0)
                if (rank := self.rank.get((a, b))) is not None
            )
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given with a character for each byte."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, (token, size) in self.automaton.iter(word):
            start = end + 1 - size
            if last[end + 1] is None and (not start or last[start] and self.fits(last[start][0], token)):
                last[end + 1] = token, size
        ids, at = [], len(word)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> bytes:
        words = WORDS.findall(chunk)
        if len(words) > 1:
            for word in set(words).difference(self.memo):
                self.memo[word] = self.encode_chunk(word)
            return b"".join(map(self.memo.__getitem__, words))
        return array("I", self.encode_word(chunk.encode().decode("latin-1"))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Strings of special tokens get their own ids."""
        memo, out = self.memo, []
        if len(memo) > MEMO:
            memo.clear()
        if len(self.compatible) > MEMO:
            self.compatible.clear()
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            chunks = CHUNKS.findall(part)
            for chunk in set(chunks).difference(memo):
                memo[chunk] = self.encode_chunk(chunk)
            out += map(memo.__getitem__, chunks)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row; null texts count as empty. Ids are unsigned 32-bit, little-endian."""

    def work(doc_ids, texts):
        ids = [codec(path).encode(t or "") for t in texts]
        return doc_ids, [len(x) // 4 for x in ids], ids

    return map_batches(texts_of(docs), work, {"doc_id": "long", "n_tokens": "long", "ids": "binary"})


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text`` with each row's text made from its ``ids``."""

    def work(doc_ids, n_tokens, ids):
        return doc_ids, n_tokens, ids, [codec(path).decode(x) for x in ids]

    columns = {"doc_id": "long", "n_tokens": "long", "ids": "binary", "text": "string"}
    return map_batches(tokens.select("doc_id", "n_tokens", "ids"), work, columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its number of tokens and digests of its ids and of the text made from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decoded(encoded(read_table(spark, folder, "documents"), path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
