"""Best-two-fit packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, read_table, stored, texts_of

#: Column for the row number and then the shard of a piece.
SHARD = "_shard"
#: Bytes of text whose words are gathered at a time. More of them repeat more words, and take more memory.
PORTION = 5_000_000
#: Where marks follow a letter. No token spans such a place, and white space there changes no token.
WORD_END = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~])"


@lru_cache(maxsize=2)
def word_encoder(path: str):
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
    words = Tokenizer(tokenizer.model)
    words.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary, suffix = words.get_vocab(), tokenizer.model.end_of_word_suffix
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    return tokenizer, words, ends, special, {"": b""}


def is_plain(word: str) -> bool:
    """Whether a word is made of letters that normalising leaves as they are."""
    return word.isalpha() and (word.isascii() or word == word.lower() and unicodedata.is_normalized("NFC", word))


def letter_ids(words: list[str], encoder, ends: np.ndarray) -> list[bytes]:
    """Token ids of words that are plain letters.

    They are encoded as one text, which is far quicker than word by word. The tokens that end a word (``ends``) tell where
    to cut; where some word has none, each is encoded by itself."""
    encoded = encoder.encode_batch_fast([" ".join(words)], add_special_tokens=False)
    ids = np.array(encoded[0].ids, np.uint32)
    cuts = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
    if len(cuts) != len(words):
        return [array("I", e.ids).tobytes() for e in encoder.encode_batch_fast(words, add_special_tokens=False)]
    data = ids.tobytes()
    return [data[start:end] for start, end in zip([0, *cuts], cuts)]


def word_ids(texts: list[str], path: str) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that lower-case, drop white space and never join tokens across it. Each distinct word of the
    texts is encoded once. Special tokens are told by their case, so a text that may hold one is encoded as it is."""
    tokenizer, encoder, ends, special, known = word_encoder(path)
    lowered = pc.ascii_lower(pa.array(texts, pa.string()))
    whole = {i for token in special for i in np.flatnonzero(pc.match_substring(lowered, token)).tolist()}
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, WORD_END, r"\1 \2"))
    places = split.values.dictionary_encode()
    words = places.dictionary.to_pylist()
    ids = dict(known)
    simple = [w for w in words if is_plain(w)]
    ids.update(zip(simple, letter_ids(simple, encoder, ends)))
    other = [w for w in words if w not in ids]
    for word, encoded in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False)):
        ids[word] = array("I", encoded.ids).tobytes()
    joined = pa.array(map(ids.get, words), pa.binary()).take(places.indices)
    _, starts, data = joined.buffers()
    cuts = np.frombuffer(starts, np.int32)[split.offsets.to_numpy()].tolist()
    made = [data[start:end].to_pybytes() for start, end in zip(cuts, cuts[1:])]
    for i in whole:
        made[i] = array("I", tokenizer.encode(texts[i], add_special_tokens=False).ids).tobytes()
    return made


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids followed by ``end_id``, cut into pieces of at most ``capacity``.

    ``ids`` has a piece's tokens as little-endian unsigned 32-bit integers, from token ``start`` of the document. Null and empty texts give one piece that holds ``end_id`` alone. Repeated rows give repeated pieces."""
    end, width = array("I", [end_id]).tobytes(), 4 * capacity

    def work(ids, texts):
        out = [], [], [], [], []
        for doc_id, data in zip(ids, word_ids([t or "" for t in texts], tokenizer_path)):
            data += end
            for piece, start in enumerate(range(0, len(data), width)):
                part = data[start : start + width]
                for column, value in zip(out, (doc_id, piece, start // 4, len(part) // 4, part)):
                    column.append(value)
        return out

    columns = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids": "binary"}
    return map_batches(texts_of(docs), work, columns, size=PORTION)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item.

    A bin takes the largest item that fits until none does. Then its smallest item gives way to two unpacked ones if
    these fill the widened gap further."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(left)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    remaining, bin_no = len(lengths), 0
    while remaining:
        chosen, gap = [], capacity
        while gap and len(fits := np.flatnonzero(left[: gap + 1])):
            size = int(fits[-1])
            count = min(int(left[size]), gap // size)
            chosen += [size] * count
            left[size] -= count
            gap -= size * count
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            pair = tightest_pair(left, gap + smallest)
            if sum(pair) > smallest:
                chosen[-1:] = pair
                left[smallest] += 1
                for size in pair:
                    left[size] -= 1
        at = 0
        for size in chosen:
            ends[size] -= 1
            bins[order[ends[size]]], offsets[order[ends[size]]] = bin_no, at
            at += size
        remaining -= len(chosen)
        bin_no += 1
    return bins, offsets


def tightest_pair(left: np.ndarray, room: int) -> list[int]:
    """The two available sizes with the largest sum within ``room``; none if no two fit."""
    sizes = np.flatnonzero(left[:room])
    if not len(sizes):
        return []
    partner = np.searchsorted(sizes, room - sizes, side="right") - 1
    own = np.arange(len(sizes))
    partner -= (partner == own) & (left[sizes] < 2)
    sums = np.where(partner >= 0, sizes + sizes[partner], 0)
    best = int(np.argmax(sums))
    return [int(sizes[best]), int(sizes[partner[best]])] if sums[best] else []


def pack(pieces: DataFrame, shard_pieces: int = 32_768, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed in random shards of about ``shard_pieces`` rows.

    ``pieces`` has ``length``, and ``doc_id`` and ``piece`` to settle the order of equal lengths. Its rows are gathered by
    shard, so give it columns of a few bytes each. A shard leaves at most one sequence mostly empty, among thousands, and
    bounds a task's memory at any input size."""

    def fill(group: pa.Table) -> pa.Table:
        order = np.lexsort((group["piece"].to_numpy(), group["doc_id"].fill_null(-1).to_numpy()))
        places = np.empty((2, len(order)), np.int64)
        places[:, order] = best_two_fit(group["length"].to_numpy()[order], capacity)
        sequences = group[SHARD].to_numpy() * 2**40 + places[0]
        return group.drop_columns(SHARD).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(places[1]))

    numbered = stored(pieces.withColumn(SHARD, F.monotonically_increasing_id()), "pieces")
    shards = -(-numbered.count() // shard_pieces)
    keyed = numbered.withColumn(SHARD, F.pmod(F.xxhash64(SHARD), F.lit(max(1, shards))))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return keyed.groupBy(SHARD).applyInArrow(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise every document and place the token ids in sequences. An empty table gives an empty result.

    A sequence is the ``ids`` of its pieces in order of ``offset``. Only the lengths are gathered for packing; the places
    are then joined to the stored tokens."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "tokens")
    places = pack(pieces.select("_row", "doc_id", "piece", "length"), capacity=capacity)
    return pieces.join(places.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of the pieces in training sequences of 4096 tokens, from all documents of ``folder``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
