"""Language-model scoring by cross-entropy difference.

Two bigram models share one vocabulary and one smoothing: the target model is
counted over trusted documents, the background model over the whole corpus. A
document scores the difference of its mean losses per token; the lower, the more
it reads like the target (Moore and Lewis, 2010).

All counts are exact and cover every document. Most word pairs of a corpus occur
once, so no table of pairs is kept. Instead, blocks of documents send the words
and pairs they hold to where these are counted, and are told only of those that
occur more than once. Whatever a block isn't told of occurs once, in that block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stage
from paddock.llm.trusted import mark_trusted

PAIR_WEIGHT = 0.6
BLOCK_DOCS = 4096         # documents that ask for counts together
SHARE_BYTES = 8_000_000   # text whose words and pairs are counted in one group

KEY_BYTES = 6             # sent of each key; about one key in a hundred million is taken for another

_COUNTS = "keys binary, n binary, target binary"


def token_keys(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's document, the key of its lower-cased word, and that of the pair it forms with the word before it.

    Keys are 64-bit hashes, odd for words and even for pairs. A text's first word forms no pair: its key is 0.
    """
    digest, keys = xxhash.xxh3_64_intdigest, []
    for text in texts.cast(pa.binary()).to_pylist():
        found = (text or b"").lower().split()
        keys.append(np.fromiter(map(digest, found), np.uint64, len(found)) | np.uint64(1))
    sizes = np.array([len(k) for k in keys], np.int64)
    words, doc = np.concatenate([np.zeros(0, np.uint64), *keys]), np.repeat(np.arange(len(keys)), sizes)
    mixed = np.append(np.zeros(1, np.uint64), words[:-1])[:len(words)] * np.uint64(0x9E3779B97F4A7C15)
    pairs = ((mixed ^ mixed >> np.uint64(32)) + words) * np.uint64(0xD6E8FEB86659FD93)
    pairs = (pairs ^ pairs >> np.uint64(29)) & ~np.uint64(1)
    pairs[np.append(True, doc[1:] != doc[:-1])[:len(doc)]] = 0
    return doc, words, pairs


def _pack(numbers: np.ndarray, width: int = 0) -> bytes:
    """The numbers' lowest bytes, then their next ones and so on, as many as the greatest number (or ``width``) needs."""
    width = width or int(numbers.max(initial=1)).bit_length() + 7 >> 3
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    numbers = np.zeros((size, 8), np.uint8)
    if size:
        found = np.frombuffer(packed, np.uint8).reshape(-1, size)
        numbers[:, :len(found)] = found.T
    return numbers.view("<u8").reshape(-1)


def _rows(first: np.ndarray, keys: np.ndarray, n: np.ndarray, target: np.ndarray) -> list[pa.Array]:
    """One row of packed keys and counts for each stretch that begins at a place in ``first``."""
    stretches = [np.split(x, first[1:]) for x in (keys, n, target)]
    return [pa.array([_pack(x, width) for x in own], pa.binary()) for own, width in zip(stretches, (KEY_BYTES, 0, 0))]


def _received(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of keys in each row, and keys, n and target of all rows, end to end."""
    packed = [rows[c].to_pylist() for c in ("keys", "n", "target")]
    sizes = np.array([len(k) // KEY_BYTES for k in packed[0]], np.int64)
    none = np.zeros(0, np.uint64)
    return sizes, [np.concatenate([none, *map(_unpack, own, sizes)]) for own in packed]


def _ask(groups: int):
    """Turns documents into rows of (group, block, keys, n, target), one for each block and group of keys."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, role = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for block in np.unique(blocks):
                own = np.flatnonzero(blocks == block)
                doc, words, pairs = token_keys(batch.column(2).take(pa.array(own)))
                trusted = role[own][doc] > 0
                all_keys, twice = np.concatenate([words, pairs[pairs != 0]]), np.concatenate([trusted, trusted[pairs != 0]])
                keys, n = np.unique(all_keys, return_counts=True)
                target = np.zeros(len(keys), np.int64)
                known, times = np.unique(all_keys[twice], return_counts=True)
                target[np.searchsorted(keys, known)] = times
                # Equal counts side by side take little room when compressed.
                group = (keys >> np.uint64(8)) % np.uint64(groups)
                order = np.argsort(group * np.uint64(4) + (n > 1) * np.uint64(2) + (target > 0), kind="stable")
                present, first = np.unique(group[order], return_index=True)
                rows = _rows(first, keys[order], n[order], target[order])
                yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array(np.full(len(present), block)), *rows],
                                                 ["group", "block", "keys", "n", "target"])

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Counts one group's keys over all blocks, and tells each block those of its keys that occur more than once.

    The first row also carries the group's number of distinct words, tokens and trusted tokens.
    """
    sizes, (sent, *counts) = _received(asked)
    keys, which = np.unique(sent, return_inverse=True)
    n, target = (np.bincount(which, c, len(keys)).astype(np.int64) for c in counts)
    word, told = keys & np.uint64(1) == 1, n[which] > 1
    kept = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[told], minlength=len(sizes))
    once = [pa.array(np.append(int(x), np.zeros(len(sizes) - 1, np.int64))) for x in (word.sum(), n[word].sum(), target[word].sum())]
    return pa.Table.from_arrays([asked["block"], *_rows(np.cumsum(kept) - kept, sent[told], n[which[told]], target[which[told]]), *once],
                                ["block", "keys", "n", "target", "words", "tokens", "trusted"])


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses the documents of each block together, which takes far less room in a shuffle than text by text."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        for block in np.unique(blocks):
            own, packed = batch.take(pa.array(np.flatnonzero(blocks == block))), pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(own)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])


def _unbundle(bundles: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in bundles.to_pylist()])


def _judge(distinct: int, tokens: int, trusted: int):
    """Scores one block's documents by the counts it was told."""

    def judge(bundles: pa.Table, told: pa.Table) -> pa.Table:
        docs = _unbundle(bundles["docs"])
        doc, *own_keys = token_keys(docs["text"].combine_chunks())
        words, pairs = (k & np.uint64(256**KEY_BYTES - 1) for k in own_keys)
        _, (keys, n, target) = _received(told)
        order = np.argsort(keys)
        keys, repeated = keys[order], (n[order].astype(np.int64), target[order].astype(np.int64))
        own = (np.ones(len(doc), np.int64), (docs["role"].to_numpy()[doc] > 0).astype(np.int64))

        def counts(wanted: np.ndarray, model: int) -> np.ndarray:
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            return np.where(keys[at] == wanted, repeated[model][at], own[model]) if len(keys) else own[model]

        size = np.bincount(doc, minlength=len(docs))
        means = []
        for model, total in enumerate((tokens, trusted)):
            word = counts(words, model)
            single = (word + 1) / (total + distinct + 1)
            before = np.maximum(np.append(1, word[:-1])[:len(word)], 1)
            seen = np.where(pairs == 0, single, counts(pairs, model) / before)
            loss = -np.log(PAIR_WEIGHT * seen + (1 - PAIR_WEIGHT) * single)
            means.append(np.bincount(doc, loss, len(docs)) / np.maximum(size, 1))
        return pa.Table.from_arrays([docs["doc_id"], pa.array(size), *map(pa.array, means), pa.array(means[1] - means[0])],
                                    ["doc_id", "n_tokens", "background_loss", "target_loss", "score"])

    return judge


def score(docs: DataFrame, labels: DataFrame, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """(doc_id, n_tokens, background_loss, target_loss, score) of every document.

    The background model is counted over all of ``docs``, the target model over those that ``labels`` call good and not
    toxic. ``score`` is the target loss less the background loss, per token. Null and empty texts have no tokens and
    zeros. Repeated rows are counted and scored each. Without trusted documents, the target model knows no words.
    ``share_bytes`` bounds what one task counts at a time and doesn't change the result.
    """
    block = F.expr(f"monotonically_increasing_id() DIV {BLOCK_DOCS}")
    marked = stage(mark_trusted(docs, labels, "doc_id").select(block.alias("block"), "role", "text", "doc_id"), compression="zstd")
    size = marked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    asked = marked.select("block", "role", "text").mapInArrow(_ask(size // share_bytes + 1), f"group int, block long, {_COUNTS}")
    told = stage(asked.groupBy("group").applyInArrow(
        _answer, f"block long, {_COUNTS}, words long, tokens long, trusted long"), free=True, compression="zstd")
    totals = told.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens", "trusted"))).first()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, background_loss double, target_loss double, score double"
    answers = told.where(F.length("keys") > 0).select("block", "keys", "n", "target")
    bundles = marked.mapInArrow(_bundle, "block long, docs binary")
    return bundles.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_judge(*totals), schema)
