"""SentencePiece encoding and decoding of whole texts with a byte-pair piece model.

A text is cut where no piece can span two neighbouring characters. The distinct
segments of a batch are grouped by length and advance together, one character at a
time: hashes of all substrings probe the sorted piece keys, and for each end position
the best piece that may follow the best path of the shorter prefix is stored as a back
pointer. For byte-pair models a piece may follow another when merging by score would
never join characters across their border; this makes the path equal to the result of
the merges themselves.

Null texts encode like empty ones, to no ids. Characters without a piece become byte
pieces. Decoding gives the text back exactly, but for U+2581, which the model reads as
a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.text_arrays import HASH_BASE, code_points, gather_index, mix, powers, slices, span_hashes, strings

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NO_PIECE = -1
CACHED_SEGMENTS = 1_000_000
LATTICE_CELLS = 1_000_000


class PieceModel:
    """The pieces of a model file as arrays: keys, ranks and the two parts each piece is merged from."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        scores = [model.get_score(i) for i in range(size)]
        self.bytes = np.full(256, -1, np.int64)
        plain = []
        for i, text in enumerate(self.texts):
            if model.is_byte(i):
                self.bytes[int(text[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain.append(i)
        self.unknown = model.unk_id()
        self.raw = [text.replace(SPACE, " ").encode() for text in self.texts]
        for value, i in enumerate(self.bytes):
            if i >= 0:
                self.raw[i] = bytes([value])
        for i in range(size):
            if model.is_control(i):
                self.raw[i] = b""
        self.space = next((i for i in plain if self.texts[i] == SPACE), self.unknown)
        self.runs = {len(self.texts[i]): i for i in plain if set(self.texts[i]) == {SPACE}}
        self._index([i for i in plain if len(self.texts[i]) == 1 or SPACE * 2 not in self.texts[i]], scores)

    def _index(self, ids: list[int], scores: list[float]) -> None:
        """Ranks, keys and parts; pieces that merging by score cannot reach are left out."""
        by_text = {self.texts[i]: i for i in ids}
        order = sorted((i for i in ids if len(self.texts[i]) > 1), key=lambda i: -scores[i])
        self.rank = np.zeros(len(self.texts) + 1, np.int64)
        self.rank[order] = np.arange(1, len(order) + 1)
        self.left = np.arange(len(self.texts) + 1)
        self.right = self.left.copy()
        known = [i for i in ids if len(self.texts[i]) == 1]
        for i in order:
            parts = self._merge(self.texts[i], by_text)
            if len(parts) == 2:
                self.left[i], self.right[i] = parts
                known.append(i)
        pairs = np.array([i for i in known if self.rank[i]], np.int64)
        keys = self.left[pairs] << 32 | self.right[pairs]
        self.pair_keys, self.pair_rank = keys[np.argsort(keys)], self.rank[pairs][np.argsort(keys)]
        self.longest = max(len(self.texts[i]) for i in known)
        table = powers(self.longest + 1)
        hashes = np.array([sum((ord(c) + 1) * int(table[len(t) - 1 - k]) for k, c in enumerate(t)) % 2**64 for t in (self.texts[i] for i in known)], np.uint64)
        self.keys, self.ids = np.sort(hashes), np.array(known)[np.argsort(hashes)]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[mix(hashes) >> np.uint64(44)] = True
        joined = np.array([(ord(a), ord(b)) for i in known for a, b in zip(self.texts[i], self.texts[i][1:])], np.uint64)
        self.joined = np.zeros(1 << 20, bool)
        self.joined[self._pair_slot(joined[:, 0], joined[:, 1])] = True
        self.follow_keys = np.full(1 << 20, -1, np.int64)
        self.follow = np.zeros(1 << 20, bool)

    def _merge(self, text: str, by_text: dict[str, int]) -> list[int]:
        """The last two parts from which merging by rank makes a piece."""
        parts = [by_text.get(c, -1) for c in text]
        if -1 in parts:
            return []
        while len(parts) > 2:
            joins = [(self.rank[by_text[t]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (t := self.texts[a] + self.texts[b]) in by_text]
            if not joins:
                return []
            k = min(joins)[1]
            parts[k : k + 2] = [by_text[self.texts[parts[k]] + self.texts[parts[k + 1]]]]
        return parts

    @staticmethod
    def _pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)) >> np.uint64(44)

    def may_join(self, points: np.ndarray) -> np.ndarray:
        """Whether some piece may hold each character together with the one before it."""
        out = np.zeros(len(points), bool)
        out[1:] = self.joined[self._pair_slot(points[:-1], points[1:])]
        return out

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of every substring hash, or NO_PIECE."""
        out = np.full(hashes.shape, NO_PIECE, np.int64)
        near = np.nonzero(self.seen[mix(hashes) >> np.uint64(44)])
        wanted = hashes[near]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[near] = np.where(self.keys[at] == wanted, self.ids[at], NO_PIECE)
        return out

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between the two pieces; answers are kept by pair."""
        key = before << 32 | piece
        slot = mix(key.astype(np.uint64)) >> np.uint64(44)
        new = np.flatnonzero(self.follow_keys[slot] != key)
        out = self.follow[slot]
        if len(new):
            fresh, back = np.unique(key[new], return_inverse=True)
            found = self._border(fresh >> 32, fresh & 0xFFFFFFFF)
            out[new] = found[back]
            at = mix(fresh.astype(np.uint64)) >> np.uint64(44)
            self.follow_keys[at] = fresh
            self.follow[at] = found[np.searchsorted(fresh, self.follow_keys[at])]
        return out

    def _border(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, latest first; an earlier merge across the border forbids it."""
        out = np.ones(len(a), bool)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        at = np.arange(len(a))
        while len(at):
            key = a << 32 | b
            k = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[k] == key) & (self.pair_rank[k] < limit)
            out[at[crossed]] = False
            go = ~crossed & ((self.rank[a] > 0) | (self.rank[b] > 0))
            at, a, b = at[go], a[go], b[go]
            first = self.rank[a] > self.rank[b]
            limit = np.where(first, self.rank[a], self.rank[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return out

    def paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of segments of one length (rows of code points), flat, and how many each has.

        A character without a piece is given as -2 less its code point.
        """
        n, length = words.shape
        prefix = np.zeros((n, length + 1), np.uint64)
        for j in range(length):
            prefix[:, j + 1] = prefix[:, j] * HASH_BASE + words[:, j] + np.uint64(1)
        table = powers(self.longest + 1)
        none = len(self.texts)
        last = np.full((n, length + 1), none, np.int64)
        back = np.zeros((n, length + 1), np.int32)
        for j in range(1, length + 1):
            spans = np.arange(1, min(self.longest, j) + 1)
            found = self.probe(prefix[:, j : j + 1] - prefix[:, j - spans] * table[spans])
            row, k = np.nonzero(found >= 0)
            piece, start = found[row, k], j - spans[k]
            good = (start == 0) | self.may_follow(last[row, start], piece)
            best = np.zeros(n, np.int64)
            np.maximum.at(best, row[good], spans[k[good]] << 32 | piece[good])
            last[:, j] = np.where(best > 0, best & 0xFFFFFFFF, none)
            back[:, j] = np.where(best > 0, best >> 32, 1)
        out = np.zeros((n, length), np.int64)
        used = np.zeros((n, length), bool)
        end = np.full(n, length)
        rows = np.arange(n)
        while len(rows):
            piece = last[rows, end]
            out[rows, end - 1] = np.where(piece == none, -2 - words[rows, end - 1].astype(np.int64), piece)
            used[rows, end - 1] = True
            end = end - back[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        return out[used], used.sum(1)

    def run(self, length: int) -> list[int]:
        """Pieces of a run of spaces: the longest run piece again and again, then the rest."""
        out = []
        while length:
            step = max((k for k in self.runs if k <= length), default=0)
            out.append(self.runs.get(step, self.unknown))
            length -= max(step, 1)
        return out

    def spell(self, point: int) -> list[int]:
        """Byte pieces of a character without a piece of its own."""
        data = [int(self.bytes[x]) for x in chr(point).encode("utf-8", "replace")]
        return [self.unknown] if min(data) < 0 else data

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class Encoder:
    """Encodes batches of texts; keeps the pieces of segments seen before."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.pieces = np.zeros(0, np.int32)

    def _learn(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Add the pieces of new distinct segments, group by group of equal length."""
        lengths = ends - starts
        found_hashes, found_counts, found_pieces = [self.hashes], [self.counts], [self.pieces]
        order = np.argsort(lengths, kind="stable")
        bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
        for lo, hi in zip(bounds, bounds[1:]):
            length = int(lengths[order[lo]])
            step = max(1, LATTICE_CELLS // (length + self.model.longest))
            for k in range(lo, hi, step):
                some = order[k : min(k + step, hi)]
                pieces, counts = self.model.paths(points[starts[some][:, None] + np.arange(length)])
                if (pieces < 0).any():
                    pieces, counts = self._spelled(pieces, counts)
                found_hashes.append(hashes[some])
                found_counts.append(counts)
                found_pieces.append(pieces.astype(np.int32))
        self.hashes, counts = np.concatenate(found_hashes), np.concatenate(found_counts)
        pieces = np.concatenate(found_pieces)
        begins = np.concatenate([self.starts, len(self.pieces) + np.cumsum(counts[len(self.counts) :]) - counts[len(self.counts) :]])
        order = np.argsort(self.hashes)
        self.hashes, self.counts, self.starts, self.pieces = self.hashes[order], counts[order], begins[order], pieces

    def _spelled(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        missing, back = np.unique(pieces[pieces < 0], return_inverse=True)
        spelled = [self.model.spell(int(-2 - p)) for p in missing]
        sizes = np.ones(len(pieces), np.int64)
        sizes[pieces < 0] = np.array([len(s) for s in spelled])[back]
        out = np.repeat(pieces, sizes)
        out[out < 0] = np.concatenate([spelled[k] for k in back])
        owner = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(owner, sizes, len(counts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text in them."""
        points, offsets = code_points([SPACE + t.replace(" ", SPACE) if t else "" for t in texts])
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = points == ord(SPACE)
        first = np.zeros(len(points) + 1, bool)
        first[offsets] = True
        first[:-1] |= ~self.model.may_join(points)
        first[1:-1] |= space[1:] & space[:-1]
        starts = np.flatnonzero(first[:-1])
        ends = np.append(starts[1:], len(points))
        hashes = span_hashes(points, starts, ends)
        fresh, at = np.unique(hashes, return_index=True)
        if len(self.hashes) > CACHED_SEGMENTS:
            self._forget()
        if len(self.hashes):
            k = np.minimum(np.searchsorted(self.hashes, fresh), len(self.hashes) - 1)
            at, fresh = at[self.hashes[k] != fresh], fresh[self.hashes[k] != fresh]
        if len(fresh):
            self._learn(points, starts[at], ends[at], fresh)
        k = np.searchsorted(self.hashes, hashes)
        counts = self.counts[k]
        ids = self.pieces[gather_index(self.starts[k], counts)]
        text_of = np.searchsorted(offsets, starts, "right") - 1
        owner = np.repeat(text_of, counts)
        ids, owner = self._join_runs(ids, owner)
        return ids, np.searchsorted(owner, np.arange(len(texts) + 1))

    def _join_runs(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join neighbouring single spaces of a text, which merge after all other pieces."""
        lone = ids == self.model.space
        pair = np.zeros(len(ids) + 1, bool)
        pair[1:-1] = lone[1:] & lone[:-1] & (owner[1:] == owner[:-1])
        if not pair.any():
            return ids, owner
        begins = np.flatnonzero(~pair[:-1] & pair[1:])
        ends = np.flatnonzero(pair[:-1] & ~pair[1:]) + 1
        runs = [self.model.run(int(n)) for n in ends - begins]
        sizes = np.ones(len(ids), np.int64)
        sizes[gather_index(begins, ends - begins)] = 0
        sizes[begins] = [len(r) for r in runs]
        out, owner = np.repeat(ids, sizes), np.repeat(owner, sizes)
        place = (np.cumsum(sizes) - sizes)[begins]
        out[gather_index(place, sizes[begins])] = np.concatenate(runs)
        return out, owner


def share_model(spark: SparkSession, path: str) -> str:
    """Send a model file to all executors; returns the name under which they find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `decoded` (the text made from the ids) and `round_trip` to documents.

    All rows and columns stay. Columns of the input with one of these names are replaced.
    `round_trip` tells whether the decoded text equals the text; for a null text it compares with the empty one.
    """
    name = share_model(docs.sparkSession, model_path)
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType()), T.StructField("round_trip", T.BooleanType())]
    kept = docs.drop(*[f.name for f in added])
    at = [c.lower() for c in kept.columns].index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceModel(SparkFiles.get(name)))
        for batch in batches:
            texts = strings(batch.column(at))
            for lo, hi in slices(texts):
                ids, offsets = encoder.encode(texts[lo:hi])
                decoded = [encoder.model.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                columns = [
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array(decoded, pa.string()),
                    pa.array([a == b for a, b in zip(decoded, texts[lo:hi])], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, *columns], [*batch.schema.names, *[f.name for f in added]])

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added]))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and whether decoding them gives its text back.

    The model is MODEL_FILE in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).select(F.col("doc_id"), "n_tokens", "token_ids", "round_trip")
