"""Encodes text to token ids and decodes it again using a SentencePiece BPE vocabulary.

A text starts as one symbol per character. A priority queue holds the adjacent pairs that form a
piece, highest score first with ties going to the leftmost. Each merge enqueues its two new adjacent
pairs. Characters that are never adjacent in any piece cannot be merged, so texts are split at those
boundaries into *runs* (mostly words), and each worker caches the result for each distinct run.

The sentencepiece library loads the model file and normalises text. It is also used to validate the
ids of every full text and every decoded text. Any mismatch fails the job, which is how models with
features beyond plain BPE, such as user-defined symbols, are rejected.
"""

from __future__ import annotations

import re
from array import array
from codecs import utf_32_le_decode
from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct
from pyspark.sql.types import StructType

from tagmill.llm.words import null_to_empty

_SPACE_MARKER = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# A heap entry is one integer: the pair's position in these low bits, and its score rank above.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_PAIR_SLOTS = 1 << 22
_CHUNK_SIZE = 2 << 20
_MAX_CACHED_RUNS = 600_000


class LibraryMismatch(ValueError):
    """Raised when a result differs from the sentencepiece library's output."""


def merge_symbols(run: str, priority: Callable[[str], int | None]) -> list[str]:
    """Apply BPE merges to `run`, lowest `priority` value first, and return the final symbols."""
    end = len(run)
    symbols = list(run)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    # Current rank of the pair starting at each position. Heap entries with another rank are stale.
    ranks = [*map(priority, map(add, run, run[1:])), None]
    heap = [rank + position for position, rank in enumerate(ranks) if rank]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & _POSITION_MASK
        if ranks[left] != entry - left:
            continue
        right = next_pos[left]
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ranks[right] = ranks[left] = None
        previous = prev_pos[left]
        following = next_pos[right]
        next_pos[left], prev_pos[following] = following, left
        if previous >= 0:
            rank = ranks[previous] = priority(symbols[previous] + merged)
            if rank:
                heappush(heap, rank + previous)
        if following < end:
            rank = ranks[left] = priority(merged + symbols[following])
            if rank:
                heappush(heap, rank + left)
    return list(filter(None, symbols))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters."""
    return (code_points[:-1] * 4099 + code_points[1:]) & (_PAIR_SLOTS - 1)


class Encoder:
    """Encodes texts to token ids, storing the ids of merged runs in `cache`."""

    def __init__(self, model: bytes, cache: dict[bytes, bytes] | None = None) -> None:
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        all_ids = range(processor.get_piece_size())
        normal_ids = [
            i for i in all_ids if not any(check(i) for check in special_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        ranks = {
            score: n
            for n, score in enumerate(sorted({*scores.values()}, reverse=True), 1)
        }
        self._priority = {
            piece: ranks[score] << _POSITION_BITS for piece, score in scores.items()
        }.get
        self._ids = {processor.id_to_piece(i): i for i in normal_ids}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(
                "the model needs byte pieces for the characters that it lacks"
            )
        # A hash collision can only suppress a split, which lengthens a run without changing any ids.
        self._joinable = np.zeros(_PAIR_SLOTS, bool)
        pairs = {pair for piece in scores for pair in map(add, piece, piece[1:])}
        self._joinable[_hash_char_pairs(_code_points("".join(pairs)))[::2]] = True
        self._merged = {} if cache is None else cache

    def _merge(self, run: str) -> bytes:
        """Return a run's token ids as packed 32-bit integers."""
        ids, vocab = array("i"), self._ids
        for symbol in merge_symbols(run, self._priority):
            if symbol in vocab:
                ids.append(vocab[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids.tobytes()

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into UTF-32 runs; also return each text's run offset and the end offset."""
        normalized = list(map(self._library.normalize, texts))
        points = _code_points("".join(normalized))
        bounds = np.cumsum([0, *map(len, normalized)])
        is_start = np.ones(len(points) + 1, bool)
        is_start[1:-1] = ~self._joinable[_hash_char_pairs(points)]
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts * points.itemsize), pa.py_buffer(points)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return runs.dictionary_encode(), np.searchsorted(starts, bounds)

    def _encode(self, texts: list[str]) -> tuple[pa.ListArray, list[str]]:
        """Return the token ids for each text and the runs that were not already cached."""
        runs, bounds = self._cut(texts)
        distinct_runs = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._merged.get, distinct_runs))
        new_runs = []
        for i in [i for i, cached in enumerate(packed) if cached is None]:
            new_runs.append(utf_32_le_decode(distinct_runs[i])[0])
            packed[i] = self._merged[distinct_runs[i]] = self._merge(new_runs[-1])
        _, offsets, ids = (
            pa.array(packed, pa.large_binary()).take(runs.indices).buffers()
        )
        ids = np.frombuffer(ids, np.int32)
        offsets = np.frombuffer(offsets, np.int64)[bounds] // ids.itemsize
        return pa.ListArray.from_arrays(offsets, ids), new_runs

    def _check(self, texts: list[str], ids: pa.ListArray) -> None:
        for text, actual, expected in zip(
            texts, ids, self._library.encode(texts, num_threads=1)
        ):
            if actual.values.to_numpy().tolist() != expected:
                raise LibraryMismatch(f"the library encodes {text[:80]!r} differently")

    def encode(self, texts: list[str], check_every: int = 1) -> pa.ListArray:
        """Encode texts, validating one in `check_every` and all new runs against the library."""
        while len(self._merged) > _MAX_CACHED_RUNS:
            # Evict the newest entries first, since frequent runs tend to be cached early.
            self._merged.popitem()
        ids, new_runs = self._encode(texts)
        if check_every > 1:
            lines = [
                "\n".join(["", *new_runs[i : i + 32]])
                for i in range(0, len(new_runs) + 1, 32)
            ]
            self._check(lines, self._encode(lines)[0])
        self._check(texts[::check_every], ids[::check_every])
        return ids


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        all_ids = range(self._library.get_piece_size())
        self._surfaces = np.fromiter(map(self._surface, all_ids), object)
        self._is_control = np.fromiter(map(self._library.is_control, all_ids), bool)

    def _surface(self, piece_id: int) -> bytes:
        processor = self._library
        piece = self._library.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARKER, " ").encode()

    def _spell(self, ids: np.ndarray) -> str:
        raw_bytes = b"".join(self._surfaces[ids].tolist())
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\ufffd", raw_bytes.decode(errors="surrogateescape")
            )

    def decode(self, ids: np.ndarray, check: bool = False) -> str:
        """Decode `ids` to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("an id is null or not in the vocabulary")
        # Control tokens produce no text, but a multi-byte character cannot span one.
        is_control = self._is_control[ids]
        text = "".join(map(self._spell, np.split(ids, np.flatnonzero(is_control))))
        # Strip the leading space (dummy prefix) that the model added during encoding.
        first = ids[~is_control][:1]
        if self._spell(first) == " " + self._library.decode(first.tolist()):
            text = text[1:]
        if check and text != self._library.decode(ids.tolist()):
            raise LibraryMismatch(f"the library decodes {text[:80]!r} differently")
        return text

    def decode_all(self, lists: pa.ListArray, check_every: int) -> pa.Array:
        """Decode each list of ids, validating one in `check_every` against the library."""
        rows = enumerate(row.values.to_numpy(zero_copy_only=False) for row in lists)
        return pa.array(
            [self.decode(ids, i % check_every == 0) for i, ids in rows], pa.string()
        )


def _add_columns(
    docs: DataFrame,
    source: Column,
    size: Column,
    make_transform: Callable[[], Callable],
    schema: str,
) -> DataFrame:
    """Add columns to `docs` by applying a transform, built once per task, to arrays of `source`.

    The transform receives chunks whose total `size` is limited to about `_CHUNK_SIZE`, regardless
    of Spark's batch size.
    """
    rows = docs.select(
        struct("*").alias("doc"), source.alias("source"), size.alias("size")
    )
    new_fields = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for batch in batches:
            _, starts = np.unique(
                np.cumsum(batch["size"]) // _CHUNK_SIZE, return_index=True
            )
            for start, end in pairwise([*starts, len(batch)]):
                columns = transform(batch["source"][start:end])
                yield pa.record_batch(
                    [batch["doc"][start:end], *columns], ["doc", *new_fields.names]
                )

    doc = reduce(
        lambda row, name: row.withField(name, col(name)), new_fields.names, col("doc")
    )
    mapped = rows.mapInArrow(
        process_batches, StructType([rows.schema["doc"], *new_fields])
    )
    return mapped.select(doc.alias("doc")).select("doc.*")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    round_trip: bool = False,
    check_every: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add an `ids` column with the token ids of the full text, without BOS or EOS tokens.

    Null or empty text yields no ids. With `round_trip`, the same task also adds the `decoded`
    column, as in `decode_pieces`. One in `check_every` texts (all by default) is validated in full
    against the library. The model file is read on the driver and broadcast, so executors do not
    need a local copy.
    """
    # Python workers retain broadcast values between tasks, so a worker's tasks share one run cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(model_path).read_bytes(), {})
    )

    def make_transform() -> Callable[[pa.Array], list[pa.Array]]:
        model, cache = broadcast_state.value
        encoder = Encoder(model, cache)
        decoder = Decoder(model)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts.to_pylist(), check_every)
            return [ids, decoder.decode_all(ids, check_every)] if round_trip else [ids]

        return encode

    text = null_to_empty(text_column)
    schema = "ids array<int>" + ", decoded string" * round_trip
    return _add_columns(docs, text, octet_length(text), make_transform, schema)


def decode_pieces(
    docs: DataFrame, model_path: str, *, check_every: int = 1, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column. Null or empty lists yield an empty string.

    A null or out-of-vocabulary id fails the job. One in `check_every` rows (all by default) is
    validated against the library.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def make_transform() -> Callable[[pa.Array], list[pa.Array]]:
        decoder = Decoder(model.value)
        return lambda ids: [decoder.decode_all(ids, check_every)]

    ids = coalesce(ids_column, F.array().cast("array<int>"))
    return _add_columns(docs, ids, F.size(ids), make_transform, "decoded string")
