"""SentencePiece BPE encoding and decoding, with merge rounds vectorised over a batch's words."""

import heapq
import io
import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from feedsync.errors import InputError
from feedsync.llm import ragged
from feedsync.llm.kernels import sanitize_text, with_kernel_columns

_SPACE_MARKER = "▁"
_NO_PAIR = np.iinfo(np.int32).max

# Piece types in a SentencePiece model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# Supported model settings, as (message number, field number, default value, required value).
_REQUIRED_MODEL_SETTINGS = {
    "the BPE model type": (2, 3, 1, 2),
    "white space before words": (2, 24, 0, 0),
    "byte fallback": (2, 35, 0, 1),
    "identity normalisation": (3, 2, b"", b""),
    "a dummy prefix": (3, 3, 1, 1),
    "extra white space kept": (3, 4, 1, 0),
    "escaped white space": (3, 5, 1, 1),
}

# Merge rounds are quadratic in word length, so longer words use a heap-based merge.
_LONG_WORD_THRESHOLD = 1024


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add token ``ids`` identical to the sentencepiece library's, without BOS or EOS tokens.

    Null or empty texts produce no ids, and texts are never truncated. Rows are encoded
    independently, so duplicates are preserved and empty input returns no rows. An existing ``ids``
    column is replaced.
    """
    model = _read_validated_model(model_file)
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        "ids array<int>",
        lambda texts: [_load_model(model).encode(texts)],
    )


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into ``decoded``. Null lists are treated as empty; null ids are skipped."""
    model = _read_validated_model(model_file)
    return with_kernel_columns(
        docs,
        array_compact(ids_col),
        "decoded string",
        lambda id_lists: [_load_model(model).decode(id_lists)],
    )


def round_trip_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` like ``encode_pieces`` and ``decode_pieces``, in one Python pass."""
    model = _read_validated_model(model_file)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = _load_model(model).encode(texts)
        return [ids, _load_model(model).decode(ids)]

    return with_kernel_columns(
        docs, sanitize_text(text_col), "ids array<int>, decoded string", round_trip
    )


class SentencePieceModel:
    """A SentencePiece model with its vocabulary stored as arrays. A symbol is a piece id."""

    def __init__(self, model: bytes):
        pieces, scores, piece_types, unknown_surface = _parse_model(model)
        self._kinds = np.array(piece_types)
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        if not set("".join(vocab)) <= vocab.keys():
            raise InputError("the model has pieces with characters that are no pieces")

        self._symbols = np.full(0x110000, -1, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, vocab):
            self._symbols[ord(piece)] = vocab[piece]
        self._byte_ids = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )

        # Two symbols can merge if their concatenation is a piece. Equal scores share a rank.
        merges = [
            (vocab[piece[:split]] << 32 | vocab[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (2**63 - 1, -1)]
        ).T.copy()
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, _NO_PAIR).astype(np.int32)
        bigrams = {
            vocab[a] << 32 | vocab[b]
            for piece in vocab
            for a, b in zip(piece, piece[1:])
        }
        self._inside_pieces = pa.array(list(bigrams), pa.int64())

        surfaces = [
            piece.replace(_SPACE_MARKER, " ").encode() * (piece in vocab)
            for piece in pieces
        ]
        surfaces[piece_types.index(_UNKNOWN)] = unknown_surface
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        # The second half of the table is for a text's first piece, with the dummy prefix stripped.
        unprefixed = [
            text[piece.startswith(_SPACE_MARKER) :]
            for piece, text in zip(pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + unprefixed, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        symbols, bounds = self._characters(texts)
        # Split into words wherever a character bigram occurs in no piece, such as before a space.
        is_known_bigram = pc.is_in(
            _pair_keys(symbols[:-1], symbols[1:]), self._inside_pieces
        )
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~is_known_bigram.to_numpy(zero_copy_only=False)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        *unique_words, inverse = ragged.distinct(symbols, word_bounds)
        ids, id_bounds = ragged.take(*self._merge_words(*unique_words), inverse)
        return ragged.as_lists(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.list_values(id_lists)
        if ((ids < 0) | (ids >= len(self._kinds))).any():
            raise InputError("an id is outside the model's vocabulary")
        piece_types = self._kinds[ids]
        surface_idx = ids.copy()
        non_control_idx = np.append(np.flatnonzero(piece_types != _CONTROL), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, bounds[:-1])]
        surface_idx[first_idx[first_idx < bounds[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(surface_idx)
        data, piece_bounds = ragged.byte_values(surfaces)
        if not ((piece_types[:-1] == _BYTE) & (piece_types[1:] == _CONTROL)).any():
            try:
                return ragged.as_binaries(data, piece_bounds[bounds]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        rows = ragged.as_lists(surfaces, bounds).to_pylist()
        return pa.array(map(_decode_with_replacement, rows), pa.string())

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's initial symbols: one piece per character, with byte fallback."""
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        code_points, bounds = ragged.code_points(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        code_points = np.where(
            code_points == ord(" "), np.uint32(ord(_SPACE_MARKER)), code_points
        )
        symbols = self._symbols[code_points]
        if (is_oov := symbols < 0).any():
            oov_points = code_points[is_oov]
            widths = np.ones(len(code_points), np.int8)
            widths[is_oov] += np.searchsorted(
                [0x80, 0x800, 0x10000], oov_points, side="right"
            )
            symbols = np.repeat(symbols, widths)
            bounds = ragged.sizes_to_bounds(widths)[bounds]
            encoded = oov_points.astype("<u4").tobytes().decode("utf-32-le").encode()
            symbols[symbols < 0] = self._byte_ids[np.frombuffer(encoded, np.uint8)]
        return symbols, bounds

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of symbols, or -1 if the pair cannot merge."""
        keys = _pair_keys(left, right)
        idx = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[idx] == keys, self._merged[idx], -1).astype(
            np.int32
        )

    def _merge_words(self, symbols: np.ndarray, bounds: np.ndarray):
        """Apply BPE in rounds, merging each word's best-ranked pair (leftmost on ties) per round.

        After each round, the arrays are compacted to the remaining symbols of unfinished words.
        """
        sizes = np.diff(bounds)
        result = np.full(len(symbols), -1, np.int32)
        for word in np.flatnonzero(sizes > _LONG_WORD_THRESHOLD):
            span = slice(bounds[word], bounds[word + 1])
            result[span] = self._merge_long_word(symbols[span].tolist())
        positions = np.flatnonzero(
            np.repeat(sizes <= _LONG_WORD_THRESHOLD, sizes)
        ).astype(np.int32)
        symbols = symbols[positions]
        sizes = sizes[sizes <= _LONG_WORD_THRESHOLD]
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        merges[np.cumsum(sizes) - 1] = -1

        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            rank_keys = _pair_keys(self._ranks[merges], np.arange(len(merges)))
            best_rank, best_pos = np.divmod(
                np.minimum.reduceat(rank_keys, starts), 2**32
            )
            is_active = best_rank != _NO_PAIR
            keep = np.repeat(is_active, sizes)
            result[positions[~keep]] = symbols[~keep]

            best_pos = best_pos[is_active]
            starts = starts[is_active]
            sizes = sizes[is_active]
            symbols[best_pos], merges[best_pos], keep[best_pos + 1] = (
                merges[best_pos],
                -1,
                False,
            )
            with_prev = best_pos[best_pos > starts]
            with_next = best_pos[best_pos + 2 < starts + sizes]
            merges[with_prev - 1] = self._merge_of(
                symbols[with_prev - 1], symbols[with_prev]
            )
            merges[with_next] = self._merge_of(
                symbols[with_next], symbols[with_next + 2]
            )
            symbols = symbols[keep]
            merges = merges[keep]
            positions = positions[keep]
            sizes = sizes - 1
        return result[result >= 0], ragged.sizes_to_bounds(result >= 0)[bounds]

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word using a heap, in ``_merge_words`` order. Consumed symbols become -1."""
        symbols, heap = [*symbols, -1], []
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        table = self._merge_table

        def get_merge(pos: int) -> tuple[int, int] | None:
            return (
                table.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0
                else None
            )

        def push_merge(pos: int) -> None:
            if merge := get_merge(pos):
                heapq.heappush(heap, merge[0] << 32 | pos)

        for pos in range(len(symbols) - 1):
            push_merge(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if (merge := get_merge(pos)) and merge[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = merge[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return symbols[:-1]

    @cached_property
    def _merge_table(self) -> dict[int, tuple[int, int]]:
        ranked_merges = zip(self._ranks[self._merged].tolist(), self._merged.tolist())
        return dict(zip(self._pairs.tolist(), ranked_merges))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _decode_with_replacement(surfaces: list[bytes]) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte. Control pieces break multi-byte sequences."""
    parts = (
        b"".join(run).decode(errors="surrogateescape")
        for _, run in groupby(surfaces, bool)
    )
    return re.sub("[\udc80-\udcff]", "�", "".join(parts))


def _parse_model(model: bytes) -> tuple[list[str], list[float], list[int], bytes]:
    """Return the model's pieces, their scores and types, and the unknown piece's surface text."""
    messages = [
        (number, dict(_iter_protobuf_fields(body)))
        for number, body in _iter_protobuf_fields(model)
    ]
    settings = {2: {}, 3: {}} | dict(messages)
    for description, (
        message,
        field,
        default,
        required,
    ) in _REQUIRED_MODEL_SETTINGS.items():
        if settings[message].get(field, default) != required:
            raise InputError(
                f"only SentencePiece models with {description} are supported"
            )
    entries = [fields for number, fields in messages if number == 1]
    piece_types = [entry.get(3, _NORMAL) for entry in entries]
    if not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise InputError("models with user-defined or unused pieces are not supported")
    scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
    unknown_surface = settings[2].get(44, " ⁇ ".encode())
    return (
        [entry[1].decode() for entry in entries],
        scores,
        piece_types,
        unknown_surface,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> SentencePieceModel:
    return SentencePieceModel(model)


def _read_validated_model(model_file: str) -> bytes:
    """Read the model bytes shipped with each task, failing fast if the model is unsupported."""
    model = Path(model_file).read_bytes()
    _load_model(model)
    return model
