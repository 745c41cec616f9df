"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds shards of consecutive documents. Each shard is three headerless little-endian files:

    NAME.bin   token ids of all its documents, as unsigned 16- or 32-bit integers
    NAME.idx   start offset of each document in NAME.bin plus the end offset, as 64-bit integers
    NAME.doc   document ids, as signed 64-bit integers

The Parquet table ``manifest`` lists each shard with its ``base``, the total token count of all
preceding shards. Each task attempt uses unique file names and the manifest is written last, so
files from a lost executor are never listed and an interrupted write can be safely retried.
"""

import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedsync import files
from feedsync.errors import InputError
from feedsync.llm import ragged
from feedsync.llm.frames import compute_range_bounds, range_partition_id
from feedsync.llm.kernels import (
    SLICE_SIZE,
    map_batches,
    group_batches,
    iter_slices,
    sanitize_text,
)
from feedsync.llm.token_counts import read_byte_bpe
from feedsync.operators.joins import get_shuffle_partitions
from feedsync.sinks.versioned import VersionedTable

# Per-worker memory limit for the cache of encoded phrases.
_MAX_CACHE_BYTES = 160 * 2**20
_ENTRY_BYTES = 130

# Byte classes. A phrase starts at whitespace before a visible byte, or punctuation after a letter.
_BLANK, _VISIBLE, _LETTER, _SIGN = 1, 2, 4, 8
# Matches one word of the split pattern, using only letters present in every Unicode version.
_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώЀ-џ]+$"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    docs_per_shard: int = 100_000,
) -> DataFrame:
    """Write each ``text``'s token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    Null or empty texts produce only ``end_id``, and texts are never truncated. Rows with duplicate
    ids are all written, ordered by text. Rows with a null id sort first and are read back with a
    null id. Empty input produces no shards, and other columns are ignored. Raises ``InputError``
    if the folder already has a committed manifest.
    """
    spark = docs.sparkSession
    definition = read_byte_bpe(tokenizer_path)
    folder = files.qualify_path(spark, folder)
    manifest = VersionedTable(spark, f"{folder}/manifest")
    if manifest.exists():
        raise InputError(f"{folder} already holds token files")
    id_bytes = 2 if max(_load_encoder(definition).n_ids - 1, end_id) < 2**16 else 4
    n_shards = max(get_shuffle_partitions(docs), -(-docs.count() // docs_per_shard))
    shard_id = range_partition_id(
        col("doc_id"), compute_range_bounds(docs, "doc_id", n_shards)
    )
    sharded_df = docs.select(
        shard_id.alias("shard"),
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_batches(batches, ["shard"]):
            entry = _write_shard(
                shard_batches, folder, _load_encoder(definition), end_id, id_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    files.make_directory(spark, folder)
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "shard long, name string, id_bytes long, n_docs long, n_without_id long, n_ids long"
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base = coalesce(F.sum("n_ids").over(preceding_shards), lit(0))
    return manifest.write(
        map_batches(sorted_df, schema, write_partition).withColumn("base", base)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per token id regardless of the on-disk width.
    """
    folder = files.qualify_path(spark, folder)
    manifest = VersionedTable(spark, f"{folder}/manifest").read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(folder, entry)

    shards = manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    )
    return map_batches(
        shards, "doc_id long, start long, n_tokens long, ids binary", read_partition
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct phrase.

    Texts are split into phrases only where the tokenizer's split pattern ends a word regardless of
    context, so concatenating the phrases' ids is equivalent to encoding the whole text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_tokens = {
            i: token.content.encode() for i, token in added_tokens.items()
        }
        tokens = {
            i: token for token, i in self._tokenizer.get_vocab().items()
        } | special_tokens
        self.n_ids = max(tokens) + 1
        self._token_bytes = np.array(
            [len(tokens.get(i, "")) for i in range(self.n_ids)]
        )
        self._known, self._remembered = {}, 0

        # Pre-tokenization costs more than BPE merging. Plain words need no splitting, so they go
        # straight to the model, NUL-terminated, provided no token merges NUL with another byte.
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        nul_never_merges = sum("Ā" in token for token in self._unsplit.get_vocab()) == 1
        special_is_word = pc.match_substring_regex(
            [t.content for t in added_tokens.values()] + [""], _WORD_PATTERN
        )
        self._joins_words = nul_never_merges and not special_is_word.true_count

        byte_flags = np.zeros(256, np.uint8)
        special_bytes = set(b"".join(special_tokens.values()))
        # No Unicode whitespace character or special token starts with one of these bytes.
        visible_bytes = set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}
        visible_bytes -= {token[0] for token in special_tokens.values()}
        byte_flags[list(set(string.whitespace.encode()) - special_bytes)] |= _BLANK
        byte_flags[list(set(string.punctuation.encode()) - special_bytes)] |= _SIGN
        byte_flags[list(string.ascii_letters.encode())] |= _LETTER
        byte_flags[list(visible_bytes)] |= _VISIBLE
        self._roles = byte_flags.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, bounds = ragged.byte_values(texts)
        byte_flags = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_flags[:-1] & _BLANK > 0) & (
            byte_flags[1:] & _VISIBLE > 0
        )
        is_boundary[1:-1] |= (byte_flags[:-1] & _LETTER > 0) & (
            byte_flags[1:] & _SIGN > 0
        )
        # Don't split at a text's last byte: its lookahead byte belongs to the next text.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        phrase_bounds = np.flatnonzero(is_boundary)
        phrases = ragged.as_binaries(data, phrase_bounds).dictionary_encode()
        encoded = self._look_up(phrases.dictionary)
        ids, byte_bounds = ragged.byte_values(encoded.take(phrases.indices))
        return (
            ids.view(np.uint32),
            byte_bounds[np.searchsorted(phrase_bounds, bounds)] // 4,
        )

    def _look_up(self, phrases: pa.Array) -> pa.Array:
        while self._remembered > _MAX_CACHE_BYTES:
            # Evict the newest entries first, since frequent phrases tend to be cached early.
            self._remembered -= _ENTRY_BYTES + sum(map(len, self._known.popitem()))
        keys = phrases.to_numpy(zero_copy_only=False).tolist()
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        misses = phrases.filter(cached_ids.is_null())
        new_ids = self._ask_library(misses.cast(pa.string()))
        self._known.update(
            zip(*(arr.to_numpy(zero_copy_only=False) for arr in (misses, new_ids)))
        )
        self._remembered += int((_ENTRY_BYTES + _sizes(misses) + _sizes(new_ids)).sum())
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _ask_library(self, phrases: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.match_substring_regex(phrases, _WORD_PATTERN), self._joins_words
        )
        words = phrases.filter(is_word)
        non_words = phrases.filter(pc.invert(is_word))
        lines = ["\0".join(batch) + "\0" for batch in _batch_phrases(words)]
        encodings = self._unsplit.encode_batch_fast(
            lines
        ) + self._tokenizer.encode_batch_fast(
            _batch_phrases(non_words), is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

        # Byte-level tokens cover the text exactly, so their lengths locate the phrase boundaries.
        sizes = np.append(
            np.insert(_sizes(words), np.arange(len(words)) + 1, 1), _sizes(non_words)
        )
        bounds = np.searchsorted(
            ragged.sizes_to_bounds(self._token_bytes[ids]),
            ragged.sizes_to_bounds(sizes),
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        positions = np.where(
            is_word, 2 * np.cumsum(is_word) - 1, 2 * len(words) + np.cumsum(~is_word)
        )
        return ragged.as_binaries(ids, bounds).take(positions - 1)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _batch_phrases(phrases: pa.Array) -> list[list[str]]:
    texts = phrases.to_numpy(zero_copy_only=False).tolist()
    return [texts[start : start + 100] for start in range(0, len(texts), 100)]


def _sizes(phrases: pa.Array) -> np.ndarray:
    return pc.binary_length(phrases).to_numpy()


def _get_fs_and_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve the executor-side filesystem and path: mmap if local, range reads if remote."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: CachingEncoder,
    end_id: int,
    id_bytes: int,
) -> dict:
    filesystem, path = _get_fs_and_path(folder)
    first_batch = next(batches)
    shard = first_batch["shard"][0].as_py()
    name = f"shard-{shard:06}-{uuid.uuid4().hex}"
    n_docs = 0
    n_without_id = 0
    n_ids = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.bin") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.idx") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.doc") as doc_file,
    ):
        offset_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs, n_without_id = (
                n_docs + len(batch),
                n_without_id + batch["doc_id"].null_count,
            )
            for texts in iter_slices(batch["text"]):
                ids, bounds = encoder.encode(texts)
                end_offsets = n_ids + np.cumsum(np.diff(bounds) + 1)
                token_file.write(
                    np.insert(ids, bounds[1:], end_id).astype(f"<u{id_bytes}")
                )
                offset_file.write(end_offsets.astype("<u8"))
                n_ids = int(end_offsets[-1])
    counts = {"n_docs": n_docs, "n_without_id": n_without_id, "n_ids": n_ids}
    return {"shard": shard, "name": name, "id_bytes": id_bytes, **counts}


def _read_shard(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    filesystem, path = _get_fs_and_path(folder)
    stem = f"{path}/{entry['name']}"
    width = entry["id_bytes"]
    with (
        filesystem.open_input_file(f"{stem}.bin") as token_file,
        filesystem.open_input_file(f"{stem}.idx") as offset_file,
        filesystem.open_input_file(f"{stem}.doc") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        null_mask = np.arange(entry["n_docs"]) < entry["n_without_id"]
        doc_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"), mask=null_mask)
        batch_starts = np.unique(offsets[:-1] // SLICE_SIZE, return_index=True)[1]
        for start, stop in pairwise([*batch_starts, len(doc_ids)]):
            bounds = offsets[start : stop + 1]
            ids = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * width), f"<u{width}"
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ragged.as_binaries(ids.astype("<u4"), bounds - bounds[0]),
                }
            )
