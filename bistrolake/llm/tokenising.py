"""Encode full texts as token ids using a ``tokenizers`` JSON file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import counts_to_offsets, get_bytes_and_offsets

# Number of distinct words whose token ids are cached. The first words seen are kept, which covers the frequent ones.
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 512


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer definition from ``path``, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidInputError(
            "pass the path of a tokenizer file, or set TOKENIZER_DIR"
        )
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, which splits at every offset marked by ``_word_starts``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not definition.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", [])
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark offsets with a space or newline after a visible character, or a period or comma after an ASCII letter."""
    is_start = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    follows_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_start[1:-1] = follows_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_start[1:-1] |= follows_letter & ((current == ord(".")) | (current == ord(",")))
    return is_start


class Encoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens. If tokens never cross word
    boundaries, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        cache_size = WORD_CACHE_SIZE if self.by_word else 0
        self.known, self.known_ids = (
            self.known[:cache_size],
            self.known_ids[:cache_size],
        )
        word_indices = pc.index_in(self.known, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        id_chunks = [self.known_ids]
        for start in range(0, len(uncached_words), WORDS_PER_CALL):
            batch = (
                uncached_words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.known_ids.type)
            )
        self.known, self.known_ids = pa.concat_arrays(
            [self.known, uncached_words]
        ), pa.concat_arrays(id_chunks)
        # Arrow's allocator would otherwise retain the replaced arrays' memory for the lifetime of the worker.
        del id_chunks
        pa.default_memory_pool().release_unused()
        return self.known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts are treated as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_start = _word_starts(data) if self.by_word else np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            counts_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )
