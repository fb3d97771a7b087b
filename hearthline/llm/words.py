"""Vectorised tokenisation of a batch of texts into lower-cased, hashed words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.batches import Texts, sizes_to_offsets, expand_runs

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_SEPARATOR_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
)

# (UTF-8 lead byte, maximum second byte, sequence length) for Latin-1 symbols, general
# punctuation and CJK punctuation.
_MULTIBYTE_SEPARATORS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Word ``j`` is ``sizes[j]`` bytes of ``letters`` at offset ``starts[j]``, between two zero bytes.
    """

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        lowercased = Texts.of(pc.utf8_lower(texts.to_arrow(pa.large_string())))
        joined = bytearray(1).join([b"", *lowercased, bytes(8)])
        letters = np.frombuffer(joined.translate(_ASCII_SEPARATOR_TABLE), np.uint8)
        for lead_byte, max_second_byte, length in _MULTIBYTE_SEPARATORS:
            if lead_byte in joined:
                positions = np.flatnonzero(letters == lead_byte)
                letters[
                    positions[letters[positions + 1] <= max_second_byte, None]
                    + np.arange(length)
                ] = 0
        in_word = letters != 0
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        sizes = edges[1::2] - edges[::2]
        bounds = np.searchsorted(
            starts, lowercased.bounds + np.arange(len(lowercased) + 1)
        )
        return cls(letters, starts, sizes, _hash_words(letters, starts, sizes), bounds)

    @classmethod
    def of_strings(cls, strings: list[str | None]) -> "Words":
        return cls.of(Texts.of(pa.array(strings, pa.large_string())))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def hash_to_bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash unsigned integers uniformly into ``2 ** bits`` buckets."""
    return ((values * _MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64)


def read_packed_bytes(
    data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) from each offset as a little-endian unsigned integer."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[offsets] & _BYTE_MASKS.take(sizes, mode="clip")


def _hash_words(
    letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each word by packing its first eight bytes and mixing in any further 8-byte chunks."""
    hashes = read_packed_bytes(letters, starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) // 8
    word_idx, chunk_idx = expand_runs(n_extra_chunks)
    offsets = 8 * (chunk_idx + 1)
    chunks = read_packed_bytes(
        letters,
        starts[long_words][word_idx] + offsets,
        sizes[long_words][word_idx] - offsets,
    )
    chunks = (chunks + offsets.view(np.uint64) * _MULTIPLIER) * _MULTIPLIER
    hashes[long_words] += np.add.reduceat(
        (chunks ^ (chunks >> 31)) * _MULTIPLIER, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
