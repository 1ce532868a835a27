"""Task-level text tokenization with a word cache to avoid re-encoding repeated words."""

import os
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from farmtally.llm.arrays import from_binary, get_text_slices, to_binary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20

# Byte class lookup tables. In UTF-8, non-ASCII whitespace always starts with one of the four excluded bytes.
_BYTES = np.arange(256)
_IS_VISIBLE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
)
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))

# Matches a word of Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps these bytes, in order, to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value
    for value in range(256)
]


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. The file only needs to exist on the driver."""
    tokenizer = Tokenizer.from_file(path or vocabulary_path(DEFAULT_TOKENIZER))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Encodes texts with ``encode_words``, storing each distinct word's token ids in a size-limited cache.

    ``encode_words`` must return each word's ids as one binary value. Enable ``cut_words`` for encoders that use
    the byte-level split pattern. Otherwise, each text is treated as a single word.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array], cut_words: bool):
        self._encode_words = encode_words
        self._cut_words = cut_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        text_bytes, text_offsets = from_binary(texts, np.uint8)
        word_offsets = (
            _word_offsets(text_bytes, text_offsets)
            if self._cut_words
            else np.unique(text_offsets)
        )
        words = to_binary(text_bytes, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())
        # Look up the cache entries in the input words so that the hash table is built on the smaller side.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.cast(pa.large_string()))]
        )
        return self._ids.take(cache_indices)


def tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, concatenated token ids and document offsets for each slice of ``(doc_id, text)`` rows.

    ``end_id`` is appended to every document. Special token strings within a document are encoded as plain text.
    """
    tokenizer.encode_special_tokens = True
    by_word = _splits_at_words(tokenizer)
    encode = _encode_words if by_word else _encode_texts
    cache = WordCache(
        lambda words: _as_binary(encode(tokenizer, words)), cut_words=by_word
    )
    for batch in batches:
        for row_slice in get_text_slices(batch["text"]):
            ids, offsets = cache.encode(batch["text"][row_slice])
            yield batch["doc_id"][row_slice], np.insert(
                ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))


def _word_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    Splits occur before a space or line feed followed by a visible character, after such a line feed, and between
    an alphanumeric character and punctuation.
    """
    is_start = np.zeros(len(text_bytes) + 1, bool)
    is_start[text_offsets] = True
    seps = np.flatnonzero(
        (text_bytes[:-1] == ord(" ")) | (text_bytes[:-1] == ord("\n"))
    )
    seps = seps[_IS_VISIBLE_LEAD_BYTE[text_bytes[seps + 1]] & ~is_start[seps + 1]]
    punct = np.flatnonzero(_IS_PUNCTUATION[text_bytes])
    for offsets in (
        seps,
        seps[text_bytes[seps] == ord("\n")] + 1,
        punct[_IS_ALPHANUMERIC[text_bytes[punct - 1]]],
    ):
        is_start[offsets] = True
    return np.flatnonzero(is_start)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _as_binary(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return to_binary(np.array(ids, ID_TYPE), np.array(offsets))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    return (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[list[int]]:
    """Yield each word's token ids. Plain words use the model directly, which is 3x faster than a full encode."""
    plain_mask = pc.match_substring_regex(words, _PLAIN_WORD)
    tokenize = tokenizer.model.tokenize
    fallback_ids = _encode_texts(tokenizer, words.filter(pc.invert(plain_mask)))
    for word, is_plain in zip(
        *(
            arr.to_numpy(zero_copy_only=False)
            for arr in (words.cast("binary"), plain_mask)
        )
    ):
        yield (
            [
                token.id
                for token in tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
            if is_plain
            else next(fallback_ids)
        )
