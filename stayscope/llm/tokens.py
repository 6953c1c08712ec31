"""Tokenize texts in bulk with a Hugging Face tokenizer, caching token ids per word."""

import os
from array import array
from collections.abc import Iterable
from itertools import islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_KNOWN_WORDS = 500_000

_PROBE_TEXT = "It's  a Plain\ttest: DON'T stop... (see\x0bpage\x0c12b),\r\nnaïve Été!! aβя a-b 'll x_y $5"
# Latin, Greek and Cyrillic: Unicode normalisation never composes these letters with each other.
_ALPHABET_CODE_POINTS = range(0x61, 0x530)
# UTF-8 lead bytes of U+0300 to U+037F. Whether a combining mark composes with a letter can depend on its case.
_COMBINING_MARKS = (b"\xcc", b"\xcd")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer definition under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def _pre_tokenize(lowercased: bytes) -> bytes:
    """Split ASCII digits and punctuation from a preceding letter to reduce the number of distinct words."""
    data = np.frombuffer(lowercased, np.uint8)
    is_letter = data - np.uint8(97) < 26
    is_visible = data - np.uint8(33) < 94
    offsets = [
        0,
        *(np.flatnonzero(is_letter[:-1] & (is_visible ^ is_letter)[1:]) + 1).tolist(),
        len(lowercased),
    ]
    return b" ".join(
        [lowercased[start:end] for start, end in zip(offsets, offsets[1:])]
    )


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each lowercase letter to its mid-word form after normalisation and pre-tokenization."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}
    char_map = {}
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    for letter in filter(
        lambda char: char.isalpha() and char.islower(), map(chr, _ALPHABET_CODE_POINTS)
    ):
        (piece, _), *rest = split(normalize(f"a{letter}a"))
        if not rest and piece[0] == piece[-1] == "a":
            char_map[letter] = piece[1:-1]
    return char_map


class _WordTokenCache(dict):
    """Cache of packed token ids by word. On a miss, words of only lowercase letters go directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        char_map = _spellings(tokenizer)
        self.added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._letters = set() if any(map(str.isalpha, self.added)) else set(char_map)
        self._spellings = str.maketrans(char_map)
        self._merge = tokenizer.model.tokenize
        self._encode = tokenizer.encode

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._letters.issuperset(text):
            ids = [token.id for token in self._merge(text.translate(self._spellings))]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        if len(self) >= MAX_KNOWN_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            for key in list(islice(self, MAX_KNOWN_WORDS // 2, None)):
                del self[key]
        return self.setdefault(word, pack_token_ids(ids))


class BulkTokenizer:
    """Batch tokenizer that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    An uncased tokenizer that drops whitespace encodes words independently of context, so each task
    caches ids per word. Other tokenizers, detected with a probe text, fall back to encoding full texts.
    The definition is serialized with the task, so executors do not need a copy of the file.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _WordTokenCache(self._tokenizer)
        self._delicate = {
            *_COMBINING_MARKS,
            *(token.encode().lower() for token in self._word_ids.added),
        }
        self._is_wordwise = [self._by_words(_PROBE_TEXT.encode())] == self._whole(
            [_PROBE_TEXT.encode()]
        )

    @classmethod
    def from_file(cls, path: str) -> "BulkTokenizer":
        """Load a tokenizer from a JSON file on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed with ``pack_token_ids``."""
        return (
            list(map(self._by_words, texts))
            if self._is_wordwise
            else self._whole(texts)
        )

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            pack_token_ids(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _by_words(self, text: bytes) -> bytes:
        lowercased = text.lower()
        words = (
            text
            if any(marker in lowercased for marker in self._delicate)
            else _pre_tokenize(lowercased)
        ).split()
        return b"".join(map(self._word_ids.__getitem__, words))
