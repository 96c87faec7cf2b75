"""Token ids by the tokenizers library, fast on texts whose words repeat."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonecast.llm.textblocks import release_memory

#: White space on both sides of a space, or before a last one.
_BLANK = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}]"
BLANKS = f"{_BLANK} (?:{_BLANK}|$)"
#: Marks that may end a word; special tokens end with ">".
MARKS = string.punctuation.replace(">", "")
#: How byte-level vocabularies write a space.
SPACE = "Ġ"
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words beyond this number are encoded anew each time; the frequent ones come early.
_CACHE_WORDS = 300_000


class WordTokenizer:
    """Token ids of texts, remembering the ids of frequent words.

    The tokenizer never joins a space with what stands before it, so the ids of a text are
    those of its pieces, each with its leading space. The exception is white space on both
    sides of a space; texts that have it are encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        # Ids of tokens that begin with a space.
        pieces = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(pieces.values()) + 1, bool)
        self.spaced[[i for piece, i in pieces.items() if piece.startswith(SPACE)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self._ids(texts)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with their leading space.

        The tokenizer parts a word from the marks that end it, so "word," takes the ids of "word"."""
        ends = [(w, c) for w in words if len(c := w.rstrip(MARKS)) < len(w) and c and c[-1].isalnum()]
        marks = list({w[len(c) :] for w, c in ends}.difference(self.marks))
        self.marks.update(zip(marks, self._encode(marks), strict=True))
        marked = {w for w, _ in ends}
        self._encode_words([w for w in {c for _, c in ends}.union(words) if w not in marked and w not in self.known])
        self.known.update([(w, self.known[c] + self.marks[w[len(c) :]]) for w, c in ends])

    def _encode_words(self, words: list[str]) -> None:
        """Encode words as one text, in which each word's ids begin with the only token that has a
        space in front; words with white space at an end are encoded alone."""
        plain = [w for w in words if w and w.strip() == w]
        text = "".join([f" {w}" for w in plain])
        ids = np.array(self._ids([text])[0], np.uint32)
        cuts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
        if len(cuts) == len(plain) + 1:
            data = ids.tobytes()
            self.known.update(zip(plain, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._encode([f" {w}" for w in rest]), strict=True))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers."""
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, BLANKS).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(whole, "", column), " ")
        words = cut.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in distinct if w not in self.known])
        found = [self.known[w] for w in distinct]
        # The first words have no space in front; texts that can't be cut are encoded whole.
        heads = [text if one else text.partition(" ")[0] for text, one in zip(texts, whole.tolist(), strict=True)]
        found += self._encode(heads)
        first = cut.offsets.to_numpy()
        which = words.indices.to_numpy().copy()
        which[first[:-1]] = len(distinct) + np.arange(len(texts))

        table = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        size = sizes[which]
        ends = np.cumsum(size)
        ids = table[np.arange(size.sum()) + np.repeat(starts[which] - ends + size, size)]
        edges = np.concatenate([[0], ends])[first].tolist()
        for a, b in zip(edges, edges[1:]):
            yield ids[a:b].tobytes()
        if len(self.known) > _CACHE_WORDS:
            self.forget_rare_words(_CACHE_WORDS)

    def forget_rare_words(self, kept: int = 100_000) -> None:
        """Keep only the words met first, which are mostly the frequent ones.

        To be called at the end of a task: its process goes on to others that need the memory."""
        self.known = dict(islice(self.known.items(), kept))
        release_memory()


_tokenizers: dict[str, WordTokenizer] = {}


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def default_tokenizer() -> str:
    """The path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
