"""Token ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTES_AT_ONCE = 1 << 23
#: White space as any of the supported vocabularies sees it.
SPACES = r"\s\p{Z}\x0b\x1c-\x1f\x{85}"

#: A word that no vocabulary changes but for its case before it merges letters.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(texts: pa.Array, size: int = BYTES_AT_ONCE) -> list[pa.Array]:
    """Cut an array of texts into runs of about ``size`` bytes, or of one text."""
    number = pc.cumulative_sum(pc.binary_length(texts)).to_numpy() // size
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b]


def segments(texts: pa.Array) -> pa.ListArray:
    """Cut texts before every blank or line end that follows something else than white space."""
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
    if pc.any(pc.match_substring_regex(texts, rf"[{SPACES}][ \n]")).as_py():
        marked = pc.replace_substring_regex(texts, rf"([^{SPACES}])([ \n])", rf"\1{mark}\2")
    else:  # the same cuts, found faster
        marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), "\n", f"{mark}\n")
    return pc.split_pattern(marked, mark)


class TextEncoder:
    """Encodes texts segment by segment, and remembers the ids of segments seen before.

    For vocabularies without tokens that go on after white space has followed
    something else. That holds for the usual byte-level ones, those with word ends
    and those with word starts: the ids of a text are then those of its segments,
    one after the other.
    """

    def __init__(self, encode_segments: Callable[[list[str]], Iterable[list[int]]], tails: str = "",
                 max_segments: int = 250_000):
        """``encode_segments`` gives the ids of each of a list of segments.

        ``tails`` are signs that never share a token with a letter before them, so
        that a word and what follows it can be remembered apart.
        """
        self.encode_segments, self.tails, self.max_segments = encode_segments, tails, max_segments
        self.numbers = {"": 0}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _add(self, segments: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(segments, range(len(self.numbers), len(self.numbers) + len(segments))))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))

    def _look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these segments one after the other, and where each one's begin, with the end of the last."""
        first = self.bounds[numbers]
        sizes = self.bounds[numbers + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _learn(self, new: list[str]) -> None:
        cores = [segment.rstrip(self.tails) for segment in new] if self.tails else new
        joined = [(segment, core, segment[len(core):]) for segment, core in zip(new, cores)
                  if len(core) < len(segment) and core[-1:].isalpha()]
        atoms = dict.fromkeys(new)
        for segment, core, tail in joined:
            del atoms[segment]
        atoms.update(dict.fromkeys(x for parts in joined for x in parts[1:]))
        atoms = [x for x in atoms if x not in self.numbers]
        ids, sizes = [], []
        for found in self.encode_segments(atoms):
            ids += found
            sizes.append(len(found))
        self._add(atoms, np.array(ids, np.uint32), np.array(sizes, np.int64))
        ids, ends = self._look_up(np.array([self.numbers[x] for parts in joined for x in parts[1:]], np.int64))
        self._add([parts[0] for parts in joined], ids, np.diff(ends[::2]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin, with the end of the last."""
        if len(self.numbers) > self.max_segments:
            kept = self.max_segments // 2 + 1  # the segments met first are the common ones
            self.numbers = dict(islice(self.numbers.items(), kept))
            self.bounds = self.bounds[:kept + 1]
            self.ids = self.ids[:self.bounds[-1]]
        parts = segments(texts)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter((self.numbers.get(segment, -1) for segment in distinct), np.int64, len(distinct))
        if len(unknown := np.flatnonzero(numbers < 0)):
            new = [distinct[i] for i in unknown]
            self._learn(new)
            numbers[unknown] = [self.numbers[segment] for segment in new]
        ids, ends = self._look_up(numbers[coded.indices.to_numpy()])
        offsets = parts.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


def byte_letters() -> str:
    """How byte-level vocabularies write each of the 256 bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


def vocabulary_ids(path: str, plain: bool = False) -> Callable[[list[str]], Iterator[list[int]]]:
    """Encodes segments with a byte-level vocabulary file of the tokenizers library.

    With ``plain``, strings that look like special tokens are ordinary text.
    Single words of Latin letters go straight to the library's merging step: its
    normalising and cutting steps do no more to them than to set lower case.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    merge, letters = tokenizer.model.tokenize, byte_letters()
    has_case, has_spaces = (bool(tokenizer.encode(x, add_special_tokens=False).tokens[0] == y)
                            for x, y in (("A", "A"), (" a", f"{letters[32]}a")))

    def encode(new: list[str]) -> Iterator[list[int]]:
        latin = [LATIN_WORD.fullmatch(x) is not None for x in new]
        others = iter(tokenizer.encode_batch_fast([x for x, known in zip(new, latin) if not known],
                                                  add_special_tokens=False))
        for word, known in zip(new, latin):
            if not known:
                yield next(others).ids
                continue
            word = word if has_case else word.lower()
            word = word if has_spaces else word.lstrip(" ")
            word = word.replace(" ", letters[32]) if word.isascii() else "".join(letters[x] for x in word.encode())
            yield [token.id for token in merge(word)]

    return encode


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python worker."""
    return TextEncoder(vocabulary_ids(path, plain), "!#$%&*,.?|")
