"""Encoding texts through a cache of chunks that begin at spaces and line ends.

Byte-level BPE tokenizers first split a text by a pattern and never merge across
the splits. The pattern of the vocabularies used here always splits where a
non-space character is followed by white space, so a text can be cut there and
each chunk encoded alone. Words repeat, so most chunks come from a cache.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: A space or line end inside a run of white space, where cutting before each of them would change the split.
_INNER_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")
_CHUNK = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")


def _chunk_names(text: str | None) -> list[str]:
    """Short names of the chunks of a text, made by one split for nearly every text.

    A chunk after the first is named without its leading space, or with its leading
    line end. The first chunk, which has neither, ends in a space instead. Chunks of
    texts with unusual white space are named by a space and the whole chunk.
    """
    if not text:
        return []
    if _INNER_SPACE.search(text):
        return [" " + chunk for chunk in _CHUNK.findall(text)]
    names = text.replace("\n", " \n").split(" ")
    names[0] += " "
    return names


def _chunk_text(name: str) -> str:
    if name[:1] == " ":
        return name[1:]
    if name[:1] == "\n":
        return name
    return name[:-1] if name[-1:] == " " else " " + name


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id.

    Such a vocabulary writes a printable byte as its own character, and the others,
    in order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of.get(c, 0) for c in token)
    return tokens


def encode_joined(tokenizer: Tokenizer, sizes: np.ndarray, chunks: list[str], at_once: int = 200) -> list[bytes]:
    """The 32-bit token ids of each chunk, as if encoded alone.

    ``sizes`` has the number of bytes of each token. A tokenizer takes far less time for
    a long text than for its words. So chunks that begin with one space or line end and have no
    other white space at their ends are joined, and the ids are cut where the chunks end.
    """
    joined, alone = [], []
    for i, c in enumerate(chunks):
        usual = len(c) > 1 and c[0] in " \n" and not c[1].isspace() and not c[-1].isspace()
        (joined if usual else alone).append(i)
    runs = [joined[i : i + at_once] for i in range(0, len(joined), at_once)]
    coded = tokenizer.encode_batch_fast(["".join([chunks[i] for i in run]) for run in runs], add_special_tokens=False)
    found: list[bytes] = [b""] * len(chunks)
    for run, text in zip(runs, coded, strict=True):
        ids = np.array(text.ids, "<u4")
        ends = np.cumsum(sizes[ids])
        chunk_ends = np.cumsum([len(chunks[i].encode()) for i in run])
        last = np.searchsorted(ends, chunk_ends)
        if last[-1] >= len(ends) or (ends[last] != chunk_ends).any():
            alone += run  # a tokenizer that changes texts
            continue
        stored, start = ids.tobytes(), 0
        for i, end in zip(run, (4 * last + 4).tolist(), strict=True):
            found[i] = stored[start:end]
            start = end
    coded = tokenizer.encode_batch_fast([chunks[i] for i in alone], add_special_tokens=False)
    for i, text in zip(alone, coded, strict=True):
        found[i] = array("I", text.ids).tobytes()
    return found


class ChunkEncoder:
    """Encodes texts as 32-bit token ids with ``encode_many``, which gives the ids of each of a list of chunks as bytes.

    At most ``cache_size`` chunks are remembered; later ones are encoded anew,
    so memory is bounded and the ids are the same.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], cache_size: int = 500_000):
        self.encode_many = encode_many
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; a null text is empty."""
        names: list[str] = []
        ends = [0]
        for text in texts:
            names += _chunk_names(text)
            ends.append(len(names))
        coded = list(map(self.known.get, names))
        unknown = [i for i, c in enumerate(coded) if c is None]
        if unknown:
            missing = list(dict.fromkeys(names[i] for i in unknown))
            new = dict(zip(missing, self.encode_many([_chunk_text(name) for name in missing]), strict=True))
            for i in unknown:
                coded[i] = new[names[i]]
            if len(self.known) + len(new) <= self.cache_size:
                self.known.update(new)
        before = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))])
        return np.frombuffer(b"".join(coded), "<u4"), np.diff(before[ends]) // 4
