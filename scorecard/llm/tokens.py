"""Token ids of whole texts, by byte-pair vocabularies in the ``tokenizers`` JSON format.

Merging is left to ``tiktoken``, which takes a token's id as its rank: both kinds of vocabulary
number their tokens in the order of the merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level vocabulary splits texts; possessive, so that long runs need no stack.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as they are, the others as U+0100 and on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _read(source: str, suffix: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ranks of all tokens, in which a space stands for ``suffix``, and the special tokens."""
    spec, known = json.loads(source), _bytes_by_character()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if (spec["model"].get("end_of_word_suffix") or "") != suffix or merges != sorted(merges):
        raise ValueError("the vocabulary is of another kind, or not in the order of its merges")

    def raw(token: str) -> bytes:
        ends = suffix and token.endswith(suffix)
        return bytes(known[c] for c in (token[: -len(suffix)] if ends else token)) + (b" " if ends else b"")

    return {raw(t): i for t, i in vocab.items()}, special


class ByteIds:
    """Ids by a byte-level vocabulary, whose tokens hold the space before a word."""

    def __init__(self, source: str):
        ranks, special = _read(source, "")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(t or "", allowed_special="all") for t in texts]


class WordIds:
    """Ids by a vocabulary that drops case and white space and marks the ends of words.

    All texts of a call are encoded as one. Words are told apart by the kinds of their characters
    and get a space behind each, which takes the place of the mark.
    """

    def __init__(self, source: str):
        ranks, self.special = _read(source, "</w>")
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b"\n "]
        self.size = max(*ranks.values(), *self.special.values()) + 1
        self.kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        self.kinds[WHITE_SPACE] = SPACE
        self.kinds[ord("\n")] = NUMBER  # stands alone, as digits do; it parts the texts
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(source)
        self.whole.no_truncation()
        self.whole.no_padding()

    def _parted(self, text: str) -> str:
        """The words of a text with a space after each."""
        codes = np.frombuffer((text + "   ").encode("utf-32-le"), "<u4")
        kind = self.kinds[codes]
        before = np.append(np.uint8(SPACE), kind[:-1])
        starts = (kind != before) | (kind == NUMBER)
        at = np.flatnonzero((codes == ord("'")) & (before != OTHER))
        if len(at):  # 's, 't, 'm, 'd, 're, 've and 'll are words of their own
            one, two = codes[at + 1], codes[at + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
            starts[at[short | long] + 1] = False
            starts[at[long] + 2] = False
            starts[at[short] + 2] = starts[at[long] + 3] = True
        out = np.full(len(codes) + np.count_nonzero(starts), ord(" "), "<u4")
        out[np.arange(len(codes)) + np.cumsum(starts)] = np.where(kind == SPACE, ord(" "), codes)
        return out.tobytes().decode("utf-32-le")

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        odd = {i for i, t in enumerate(texts) if t and any(s in t for s in self.special)}
        plain = ["" if i in odd or not t else t.replace("\n", " ") for i, t in enumerate(texts)]
        # Lower case doesn't depend on where a sigma stands.
        text = unicodedata.normalize("NFC", "".join(t + "\n" for t in plain)).replace("Σ", "σ").lower()
        ids = self.encoding.encode_to_numpy(self._parted(text))
        found = [part[1:] for part in np.split(np.append(np.uint32(0), ids), np.flatnonzero(ids == self.between) + 1)[:-1]]
        for i in odd:
            found[i] = np.array(self.whole.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return found


@lru_cache(maxsize=1)
def byte_ids(source: str) -> ByteIds:
    """A worker keeps it from one task to the next."""
    return ByteIds(source)


@lru_cache(maxsize=1)
def word_ids(source: str) -> WordIds:
    return WordIds(source)
