"""Token ids as the tokenizer library gives them, several times faster.

The vocabulary of a plain byte-level BPE tokenizer is loaded as ranks into a
faster encoder that gives the same ids. Texts with the string of a special
token, and tokenizers of other kinds, go to the tokenizer library itself.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: A space between white space, or between white space and the end: the library keeps such a run together.
_SPACE_IN_RUN = regex.compile(r"\s (?=\s|\Z)")
#: The pre-token pattern of byte-level BPE tokenizers.
_PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class TextEncoder:
    """One tokenizer file, loaded in a worker."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self._ranked = self._ranks()

    def _ranks(self) -> tiktoken.Encoding | None:
        """The same vocabulary as ranks, if the tokenizer is plain byte-level BPE whose merges follow its ids."""
        spec = json.loads(self.library.to_str())
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        special = ("dropout", "byte_fallback", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
        odd = any(model.get(k) for k in special)
        if spec["normalizer"] or spec["post_processor"] or model["type"] != "BPE" or odd or plain.items() - before.items():
            return None
        vocab, byte_of = model["vocab"], _byte_of()
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            return None
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        return tiktoken.Encoding("ranked", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None) -> array:
        """Token ids of a whole text, without added special tokens; none for a null text."""
        if not text:
            return array("I")
        if self._ranked is None or any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids)
        return array("I", self._ranked.encode_ordinary(text))

    def pieces(self, text: str) -> list[str] | None:
        """``text`` cut before its spaces into parts that are encoded alone, or None if it can't be cut so."""
        if self._ranked is None or "\0" in text or _SPACE_IN_RUN.search(text) or any(s in text for s in self.special):
            return None
        return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker: tasks that follow one another in a worker load the file once."""
    return TextEncoder(tokenizer_file)
