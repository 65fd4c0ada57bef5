"""Cut texts to a number of tokens, with the exact token count of every part.

A whole text is encoded once. Between a character and white space after it the
tokenizer always starts anew, so a text that is cut there keeps its tokens.
Only text without such a place, as one long word, is cut elsewhere and encoded
again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

from ridegauge.llm.token_counts import byte_letters

#: How byte-level BPE cuts a text into pieces that are encoded one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def ranks(spec: dict) -> dict[bytes, int]:
    """The id of every token but the special ones, by its bytes, from a byte-level BPE vocabulary in JSON form."""
    letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
    ids = spec["model"]["vocab"]
    order = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"] or order != sorted(order):
        raise ValueError("a byte-level BPE vocabulary in the order of its merges, without a normalizer or prefix space, is needed")
    return {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special}


class Cutter:
    """Cuts texts by the tokens of one vocabulary, whose special strings are one token each."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        plain, special = ranks(spec), {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding("given", pat_str=PIECES, mergeable_ranks=plain, special_tokens=special)
        self.sizes = np.zeros(1 + max([*plain.values(), *special.values()]), np.int64)
        for token, i in (plain | {t.encode(): i for t, i in special.items()}).items():
            self.sizes[i] = len(token)

    def _tokens(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def _within_word(self, text: str, most: int) -> Iterator[tuple[str, int]]:
        """A text without a place to cut, in parts as long as their tokens allow."""
        while text:
            # A part of n characters has at most 4 n tokens, one for each byte.
            size = max(1, most // 4)
            while size < len(text) and len(self._tokens(text[:2 * size])) <= most:
                size *= 2
            step = size
            while step := step // 2:
                if len(self._tokens(text[:size + step])) <= most:
                    size += step
            yield text[:size], len(self._tokens(text[:size]))
            text = text[size:]

    def cut(self, text: str | None, most: int) -> Iterator[tuple[str, int]]:
        """Texts of at most ``most`` tokens that add up to the given one, each with its token count.

        Words stay whole unless one alone has more tokens. A character can take four tokens,
        so ``most`` must be at least 4. An empty text or a null is one empty text.
        """
        if most < 4:
            raise ValueError("texts can't be cut to fewer than 4 tokens")
        text = text or ""
        tokens = self._tokens(text)
        if len(tokens) <= most:
            yield text, len(tokens)
            return
        data = text.encode("utf-8", "surrogatepass")
        codes = np.frombuffer(data, np.uint8)
        space = ASCII_SPACE[codes]
        before = ~space[:-1] & ((codes[:-1] < 128) | (WIDE_SPACE.search(text) is None))
        places = np.r_[0, np.flatnonzero(before & space[1:]) + 1, len(data)]
        upto = np.r_[0, np.searchsorted(np.cumsum(self.sizes[tokens]), places[1:]) + 1]
        at, part = 0, lambda a, b: data[places[a]:places[b]].decode("utf-8", "surrogatepass")
        while at < len(places) - 1:
            end = int(np.searchsorted(upto, upto[at] + most, side="right")) - 1
            if end > at:
                yield part(at, end), int(upto[end] - upto[at])
            else:
                end = at + 1
                yield from self._within_word(part(at, end), most)
            at = end


_loaded: dict[int, Cutter] = {}


def cutter(tokenizer_json: str) -> Cutter:
    """The vocabulary's cutter, which this process keeps until another one is asked for."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Cutter(tokenizer_json)
    return _loaded[key]
