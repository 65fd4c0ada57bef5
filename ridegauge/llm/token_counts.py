"""Exact token counts of byte-level BPE vocabularies by a compiled transducer.

The vocabulary is compiled into a deterministic transducer over bytes. Every
transition carries the change in the number of tokens, so reading a piece of
text adds up its token count.

The state after a byte holds what decides all later transitions: the longest
end of the piece that begins some vocabulary entry, and, at each cut inside
that end, the last token before the cut and the number of tokens so far. This
is enough because a sequence of tokens is what BPE gives for a text exactly if
each two neighbours are what BPE gives for the two of them. Natural text
reaches far more states than a table should hold, so states are worked out as
they are read; the answers about neighbouring tokens, which are few, are kept.

Long texts are read in chunks. The map of a chunk is its token count between
the first and the last place where the transducer is surely in its start
state, with the open text on either side. Neighbouring maps combine
associatively, so a text's maps are reduced pairwise.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

def _char_class(test: Callable[[str], bool]) -> str:
    """The characters that pass a test, as ranges for a regular expression's brackets."""
    ranges: list[list[int]] = []
    for code in filter(lambda c: test(chr(c)), range(sys.maxunicode + 1)):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Numbers other than decimal digits, which re counts among word characters.
OTHER_NUMBERS = _char_class(lambda c: unicodedata.category(c) in ("Nl", "No"))
LETTER, NUMBER = rf"[^\W\d_{OTHER_NUMBERS}]", rf"[\d{OTHER_NUMBERS}]"
#: How byte-level BPE cuts a text into pieces that are encoded one by one.
PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?(?:[^\w{SPACE}]|_)+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A single space between other characters belongs to the piece after it, so texts can be read word by word.
SURE_SPACE = re.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
AT_EDGE = re.compile(rf"[{SPACE}]|[^{SPACE}](?s:.*)[{SPACE}]\Z")
#: White space after another character always starts a piece.
SURE_START = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")
CHUNK = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class ChunkMap:
    """``head`` text before the first sure start, tokens up to the last one, ``tail`` text after it.

    Without a sure start in the chunk all text is ``head`` and ``tail`` is None.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class Recent(dict):
    """Answers of ``ask`` by text, the latest ones kept: when ``most`` are held, those not asked for since the last time go."""

    def __init__(self, ask: Callable[[str], int], most: int) -> None:
        self.ask, self.most, self.older = ask, most, {}

    def __missing__(self, text: str) -> int:
        found = self.older.get(text)
        if found is None:
            found = self.ask(text)
        if len(text) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


#: Longer pieces and words are read each time, so that few of them can't fill the memory.
LONGEST_KEPT = 64
#: Stands for a word that can't be counted by itself; larger than any count.
NO_WORD = 1 << 60


class Transducer:
    """Token counts of texts; counts of pieces and words seen lately are kept."""

    MOST_PIECES, MOST_PAIRS = 400_000, 1_000_000

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model, kinds = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or kinds["type"] != "ByteLevel" or kinds["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without a normalizer or prefix space is needed")
        letters = byte_letters()
        as_bytes = lambda s: bytes(letters[c] for c in s)
        self.special = [t["content"] for t in spec["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"]):
            raise ValueError("special strings that take or hold white space aren't supported")
        self._special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._tokens = {as_bytes(t) for t in model["vocab"] if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        #: The merge that makes each token: its place in the order of merges, and the two parts.
        self._made: dict[bytes, tuple[int, bytes, bytes]] = {}
        for (a, b), i in self._rank.items():
            self._made.setdefault(a + b, (i, a, b))
        self._begins = {t[:i] for t in self._tokens for i in range(1, len(t) + 1)}
        self._longest = max(map(len, self._tokens))
        self._fits: dict[tuple[bytes | None, bytes], bool] = {}
        self._pieces = Recent(lambda piece: self._last(piece.encode("utf-8", "surrogatepass")), self.MOST_PIECES)
        #: Tokens of a space and the word after it.
        self._words = Recent(lambda word: NO_WORD if not word or AT_EDGE.match(word) else self._read_all(" " + word), self.MOST_PIECES)

    def _encode(self, data: bytes) -> list[bytes]:
        """BPE by its definition; used on single tokens only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether BPE never merges across the border of two neighbouring tokens.

        The merges that made both are taken back from the last one on. Each time, the parts
        that meet at the border could have merged before either went into a larger part.
        """
        rank, made, single, before = self._rank, self._made, (-1, b"", b""), len(self._rank)
        while True:
            if rank.get((a, b), before) < before:
                return False
            (made_a, _, right), (made_b, left, _) = made.get(a, single), made.get(b, single)
            if made_a == made_b == -1:
                return True
            # Of equal merges the one further left comes first.
            if made_a > made_b:
                a, before = right, made_a
            else:
                b, before = left, made_b + 1

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        if len(self._fits) >= self.MOST_PAIRS:
            self._fits.clear()
        self._fits[before, token] = fits = self._encode(token) == [token] if before is None else self._stay_apart(before, token)
        return fits

    def read(self, piece: bytes) -> Iterator[int]:
        """The token count of a piece after each of its bytes; only as much of the way is kept as a token is long."""
        last, counts, start, gone = [None], [0], 0, 0
        begins, tokens, fits = self._begins, self._tokens, self._fits
        for end in range(1, len(piece) + 1):
            while piece[start:end] not in begins:
                start += 1
            for cut in range(start, end):
                token = piece[cut:end]
                if token in tokens:
                    pair = last[cut - gone], token
                    if fits.get(pair) or pair not in fits and self._follows(*pair):
                        break
            last.append(token)
            counts.append(counts[cut - gone] + 1)
            yield counts[-1]
            if len(last) > 4096 + self._longest:
                gone += 4096
                del last[:4096], counts[:4096]

    def _last(self, piece: bytes) -> int:
        if piece in self._tokens and self._fits.get((None, piece), False):
            return 1
        count = 0
        for count in self.read(piece):
            pass
        return count

    def _read_all(self, text: str) -> int:
        return sum(map(self._pieces.__getitem__, PIECES.findall(text)))

    def _plain(self, text: str) -> int:
        first, *words = text.split(" ")
        count = sum(map(self._words.__getitem__, words))
        if count < NO_WORD and (not first or not AT_EDGE.match(first[-1])) and (first or not words):
            return self._read_all(first) + count
        first, *words = SURE_SPACE.split(text)
        return self._read_all(first) + sum(self._words[w] if w and not AT_EDGE.match(w) else self._read_all(" " + w) for w in words)

    def closed(self, text: str) -> int:
        """Tokens of a text that starts and ends at sure starts; a special string is one token."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        return sum(map(self._plain, self._special.split(text))) + len(self._special.findall(text))

    def chunk_map(self, text: str) -> ChunkMap:
        first = SURE_START.search(text)
        if first is None:
            return ChunkMap(text)
        for last in SURE_START.finditer(text):
            pass
        return ChunkMap(text[:first.start()], self.closed(text[first.start():last.start()]), text[last.start():])

    def joined(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.closed(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str | None, chunk: int = CHUNK) -> int:
        """Tokens of a whole text; none for an empty text or a null."""
        text = text or ""
        if len(text) <= chunk:
            return self.closed(text)
        maps = [self.chunk_map(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            odd = maps[-1:] if len(maps) % 2 else []
            maps = [self.joined(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return self.closed(maps[0].head) + maps[0].tokens + self.closed(maps[0].tail or "")


_compiled: dict[int, Transducer] = {}


def compiled(tokenizer_json: str) -> Transducer:
    """The vocabulary's transducer, which this process keeps until another one is asked for."""
    key = hash(tokenizer_json)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(tokenizer_json)
    return _compiled[key]


def shared_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """The text of a vocabulary file that the driver can read, sent to the executors once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_count(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """The number of tokens of every whole text; 0 for empty texts and nulls.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON form that the driver can
    read; its few megabytes are sent to the executors once. No begin or end tokens are
    counted, and a special string inside a text is one token.
    """
    spec = shared_vocabulary(spark, tokenizer_file)

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compiled(spec.value)
        for texts in batches:
            yield pd.Series([transducer.count(t) for t in texts], dtype="int64")

    return counted(text.cast("string"))
