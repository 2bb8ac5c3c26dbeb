"""Token ids of whole texts, fast enough for a corpus.

Most tokenizers that drop white space treat each white-space separated word on
its own. For those, every distinct word is encoded once per worker and texts
are put together from the cached ids; any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain
from string import punctuation

import numpy as np

ID_BYTES = 4
# Cached words per Python worker (about 60 MB); later words are encoded per batch.
CACHED_WORDS = 300_000
# Longer words are rarely seen twice.
CACHED_WORD_CHARS = 48
# A control character that tokenizers keep as a token of its own.
_SEPARATOR = "\x1f"
# Code points below this one hold the Latin letters of most languages.
_LATIN_END = 0x250
# Longer runs of punctuation are encoded with their word.
_TAIL_CHARS = 3
_PROBES = ("a b", "it's 42 x.", "Übung, naïve", "a  b\n\nc\td")


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._cache: dict[str, bytes] = {}
        self._separator = self._ids([_SEPARATOR])[0]
        self.by_word = len(self._separator) == ID_BYTES and all(
            self._ids([p])[0] == b"".join(self._ids(_words(p))) for p in _PROBES
        )
        self._tails: dict[str, bytes | None] = {}
        self._letters = self._latin_letters()
        self._latin = re.compile("[" + "".join(map(chr, self._letters)) + "]+") if self._letters else None

    def _latin_letters(self) -> dict[int, str]:
        """How the tokenizer's inner model spells each Latin letter.

        Latin words need no normalising or splitting beyond that of their letters,
        so the inner model can encode them alone, in a third of the time. Empty if
        that does not hold for this tokenizer.
        """
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if normalizer is None or splitter is None or any(t.content[:1].isalpha() for t in added):
            return {}
        found = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            spelled = splitter.pre_tokenize_str(normalizer.normalize_str(letter))
            if len(spelled) == 1 and self._model_ids([spelled[0][0]]) == self._ids([letter]):
                found[ord(letter)] = spelled[0][0]
        words = ["lighthouses", *("".join(map(chr, found))[i : i + 9] for i in range(0, len(found), 5))]
        return found if self._model_ids([w.translate(found) for w in words]) == self._ids(words) else {}

    def _tail(self, tail: str) -> bytes | None:
        """Ids of punctuation at the end of a word, if they do not depend on the word."""
        if tail not in self._tails:
            alone = self._ids([tail])[0]
            apart = all(self._ids([w + tail])[0] == self._ids([w])[0] + alone for w in ("ab", "AB"))
            self._tails[tail] = alone if apart else None
        return self._tails[tail]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _model_ids(self, words: list[str]) -> list[bytes]:
        model, ids, ends = self._tokenizer.model, [], [0]
        for word in words:
            ids += [t.id for t in model.tokenize(word)]
            ends.append(len(ids) * ID_BYTES)
        raw = np.array(ids, "<u4").tobytes()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_words(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Latin words by the inner model; others several hundred a call, cut apart at the separator's id."""
        if self._latin:
            latin = list(filter(self._latin.fullmatch, words))
            yield from zip(latin, self._model_ids([w.translate(self._letters) for w in latin]))
            words = list(set(words).difference(latin))
        plain = [w for w in words if _SEPARATOR not in w]
        mark = int(np.frombuffer(self._separator, "<u4")[0])
        for i in range(0, len(plain), 512):
            group = plain[i : i + 512]
            ids = self._ids([f" {_SEPARATOR} ".join(group)])[0]
            cuts = np.flatnonzero(np.frombuffer(ids, "<u4") == mark) * ID_BYTES
            if len(cuts) != len(group) - 1:
                yield from zip(group, self._ids(group))
                continue
            ends = [*cuts.tolist(), len(ids)]
            starts = [0, *(cuts + ID_BYTES).tolist()]
            yield from ((w, ids[a:b]) for w, a, b in zip(group, starts, ends))
        odd = [w for w in words if _SEPARATOR in w]
        yield from zip(odd, self._ids(odd))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._ids(texts)
        split = [_words(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self._cache)
        room = CACHED_WORDS - len(self._cache)
        # "word." needs no encoding beside "word".
        cores = {}
        for word in new if self._latin else ():
            core = word.rstrip(punctuation)
            if 0 < len(word) - len(core) <= _TAIL_CHARS and self._latin.fullmatch(core):
                if self._tail(word[len(core) :]) is not None:
                    cores[word] = core
        new = new.difference(cores).union(cores.values()).difference(self._cache)
        self._cache.update(self._encode_words(list(new)))
        self._cache.update((w, self._cache[core] + self._tails[w[len(core) :]]) for w, core in cores.items())
        new.update(cores)
        found = [b"".join(map(self._cache.__getitem__, words)) for words in split]
        short = [w for w in new if len(w) <= CACHED_WORD_CHARS][: max(0, room)]
        for word in new.difference(short):
            del self._cache[word]
        return found


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file, kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_in_slices(tokenizer_file: str, texts: list[str | None], rows: int = 1000) -> Iterable[bytes]:
    """``encode`` over a bounded number of texts at a time."""
    own = encoder(tokenizer_file)
    for i in range(0, len(texts), rows):
        yield from own.encode(texts[i : i + rows])
