"""Whole-text token ids, put together from the ids of each word.

The tokenizers handled here drop white space and never join symbols across
it, so a text's ids are the ids of its space-separated pieces in order.  Most
pieces repeat, so many texts are cut together, each distinct piece is looked at
once, and a worker process remembers what it found for all its tasks.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.tables import release_memory

#: Distinct pieces in each half of what a worker process remembers, and the longest that it does.
REMEMBERED_PIECES, REMEMBERED_CHARS = 400_000, 48


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100: those are lower-cased one by one and are in normal form."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def pieces(texts: Iterable[str]) -> pa.ListArray:
    """Each text cut at every space, line feed and tab; empty strings stand for repeated ones.

    Latin letters are lower-cased at once, as the tokenizers do later, so that fewer pieces differ.
    """
    lower = (t.lower() if is_latin(t) and "<|" not in t else t for t in texts)
    return pc.split_pattern(pa.array([t.replace("\n", " ").replace("\t", " ") for t in lower], pa.large_string()), " ")


def distinct(cut: pa.ListArray) -> tuple[list[str], pa.Array, np.ndarray]:
    """The distinct words of texts that are cut into words, which of them stands at each place, and where each text begins and ends."""
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices, cut.offsets.to_numpy()


def put_together(values: pa.LargeBinaryArray, at: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The value for each place, all in one, and where each begins and ends."""
    joined = values.take(at)
    _, ends, data = joined.buffers()
    return memoryview(data or b""), np.frombuffer(ends, np.int64)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int64)


class Remembered:
    """What was found out about the words that came lately.

    When `recent` is full, it replaces `older`; words that come again in time
    move back to `recent`, so only rare ones are forgotten.
    """

    def __init__(self, most: int):
        self.most, self.recent, self.older = most, {}, {}

    def full(self) -> bool:
        return len(self.recent) > self.most

    def get(self, word: str):
        found = self.recent.get(word)
        return self.older.get(word) if found is None else found

    def look_up(self, words: list[str], learn: Callable[[list[str]], dict]) -> list:
        """What is known about each of these distinct words; `learn` finds it out for new ones, and may add others."""
        if self.full():
            self.recent, self.older = {}, self.recent
        found = list(map(self.recent.get, words))
        missing = [w for w, x in zip(words, found) if x is None]
        if not missing:
            return found
        again = {w: x for w, x in zip(missing, map(self.older.get, missing)) if x is not None}
        new = again | learn([w for w in missing if w not in again])
        self.recent.update((w, x) for w, x in new.items() if len(w) <= REMEMBERED_CHARS)
        return [new[w] if x is None else x for w, x in zip(words, found)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("an a\n\tan.") != ids("an") + ids("a") + ids("an."):
        raise ValueError(f"{path}: this tokenizer keeps white space, so words can't be encoded apart")
    sample = ["Überall", "naïve,", "THE", "words."]
    found = encode_words(tokenizer, sample)
    if any(found[w] != np.array(ids(w), "<u4").tobytes() for w in sample):
        raise ValueError(f"{path}: this tokenizer doesn't lower-case words and split them from marks")
    return tokenizer


def byte_alphabet() -> list[str]:
    """The character that byte-level encodings write for each byte: itself if it is visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}
    return [chr(hidden.get(b, b)) for b in range(256)]


BYTES = byte_alphabet()


#: Marks of which a run stands behind a word; an apostrophe may begin a contraction instead.
MARKS = "".join(c for c in string.punctuation if c != "'")


def latin_word(word: str) -> tuple[str, str] | None:
    """The word's lower-case letters and the run of marks behind them, or None if it is of another kind."""
    lower = word.lower()
    if is_latin(lower):
        body = lower.rstrip(MARKS)
        if body.isalpha():
            return body, lower[len(body) :]
    return None


def byte_level(text: str) -> str:
    return text if text.isascii() else "".join(map(BYTES.__getitem__, text.encode()))


def encode_words(tokenizer, words: Iterable[str], known: Remembered | None = None) -> dict[str, bytes]:
    """Little-endian 32-bit ids of each word, as the tokenizer gives them.

    Most words are Latin letters, whose normal form is plain, and marks behind
    them; the tokenizer's model takes those directly, which is a third of the
    work.  Parts in `known` aren't encoded again; new ones are in the result too.
    """
    tokenize, out, others = tokenizer.model.tokenize, {}, []

    def part(text: str) -> bytes:
        ids = out.get(text) or (known and known.get(text))
        if ids is None:
            found = [t.id for t in tokenize(byte_level(text))]
            ids = out[text] = pack(f"<{len(found)}I", *found)
        return ids

    for word in words:
        if parts := latin_word(word):
            out[word] = part(parts[0]) + part(parts[1]) if parts[1] else part(parts[0])
        else:
            others.append(word)
    for word, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        out[word] = np.array(e.ids, "<u4").tobytes()
    return out


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, as bytes."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.known = Remembered(REMEMBERED_PIECES)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words, at, texts_at = distinct(pieces(t or "" for t in texts))
        ids = self.known.look_up(words, lambda new: encode_words(self.tokenizer, new, self.known))
        joined, ends = put_together(pa.array(ids, pa.large_binary()), at)
        cuts = ends[texts_at].tolist()
        return [bytes(joined[i:j]) for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; `forget_words()` frees its memory."""
    return WordEncoder(path)


def forget_words() -> None:
    """Free what this worker process remembers of texts that it encoded."""
    word_encoder.cache_clear()
    release_memory()
