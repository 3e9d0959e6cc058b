"""Whole-text encoding with the ``tokenizers`` library, one distinct word at a time.

Byte-pair merges never cross the border between two words, so a text's ids are
its words' ids in a row.  Each task encodes a word the first time it meets it and
looks it up afterwards, which saves the more the oftener words return.

Where a vocabulary keeps spaces, Arrow cuts a block of texts into words and numbers the
distinct ones, so Python handles a word only when it is new.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medlake.llm.text_batches import worker_cache

#: Distinct words a Python worker remembers (about 200 bytes each) before it starts over.
WORDS_KEPT = 600_000
_ENCODED_AT_ONCE = 5_000
#: Latin letters, with a space before or full stops and commas after: nearly every word of prose.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)")


def plain_letters(tokenizer) -> dict[int, str]:
    """What the tokenizer's normalizer and word splitter make of each letter of a plain word."""
    table = {}
    for code in range(0x20, 0x100):
        if chr(code) == " " or PLAIN_WORD.fullmatch(chr(code)):
            normal = chr(code)
            if tokenizer.normalizer:
                normal = tokenizer.normalizer.normalize_str(normal)
            table[code] = "".join(p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))
    return table


def _is_latin(text: str) -> bool:
    """Whether Python and the library lower-case every letter alike."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def word_encoder(path: str) -> WordEncoder:
    """The encoder of one tokenizer file, kept for the life of the Python worker."""
    return worker_cache(("words", path), lambda: WordEncoder(path))


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_spaces = self._ids(" a") != self._ids("a")
        self.ignores_case = self._ids("A") == self._ids("a")
        self.model = Tokenizer(self.tokenizer.model)  # merges alone, for words already in its letters
        self.letters = plain_letters(self.tokenizer)
        self.kept: dict[str, bytes] = {}
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, text: str) -> list[str]:
        """Cut a text where a token always begins.

        Vocabularies that drop white space are cut at spaces and line ends.
        Others keep a space with the word after it; a run of white space is one
        token but for its last space, so only that last space may be cut before.
        """
        if any(s in text for s in self.special):
            return [text]
        if not self.keeps_spaces:
            if self.ignores_case and _is_latin(text):
                text = text.lower()
            return text.replace("\n", " ").split(" ")
        if re.search(r"\s\s", text):
            return re.split(r"(?= \S)", text)
        first, *rest = text.split(" ")
        return [first, *(" " + word for word in rest)]

    def _learn(self, words: list[str], encoder, letters: dict[int, str] | None = None) -> None:
        for at in range(0, len(words), _ENCODED_AT_ONCE):
            part = words[at:at + _ENCODED_AT_ONCE]
            given = [w.translate(letters) for w in part] if letters else part
            found = encoder.encode_batch_fast(given, add_special_tokens=False)
            self.kept.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found))

    def _ids_after_space(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space; plain ones need nothing but the merges."""
        merges, letters, found = self.tokenizer.model.tokenize, self.letters, []
        others = []
        for at, word in enumerate(words):
            if plain := PLAIN_WORD.fullmatch(" " + word):
                body, marks = plain.groups()
                found.append(array("I", [t.id for t in merges(body.translate(letters))]).tobytes())
                if marks:
                    if marks not in self.kept:
                        self._learn([marks], self.tokenizer)
                    found[-1] += self.kept[marks]
            else:
                found.append(b"")
                others.append(at)
        for begin in range(0, len(others), _ENCODED_AT_ONCE):
            part = others[begin:begin + _ENCODED_AT_ONCE]
            for at, e in zip(part, self.tokenizer.encode_batch_fast([" " + words[at] for at in part], add_special_tokens=False)):
                found[at] = array("I", e.ids).tobytes()
        return found

    def _forget(self) -> None:
        self.spaced = pa.array([], pa.large_string())
        self.spaced_ids, self.spaced_ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among those remembered, new ones included."""
        if len(self.spaced) > WORDS_KEPT:
            self._forget()
        at = pc.index_in(words, value_set=self.spaced)
        if at.null_count:
            new = words.filter(at.is_null())
            ids = self._ids_after_space(new.to_pylist())
            ends = self.spaced_ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
            at = at.to_numpy(zero_copy_only=False)
            at[np.isnan(at)] = len(self.spaced) + np.arange(len(new))
            self.spaced = pa.concat_arrays([self.spaced, new])
            self.spaced_ids = np.append(self.spaced_ids, np.frombuffer(b"".join(ids), np.uint32))
            self.spaced_ends = np.append(self.spaced_ends, ends)
        return np.asarray(at).astype(np.int64)

    def _encode_spaced(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts in which white space never stands beside white space."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        numbered, begins = split.flatten().dictionary_encode(), split.offsets.to_numpy()[:-1]
        which = self._numbers(numbered.dictionary)[numbered.indices.to_numpy()]
        # first words follow no space: their ids stand behind those of all others
        firsts = split.flatten().take(pa.array(begins)).to_pylist()
        self._learn([w for w in set(firsts) if w not in self.kept], self.tokenizer)
        first_ids = [self.kept[w] for w in firsts]
        bounds = np.append(self.spaced_ends, self.spaced_ends[-1] + np.cumsum(np.fromiter(map(len, first_ids), np.int64, len(texts))) // 4)
        which[begins] = len(self.spaced) + np.arange(len(texts))
        ids = np.append(self.spaced_ids, np.frombuffer(b"".join(first_ids), np.uint32))
        size = bounds[which + 1] - bounds[which]
        ends = np.cumsum(size)
        out = ids[np.repeat(bounds[which] - ends + size, size) + np.arange(ends[-1])]
        return np.split(out, ends[begins[1:] - 1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as an unsigned 32-bit array."""
        if not self.keeps_spaces:
            return self._encode_words(texts)
        alone = [bool(re.search(r"\s\s", t)) or any(s in t for s in self.special) for t in texts]
        out: list[np.ndarray | None] = [None] * len(texts)
        for encode, kind in ((self._encode_words, True), (self._encode_spaced, False)):
            at = [k for k, a in enumerate(alone) if a == kind]
            for k, ids in zip(at, encode([texts[k] for k in at]) if at else ()):
                out[k] = ids
        return out

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._words(text) for text in texts]
        if len(self.kept) > WORDS_KEPT:
            self.kept = {}
        missing = set().union(*words).difference(self.kept)
        plain = {w: m.groups() for w in missing if (m := PLAIN_WORD.fullmatch(w))}
        bodies = {body for body, _ in plain.values() if body not in self.kept}
        self._learn(list(bodies), self.model, self.letters)
        others = (missing - plain.keys()) | {marks for _, marks in plain.values()}
        self._learn([w for w in others if w not in self.kept], self.tokenizer)
        self.kept.update((w, self.kept[body] + self.kept[marks]) for w, (body, marks) in plain.items())
        return [np.frombuffer(b"".join(map(self.kept.__getitem__, row)), "<u4") for row in words]
