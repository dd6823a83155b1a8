"""Texts to token ids, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

# The tokenizers' split rules never join characters across the place where a
# run of white space begins, so a text's ids are those of these pieces in turn.
_PIECE = re.compile(r"\s*+\S++|\s++")
# White space to Python's patterns but not to the tokenizers': no splitting.
_UNSURE = re.compile("[\x1c-\x1f]")

# Letters of which plain words are made, and marks that may follow one.
_LETTERS = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
_MARKS = string.punctuation.replace("'", "")

# A token that parts pieces encoded as one text.
_BETWEEN = "\U0010fffd"

# Pieces remembered per task, and the longest that is worth it.
REMEMBERED = 100_000
LONGEST = 100
# New pieces encoded as one text.
CALL = 64
# Characters of text whose new words are looked for at once.
TOGETHER = 1 << 20


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import AddedToken, Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.add_tokens([AddedToken(_BETWEEN, normalized=False)])
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        self.known: dict[str, bytes] = {}
        self.pieces, self.plain = _PIECE, None
        self._find_plain_words()

    def _form(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of ``text``."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _find_plain_words(self) -> None:
        """Have plain words encoded by the model alone, and apart from the marks
        behind them, if this tokenizer takes them letter by letter as one part."""
        forms = {c: self._form(c) for c in _LETTERS}
        self.letters = {ord(c): form[0] for c, form in forms.items() if len(form) == 1}
        word = "".join(map(chr, self.letters))
        seen, form = self._form(f" {word}{_MARKS}"), word.translate(self.letters)
        if len(seen) != 2 or not seen[0].endswith(form) or self._form(f"\n{word}") != [*self._form("\n"), form]:
            return
        plain = re.compile(f" ?[{word}]++")
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if any(plain.fullmatch(content.rstrip(_MARKS)) for content in added):
            return
        self.blank, self.plain = seen[0].removesuffix(form), plain
        # A line feed by itself before a word is taken apart, too.
        self.pieces = re.compile(rf"{plain.pattern}(?=[{re.escape(_MARKS)}]*+(?!\S))|\n(?=[{word}])|{_PIECE.pattern}")

    def _encode(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece. What comes before the model takes longer than the
        model itself, so plain words skip it."""
        words = list(filter(self.plain.fullmatch, pieces)) if self.plain else []
        forms = dict(zip(words, "\n".join(words).translate(self.letters).split("\n")))
        others = self._encode_joined([p for p in pieces if p not in forms])
        model = self.tokenizer.model
        for piece in pieces:
            form = forms.get(piece)
            if form is None:
                yield next(others)
                continue
            form = self.blank + form[1:] if form[0] == " " else form
            yield array("I", [token.id for token in model.tokenize(form)]).tobytes()

    def _encode_joined(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text. One call for many costs far less than many."""
        for i in range(0, len(texts), CALL):
            some = texts[i : i + CALL]
            joined = _BETWEEN.join(some)
            if joined.count(_BETWEEN) >= len(some):
                yield from self._encode_apart(some)
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            data, at = ids.tobytes(), 0
            for end in [*(4 * np.flatnonzero(ids == self.between)).tolist(), len(data)]:
                yield data[at:end]
                at = end + 4

    def _encode_apart(self, texts: list[str]) -> Iterator[bytes]:
        """The same for texts that hold the parting token's own character."""
        from tokenizers import Tokenizer

        for found in Tokenizer.from_str(self.definition).encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for null and empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        pieces = [[t] if _UNSURE.search(t) else self.pieces.findall(t) for t in texts]
        known, used = self.known, set().union(*pieces)
        new = list(used.difference(known))
        known.update(zip(new, self._encode(new)))
        found = [b"".join(map(known.__getitem__, p)) for p in pieces]
        for p in new:
            if len(p) > LONGEST:
                del known[p]
        if len(known) > REMEMBERED:  # the common words are among those just used
            self.known = {p: known[p] for p in used if p in known}
        return found
