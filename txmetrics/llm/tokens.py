"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array

import tiktoken

#: The split of byte-level BPE: contractions, letters, numbers and other signs with a space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split where white space characters never stand side by side; it needs no look-ahead and is faster.
REGULAR_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
#: Runs of white space that are too long for a split that looks ahead.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _bytes_of_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to the ids that the vocabulary file gives, as packed unsigned integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _bytes_of_letters()
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in self.special}
        self.any = tiktoken.Encoding("any", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.regular = tiktoken.Encoding("regular", pat_str=REGULAR_SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: ``array`` type code: two bytes where all ids fit, else four.
        self.code = "H" if max([*ranks.values(), *self.special.values()]) < 1 << 16 else "I"

    def encode(self, text: str) -> array:
        """The ids of the whole text, however long it or its blank runs are."""
        if " ".join(text.split()) == text.replace("\n", " ") and not any(s in text for s in self.special):
            return array(self.code, self.regular.encode_ordinary(text))
        ids, at = array(self.code), 0
        for run in LONG_BLANKS.finditer(text):
            # The split leaves the last blank before a word to that word.
            end = run.end() - (run.end() < len(text))
            ids.extend(self.any.encode(text[at : run.start()], allowed_special="all"))
            ids.extend(self.regular.encode_ordinary(text[run.start() : end]))
            at = end
        ids.extend(self.any.encode(text[at:], allowed_special="all"))
        return ids


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
