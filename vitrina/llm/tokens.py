"""Token ids of texts from a public tokenizer's file."""

from __future__ import annotations

import os
from string import punctuation
from struct import Struct
from unicodedata import is_normalized

#: Words whose ids a worker keeps twice over at most, in about 80 MB: the latest ones and those before.
KEPT_WORDS = 200_000
_ENCODERS: dict[bytes, "WordEncoder"] = {}
_PACKERS = [Struct(f"<{n}I").pack for n in range(64)]


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """The tokenizer's file, to be sent along with the tasks; its folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordEncoder(dict):
    """The ids of each word met so far, as little-endian unsigned 32-bit integers.

    It is for tokenizers that drop white space before they merge: no token then
    spans two words, and a text's ids are its words' ids in a row. Where the tokenizer
    also ignores case or parts a word from the marks after it, such forms of a known
    word are put together from what is known.

    When it has `KEPT_WORDS` words, these become the earlier ones and it fills anew; a word
    found among the earlier ones moves over, so frequent words stay and rare ones go.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        self.earlier: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.model = self.tokenizer.model
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        #: How the model sees the bytes of letters, for words that reach it in one piece.
        self.letters: dict[int, str] = {}
        for letter in map(chr, [*range(97, 123), *range(0xDF, 0x140), *range(0x430, 0x460), *range(0xDF, 0x530, 0x40)]):
            small = letter.lower()
            pieces = [] if cutter is None else cutter.pre_tokenize_str(small)
            if len(pieces) == 1 and len(pieces[0][0]) == len(small.encode()) and (normalizer is None or normalizer.normalize_str(letter) in (letter, small)):
                self.letters |= dict(zip(small.encode(), pieces[0][0]))
        self.known_bytes = bytes(self.letters)
        #: Whether the model sees the letters a-z as they are.
        self.plain = all(self.letters.get(x) == chr(x) for x in range(97, 123))
        #: Tokens that are found in texts as they are written, before anything is lowered or parted.
        self.added = [str(token.content).encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        apart = [x for x in punctuation if x != "'" and not any(x.encode() in token for token in self.added)]
        self.marks = "".join(x for x in apart if cutter is not None and len(cutter.pre_tokenize_str("a" + x)) == 2).encode()

    def ends_in_letter(self, word: bytes) -> bool:
        """Whether the tokenizer sees a letter at the word's end; some capitals end in an accent when lowered."""
        if word[-1:].isalpha():  # of bytes, this is true of A-Z and a-z alone
            return True
        last = word.decode()[-1:]
        return last.isalpha() and (self.tokenizer.normalizer is None or self.tokenizer.normalizer.normalize_str(last)[-1:].isalpha())

    def lowered(self, text: bytes) -> bytes:
        """``text`` with a-z for A-Z if that changes none of its tokens."""
        small = text.lower() if self.ignores_case else text
        return text if any(token in small for token in self.added) else small

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            if self.plain and word.isalpha() and word.islower():
                ids = self.modelled(word.decode())
            else:
                stem = word.rstrip(self.marks)
                if stem and len(stem) < len(word) and self.ends_in_letter(stem):
                    known = stem in self
                    ids = self[stem] + self[word[len(stem) :]]
                    if not known:  # most such words don't come again
                        return ids
                else:
                    ids = self.other(word)
        self[word] = ids
        return ids

    def modelled(self, piece: str) -> bytes:
        """The ids of a piece, written as the model sees it."""
        found = [token.id for token in self.model.tokenize(piece)]
        return _PACKERS[len(found)](*found) if len(found) < len(_PACKERS) else Struct(f"<{len(found)}I").pack(*found)

    def other(self, word: bytes) -> bytes:
        """The ids of a word that may have capitals, letters outside ASCII and anything else."""
        small = self.lowered(word)
        if small != word:
            return self[small]
        text = word.decode()
        if text.isalpha() and is_normalized("NFC", text):
            # Letter by letter, as the tokenizer does it; Python lowers a sigma at a word's end in its own way.
            seen = "".join(map(str.lower, text)) if self.ignores_case else text
            letters = seen.encode()
            if seen.isalpha() and seen.islower() and not letters.translate(None, self.known_bytes):
                return self.modelled(letters.decode("latin-1").translate(self.letters))
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return Struct(f"<{len(found)}I").pack(*found)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; None counts as empty."""
        if len(self) > KEPT_WORDS:
            self.earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.lowered((text or "").encode()).split()))


def encoder(definition: bytes) -> WordEncoder:
    """This worker's encoder for the file, made on first use."""
    if definition not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]
