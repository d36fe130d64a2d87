"""Fast token ids from tokenizers that work word by word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Latin letters that neither composition nor lower-casing turns into several characters, and the
#: ASCII marks that may follow them without being part of a contraction.
LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]"
MARKS = r"[!-&(-/:-@\[-`{-~]"
#: Words merged in one call, and the byte that stands for the end of a word there.
TOGETHER = 1000
END = "\x1f"


class WordTokenizer:
    """Token ids of texts by a lower-casing byte-level BPE tokenizer whose words end in ``</w>``.

    Such a tokenizer drops white space and joins nothing that white space separates, so the
    different words of a batch are encoded once and their ids put in the texts' order. Words of
    plain letters, which are nearly all, are merged by rank without the tokenizer's bookkeeping of
    positions; all others go through the tokenizer itself, and so do texts that may hold a special
    token's name.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        symbols = _bytes_of_symbols(pre_tokenizers.ByteLevel.alphabet())
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            ranks[bytes(map(symbols.__getitem__, stem)) + (END.encode() if stem != token else b"")] = i
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(END.encode())]] = True

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of lower-case words of letters, in a row, and how many each has."""
        parts = [END.join(words[i : i + TOGETHER]) + END for i in range(0, len(words), TOGETHER)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(self.merger.encode_ordinary(p), np.uint32) for p in parts)])
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _lists(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of different words: those of their letters, then those of the marks at their end."""
        split = pc.extract_regex(words, f"^(?P<stem>{LETTERS}+)(?P<marks>{MARKS}*)$")
        plain = split.is_valid()
        stems = pc.if_else(plain, pc.utf8_lower(pc.struct_field(split, "stem")), words).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(split, "marks"), "").dictionary_encode()
        is_letters = pc.match_substring_regex(stems.dictionary, f"^{LETTERS}+$").to_numpy(zero_copy_only=False)
        letters, sizes = self._merged(stems.dictionary.filter(pa.array(is_letters)).to_pylist())
        rest = self._encoded(stems.dictionary.filter(pa.array(~is_letters)).to_pylist() + marks.dictionary.to_pylist())
        units = _ragged(np.concatenate([letters, *(np.array(x, np.uint32) for x in rest)]), np.concatenate([sizes, [len(x) for x in rest]]))
        place = np.empty(len(is_letters), np.int64)
        place[is_letters] = np.arange(is_letters.sum())
        place[~is_letters] = np.arange(is_letters.sum(), len(is_letters))
        pairs = np.stack([place[stems.indices.to_numpy()], marks.indices.to_numpy() + len(place)], axis=1)
        both = units.take(pa.array(pairs.ravel()))
        return pa.ListArray.from_arrays(both.offsets.take(pa.array(np.arange(0, 2 * len(words) + 1, 2))), both.values)

    def __call__(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text; none may be null."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        placed = self._lists(coded.dictionary).take(coded.indices)
        ids, cuts = placed.values.to_numpy(), placed.offsets.to_numpy()
        cuts = cuts[words.offsets.to_numpy() - words.offsets[0].as_py()]
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        for i in range(len(texts)):
            yield np.array(self._encoded([texts[i].as_py()])[0], np.uint32) if special[i] else ids[cuts[i] : cuts[i + 1]]


def _ragged(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _bytes_of_symbols(alphabet: list[str]) -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes have the characters from
    U+0100 on, in order.
    """
    own = {ord(c) for c in alphabet if ord(c) < 256}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
