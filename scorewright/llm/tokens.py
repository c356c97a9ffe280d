"""Token ids of many texts at once: every distinct word is encoded a single time."""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

TEXT_BYTES_AT_ONCE = 32 << 20
PIECES_AT_ONCE = 2_000
# The word pattern of byte-level BPE: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes that BPE over bytes writes as a letter from U+0100 on; all others stand for themselves.
MOVED_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[MOVED_BYTES] = range(0x100, 0x100 + len(MOVED_BYTES))
# An empty word, or one that starts with white space of any script.
STARTS_BLANK = r"^($|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])"
NEVER_IN_TEXT = 0xC0  # no UTF-8 text has this byte, so no merge crosses it


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file, by default the one called ``name`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as fh:
        return fh.read()


def _joined(strings: pa.Array, between: str | bytes) -> str | bytes:
    """All strings of an array in one."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(strings)], pa.int32()), strings)
    return pc.binary_join(whole, between)[0].as_py()


def _gather(values: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs ``wanted`` of ``values``, which holds runs of the given lengths, end to end."""
    ends = np.cumsum(lengths)
    sizes = lengths[wanted]
    shift = ends[wanted] - np.cumsum(sizes)
    return values[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)]


class TextEncoder:
    """Encodes texts with a BPE tokenizer that never merges across a space before a word.

    The ids of a text are then those of its words, so each distinct word of a batch is cut
    into the pieces that the tokenizer merges within, and each distinct piece reaches its
    model once. Texts where a word's ids may depend on what stands around it (runs of white
    space, special tokens written out, characters that newer tables may class otherwise) are
    encoded whole. Two kinds of tokenizer are known: byte-level BPE that keeps spaces, and BPE
    with word ends over lower-cased words. Others are refused.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer)
        cut, model = parts["pre_tokenizer"] or {}, parts["model"]
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        kept_spaces = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        split = (cut.get("pretokenizers") or [{}])[0]
        self.word_ends = model.get("end_of_word_suffix") == "</w>" and steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split"
        self.special = [token["content"] for token in parts["added_tokens"]]
        plain = self.word_ends or (kept_spaces and not parts["normalizer"] and not model.get("end_of_word_suffix"))
        if not plain or model.get("ignore_merges") or any(" " in token for token in self.special):
            raise ValueError("neither a plain byte-level BPE tokenizer nor one with word ends")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(tokenizer)
        self.merger = Tokenizer(self.encoder.model)  # the model alone: text is merged as it is given
        if self.word_ends:
            from tokenizers import pre_tokenizers

            self.pieces = regex.compile(" |" + split["pattern"]["Regex"])
            self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.closes = np.zeros(max(model["vocab"].values()) + 1, bool)
            self.closes[[number for token, number in model["vocab"].items() if token.endswith("</w>")]] = True
        else:
            self.pieces = regex.compile(BYTE_LEVEL_PIECES)
            self.border = self.encoder.token_to_id(chr(NEVER_IN_TEXT))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts]

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces end to end, and how many each has."""
        found: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            joined = _joined(pieces.slice(i, PIECES_AT_ONCE).cast(pa.binary()), bytes([NEVER_IN_TEXT])) + bytes([NEVER_IN_TEXT])
            letters = BYTE_LETTERS[np.frombuffer(joined, np.uint8)]
            if self.word_ends:
                letters[letters == NEVER_IN_TEXT] = ord(" ")
            encoded = self.merger.encode_batch_fast([letters.tobytes().decode("utf-16-le")], add_special_tokens=False)
            ids = np.array(encoded[0].ids, np.uint32)
            if self.word_ends:
                lengths.append(np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
            else:
                border = ids == self.border
                lengths.append(np.diff(np.flatnonzero(border), prepend=-1) - 1)
                ids = ids[~border]
            found.append(ids)
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.concatenate([np.zeros(0, np.int64), *lengths])

    def _depends_on_context(self, words: pa.Array, joined: str) -> np.ndarray:
        """Which words may be encoded differently within their text."""
        unknown = [] if joined.isascii() else [c for c in set(joined) if unicodedata.category(c) == "Cn"]
        tests = [pc.match_substring(words, mark) for mark in (*self.special, *unknown) if mark in joined]
        if not self.word_ends:  # there white space between words is kept
            tests.append(pc.match_substring_regex(words, STARTS_BLANK))
        return np.logical_or.reduce([np.zeros(len(words), bool), *(t.to_numpy(zero_copy_only=False) for t in tests)])

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words end to end, how many each has, and which words depend on their context.

        A byte-level tokenizer keeps the space before a word with the word's first piece; for
        one with word ends the spaces between words only show where the next word begins.
        """
        text = _joined(words, " ")
        odd = self._depends_on_context(words, text)
        if odd.any():
            text = _joined(words.filter(pa.array(~odd)), " ")
        if self.word_ends:  # a final sigma is lowered like any other
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        counts = np.zeros(len(words), np.int64)
        if odd.all():
            return np.zeros(0, np.uint32), counts, odd
        parts = pa.array(self.pieces.findall(" " + text), pa.string()).dictionary_encode()
        numbers = parts.indices.to_numpy()
        if self.word_ends:  # the first piece is the space, which has no ids itself
            ids, lengths = self._piece_ids(parts.dictionary.slice(1))
            lengths = np.append(0, lengths)
        else:
            ids, lengths = self._piece_ids(parts.dictionary)
        opens = pc.starts_with(parts.dictionary, " ").to_numpy(zero_copy_only=False)[numbers]
        counts[~odd] = np.add.reduceat(lengths[numbers], np.flatnonzero(opens))
        return _gather(ids, lengths, numbers), counts, odd

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        numbers = words.indices.to_numpy().astype(np.int64)
        starts = (split.offsets.to_numpy() - split.offsets[0].as_py())[:-1]
        ids, lengths, odd = self._word_ids(words.dictionary)
        mixed = np.flatnonzero(np.logical_or.reduceat(odd[numbers], starts))
        whole = texts.take(pa.array(mixed)).to_pylist()
        if not self.word_ends:  # the first word of a text has no space before it
            first = pc.take(words.dictionary, pa.array(numbers[starts])).dictionary_encode()
            whole = first.dictionary.to_pylist() + whole
            numbers[starts] = len(lengths) + first.indices.to_numpy()
        ends = np.append(starts[1:], len(numbers))
        for i, text in enumerate(mixed.tolist(), len(lengths) + len(whole) - len(mixed)):
            numbers[starts[text] : ends[text]] = -1
            numbers[starts[text]] = i
        extra = self._whole(whole)
        # the last run is empty: it stands for the words of texts that were encoded whole
        lengths = np.concatenate((lengths, np.array([*map(len, extra), 0], np.int64)))
        ids = np.concatenate((ids, np.array([i for found in extra for i in found], np.uint32)))
        return _gather(ids, lengths, numbers), np.add.reduceat(lengths[numbers], starts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, without special tokens, and the number of ids of each.

        Null texts count as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        ids, lengths, at = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
        while at < len(texts):
            limit = TEXT_BYTES_AT_ONCE + (sizes[at - 1] if at else 0)
            end = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
            found, counts = self._encode_some(texts.slice(at, end - at).cast(pa.string()))
            ids.append(found)
            lengths.append(counts)
            at = end
        return np.concatenate(ids), np.concatenate(lengths)
