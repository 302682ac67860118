"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

Three state machines run in series. The first matches special tokens, the second pre-tokenizes the
remaining text into pieces like the byte-level split pattern, and the third applies BPE merges to
each piece. Each buffers only input that is still ambiguous, and the three buffers make up a state
of the product automaton. The product is too large to enumerate, so transitions are compiled lazily.
"""

import json
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from viewtide.llm.arrays import GOLDEN_RATIO_64
from viewtide.llm.pieces import CONTRACTIONS

# A lone surrogate never occurs in valid text, so it is a safe end-of-text sentinel.
END = "\ud800"
START_STATE = 0

# One representative character for each character class in the split pattern.
LETTER, DIGIT, SYMBOL, BLANK = "a", "0", "!", "\t"

CHARACTER_BITS, COUNT_BITS, SLOT_BITS = 21, 16, 21


class TokenizerRules(NamedTuple):
    """A tokenizer's merge ranks, the proper prefixes of its tokens, and its special tokens."""

    ranks: dict[tuple[bytes, bytes], int]
    openings: frozenset[bytes]
    specials: tuple[str, ...]


def read_tokenizer_rules(path: str) -> TokenizerRules:
    """Read a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    special_tokens = tuple(token["content"] for token in added_tokens)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token != other and token in other
            for token in special_tokens
            for other in special_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable bytes as themselves and maps the rest to code points from 256 up.
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((code for code in range(256) if chr(code) not in alphabet), 256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
        for pair in pairs
    ]
    prefixes = {
        token[:size] for token in map(b"".join, merges) for size in range(1, len(token))
    }
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    return TokenizerRules(ranks, frozenset({b"", *prefixes}), special_tokens)


class Transducer:
    """A lazily compiled transition table with a direct-mapped cache for vectorized lookups."""

    def __init__(self, rules: TokenizerRules) -> None:
        self.machines = _TransitionBuilder(rules)
        self.states = [("", "", "", b"")]
        self.numbers = {self.states[START_STATE]: START_STATE}
        self.transitions: dict[int, int] = {}
        self.slots = np.full((1 << SLOT_BITS, 2), -1)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its own start state; return end states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << CHARACTER_BITS | code_points
            slots = (
                keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - SLOT_BITS)
            ).view(np.int64)
            cached_keys, transitions = self.slots.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                transitions[misses] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self.slots[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> COUNT_BITS
            counts += transitions & (1 << COUNT_BITS) - 1
        return states, counts

    def _transition(self, key: int) -> int:
        if key not in self.transitions:
            source_id, code_point = divmod(key, 1 << CHARACTER_BITS)
            target_state, n_emitted = self.machines.step(
                self.states[source_id], chr(code_point)
            )
            if target_state not in self.numbers:
                self.numbers[target_state] = len(self.states)
                self.states.append(target_state)
            self.transitions[key] = self.numbers[target_state] << COUNT_BITS | n_emitted
        return self.transitions[key]


class _TransitionBuilder:
    """Computes a single transition from the tokenizer rules.

    A state consists of a partial ``special`` token match, the current piece's character class
    (``kind``), lookahead characters not yet assigned to a piece (``held``), and the piece's
    ``pending`` bytes.
    """

    def __init__(self, rules: TokenizerRules) -> None:
        self.rules = rules
        self.kinds: dict[str, str] = {END: END}
        self.first_tokens: dict[bytes, int] = {}

    def step(self, state: tuple, character: str) -> tuple[tuple, int]:
        self.special, self.kind, self.held, self.pending = state
        self.emitted = 0
        self._match_special(character)
        return (self.special, self.kind, self.held, self.pending), self.emitted

    def _match_special(self, character: str) -> None:
        text = self.special + character
        while text and not any(
            special.startswith(text) for special in self.rules.specials
        ):
            self._split(text[0])
            text = text[1:]
        if text in self.rules.specials:
            self._split(END)
            text, self.emitted = "", self.emitted + 1
        self.special = text

    def _split(self, character: str) -> None:
        char_class, buffered, self.held = self._kind(character), self.held, ""
        if buffered.startswith("'"):
            self._after_apostrophe(buffered + character)
        elif buffered and char_class in (BLANK, END):
            self._extend(buffered, BLANK)
            self._split(character)
        elif buffered == " ":
            self._close()
            self._extend(buffered + character, char_class)
        elif buffered:
            self._close()
            self._extend(buffered, BLANK)
            self._split(character)
        else:
            if char_class != self.kind:
                self._close()
            if char_class == BLANK or (character == "'" and not self.kind):
                self.held = character
            elif char_class != END:
                self._extend(character, char_class)

    def _after_apostrophe(self, text: str) -> None:
        if text in CONTRACTIONS:
            self._extend(text, LETTER)
            self._close()
        elif any(contraction.startswith(text) for contraction in CONTRACTIONS):
            self.held = text
        else:
            self._extend("'", SYMBOL)
            for character in text[1:]:
                self._split(character)

    def _kind(self, character: str) -> str:
        """Classify a character with the library's pre-tokenizer, since Unicode versions can differ."""
        if character not in self.kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matching_classes = (
                char_class
                for char_class in (LETTER, DIGIT, SYMBOL)
                if len(pre_tokenize(char_class + character)) == 1
            )
            self.kinds[character] = next(matching_classes, BLANK)
        return self.kinds[character]

    def _extend(self, text: str, char_class: str) -> None:
        self.kind, self.pending = char_class, self.pending + text.encode()
        while self._first_is_settled():
            self._emit()

    def _close(self) -> None:
        self.kind = ""
        while self.pending:
            self._emit()

    def _emit(self) -> None:
        self.pending = self.pending[self._first_token(self.pending) :]
        self.emitted += 1

    def _first_is_settled(self) -> bool:
        """Return whether the first pending token is final regardless of further input.

        A later token can start inside the pending bytes only where the remaining bytes are a token
        prefix, and the bytes before a token boundary merge independently of those after it.
        """
        pending = self.pending
        prefixes = self.rules.openings
        if pending in prefixes:
            return False
        first_length = self._first_token(pending)
        boundaries = (
            offset for offset in range(1, len(pending)) if pending[offset:] in prefixes
        )
        return all(
            self._first_token(pending[:offset]) == first_length for offset in boundaries
        )

    def _first_token(self, piece: bytes) -> int:
        """Return the byte length of the first token after applying BPE merges to a complete piece."""
        if piece not in self.first_tokens:
            parts = [piece[i : i + 1] for i in range(len(piece))]
            get_rank = self.rules.ranks.get
            while (ranks := [get_rank(pair, inf) for pair in pairwise(parts)]) and min(
                ranks
            ) < inf:
                merge_index = ranks.index(min(ranks))
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self.first_tokens[piece] = len(parts[0])
        return self.first_tokens[piece]
