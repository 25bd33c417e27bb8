"""Compile regular expressions into a single minimal byte-level DFA.

The expressions are converted to a position (Glushkov) automaton, determinized by subset
construction, and minimized with Moore's partition refinement, which merges equivalent states.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

MAX_STATES = 100_000
# Safe as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"

_LANE_BYTES = 256
_REGEX_TOKEN_PATTERN = re.compile(
    r"\(\?i?:|\[\^?+\]?+(?:\\.|[^\]\\])*\]|\\x..|\\.|\{\d*,?\d*\}|.", re.DOTALL
)
_QUANTIFIER_BOUNDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_BOUNDS_PATTERN = re.compile(r"\{(?!\})(\d*)(,?)(\d*)\}")
_UNSUPPORTED_TOKEN_PATTERN = re.compile(r"[$^]|\\[bBAZ0-9]")


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transitions given by `table[state, classes[byte]]`.

    `accepts[state, n]` is true if the state is accepting for the n-th pattern.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that are processed in a vectorized pass, each speculatively
        from the start state. Each lane is then replayed from the previous lane's final state until
        the two runs converge.
        """
        symbols = data.translate(self.classes)
        padded = np.frombuffer(symbols + bytes(-len(data) % _LANE_BYTES), np.uint8)
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        lane_states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            lane_states[step] = current = self.table.take(
                current * self.table.shape[1] + column
            )
        states = lane_states.T.ravel()[: len(data)]
        states_view = memoryview(states)
        transitions = self._rows
        for start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for pos in range(start, len(data)):
                if (
                    state := transitions[states_view[pos - 1]][symbols[pos]]
                ) == states_view[pos]:
                    break
                states_view[pos] = state
        return states

    def longest_match(self, data: bytes, start: int) -> tuple[int, int]:
        """Return the end offset and state of the first pattern's longest match from `start`."""
        longest, state = (start, 0), 0
        transitions = self._rows
        classes = self.classes
        accepting = self._accepting
        dead = self._dead
        for pos in range(start, len(data)):
            state = transitions[state][classes[data[pos]]]
            if state in accepting:
                longest = pos + 1, state
            elif state in dead:
                break
        return longest

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.table.tolist()

    @cached_property
    def _accepting(self) -> set[int]:
        return set(np.flatnonzero(self.accepts[:, 0]).tolist())

    @cached_property
    def _dead(self) -> set[int]:
        """States that cannot reach an accepting state of the first pattern."""
        is_live = self.accepts[:, 0]
        while ((next_is_live := is_live | is_live[self.table].any(1)) != is_live).any():
            is_live = next_is_live
        return set(np.flatnonzero(~is_live).tolist())


def compile_automaton(
    patterns: Sequence[str], searching: bool = False, backwards: bool = False
) -> Automaton:
    """Compile ASCII patterns of literals, classes, groups, `|` and greedy quantifiers into one DFA.

    `(?i:...)` is case-insensitive, and `.` or a negated class matches one byte. With `searching`,
    matches can start at any offset. With `backwards`, the DFA matches reversed input.
    """
    nfa = _PositionAutomaton(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    nfa.follow[0] = reduce(
        or_, (fragment.first for fragment in fragments), int(searching)
    )
    masks = sorted(set(nfa.by_byte))

    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(or_, (nfa.follow[pos] for pos in _iter_set_bits(subset)), 0)
        for target in {reachable & mask for mask in masks}.difference(state_ids):
            state_ids[target] = len(subsets)
            subsets.append(target)
        table.append([state_ids[reachable & mask] for mask in masks])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The expressions need over {MAX_STATES} states; count fewer repeats"
            )
    accept_masks = [fragment.last | fragment.may_be_empty for fragment in fragments]
    accepts = np.array(
        [[bool(subset & mask) for mask in accept_masks] for subset in subsets], bool
    )
    classes = bytes(map(masks.index, nfa.by_byte))
    return Automaton(classes, *_minimize_dfa(np.array(table), accepts))


def _minimize_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states: group by accepted patterns, then refine by transitions until stable."""

    def assign_group_ids(rows: np.ndarray) -> np.ndarray:
        group_ids = {}
        return np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in rows],
            np.int32,
        )

    groups = assign_group_ids(accepts)
    while (
        refined := assign_group_ids(np.column_stack([groups, groups[table]]))
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return groups[table[representatives]], accepts[representatives]


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, stored as bitsets, and its nullability."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


# Each repetition of a subexpression needs its own positions, so the parser returns factories.
_FragmentFactory = Callable[[], _Fragment]


class _PositionAutomaton:
    """Glushkov NFA with one position per pattern character; position 0 is the start state."""

    def __init__(self, backwards: bool):
        self.follow = [0]
        self.by_byte = [1] * 256
        self._order = reversed if backwards else iter

    def add(self, pattern: str) -> _Fragment:
        re.compile(pattern.encode("ascii"))
        return self._parse(iter(_REGEX_TOKEN_PATTERN.findall(pattern)), re.NOFLAG)()

    def _parse(self, tokens: Iterator[str], flags: re.RegexFlag) -> _FragmentFactory:
        branches, is_repeatable = [[]], False
        while (token := next(tokens, ")")) != ")":
            factories, bounds = branches[-1], _BOUNDS_PATTERN.fullmatch(
                _QUANTIFIER_BOUNDS.get(token, token)
            )
            if _UNSUPPORTED_TOKEN_PATTERN.fullmatch(token) or (
                bounds and not is_repeatable
            ):
                raise ValueError(
                    f"An automaton has no counterpart of this use of '{token}'"
                )
            if bounds:
                min_count, is_range, max_count = bounds.groups()
                max_count = (
                    int(max_count)
                    if max_count
                    else None if is_range else int(min_count)
                )
                factories[-1] = partial(
                    self._repeated, factories[-1], int(min_count or 0), max_count
                )
            elif token == "|":
                branches.append([])
            elif token.startswith("("):
                factories.append(
                    self._parse(tokens, re.IGNORECASE if "i" in token else flags)
                )
            else:
                matching_bytes = re.findall(
                    token.encode(), bytes(range(SEPARATOR[0])), flags
                )
                factories.append(partial(self._character, b"".join(matching_bytes)))
            is_repeatable = not bounds and token != "|"

        def build_fragment() -> _Fragment:
            alternatives = [
                self._chained([factory() for factory in self._order(factories)])
                for factories in branches
            ]
            return _Fragment(
                *(reduce(or_, field) for field in zip(*alternatives, strict=True))
            )

        return build_fragment

    def _character(self, matching_bytes: bytes) -> _Fragment:
        position_mask = 1 << len(self.follow)
        self.follow.append(0)
        for byte in matching_bytes:
            self.by_byte[byte] |= position_mask
        return _Fragment(position_mask, position_mask, False)

    def _repeated(
        self, factory: _FragmentFactory, min_count: int, max_count: int | None
    ) -> _Fragment:
        optional_tail = _Fragment()
        for _ in range(1 if max_count is None else max_count - min_count):
            optional_tail = self._chained([factory(), optional_tail])._replace(
                may_be_empty=True
            )
        if max_count is None:
            self._link(optional_tail, optional_tail)
        return self._chained([*(factory() for _ in range(min_count)), optional_tail])

    def _chained(self, fragments: Sequence[_Fragment]) -> _Fragment:
        return reduce(self._link, fragments, _Fragment())

    def _link(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for pos in _iter_set_bits(left.last):
            self.follow[pos] |= right.first
        return _Fragment(
            left.first | right.first * left.may_be_empty,
            right.last | left.last * right.may_be_empty,
            left.may_be_empty and right.may_be_empty,
        )
