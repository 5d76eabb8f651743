"""Compile a text with SPDX template markup into a word-level automaton.

- `<<beginOptional>>` ... `<<endOptional>>` encloses text that may be omitted as a whole. Regions may be nested.
- `<<var;name="...";original="...";match="...">>` is a replaceable region. Its `match` is either `|`-separated
  alternatives or a wildcard: `.+`, `.*` or `.{min,max}`. Wildcards count words, up to `MAX_WILDCARD_WORDS`.

All other words are mandatory. Case, punctuation and whitespace are ignored, as in `broadsheet.llm.words`.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from broadsheet.llm.words import split_words

MAX_WILDCARD_WORDS = 40

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_PATTERN = re.compile(r'match="(.*?)"', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:([+*])|\{(\d+),(\d+)\})")
_ANY_WORD = None
_START_STATE = 0


class TokenAutomaton:
    """An acyclic nondeterministic finite automaton (NFA) that accepts exactly the word sequences a template allows."""

    def __init__(self, template: str):
        self._moves: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        self.mandatory: set[bytes] = set()
        end_states, optional_stack = {_START_STATE}, []
        for index, segment in enumerate(_MARKUP_PATTERN.split(template)):
            if index % 2 == 0:
                words = split_words(segment.encode())
                self.mandatory.update(() if optional_stack else words)
                end_states = self._chain(end_states, words)
            elif segment.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif segment == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif segment.startswith("var;") and (
                match_attribute := _MATCH_PATTERN.search(segment)
            ):
                end_states = self._replaceable(end_states, match_attribute[1])
            else:
                raise ValueError(f"unexpected markup <<{segment}>>")
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template must close its optional regions and have a mandatory word"
            )
        self._accepting = end_states

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the first and last word index of each match not contained in another, in one pass over `words`."""
        matches: list[tuple[int, int]] = []
        start_transitions = self._moves[_START_STATE]
        # Map each active state to the earliest start position from which it is reachable.
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if (
                not active
                and word not in start_transitions
                and _ANY_WORD not in start_transitions
            ):
                continue
            next_active: dict[int, int] = {}
            for state, start in (*active.items(), (_START_STATE, position)):
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_active[target] = min(start, next_active.get(target, start))
            active = next_active
            if match_starts := [
                start for state, start in active.items() if state in self._accepting
            ]:
                while matches and matches[-1][0] >= min(match_starts):
                    matches.pop()
                matches.append((min(match_starts), position))
        return matches

    def _chain(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        """Append a chain of states to `end_states`, one per word, and return the new end states."""
        for word in words:
            for state in end_states:
                self._moves[state][word].append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append(defaultdict(list))
        return end_states

    def _replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        if not (wildcard := _WILDCARD_PATTERN.fullmatch(pattern)):
            if re.search(r"[\\(\[{*+?]", pattern):
                raise ValueError(
                    f"match must be a wildcard or wordings between bars, not {pattern}"
                )
            return set().union(
                *(
                    self._chain(end_states, split_words(option.encode()))
                    for option in pattern.split("|")
                )
            )
        min_words, max_words = (
            (wildcard[1] == "+", MAX_WILDCARD_WORDS)
            if wildcard[1]
            else map(int, wildcard.group(2, 3))
        )
        exit_states = end_states = self._chain(end_states, [_ANY_WORD] * min_words)
        for _ in range(min_words, min(max_words, MAX_WILDCARD_WORDS)):
            end_states = self._chain(end_states, [_ANY_WORD])
            exit_states = exit_states | end_states
        return exit_states
