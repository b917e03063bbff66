"""License wordings found in texts by templates whose regions may be left out or replaced."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import plain_words

#: Names that make a text mention a license.
LICENSE_NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

_MIT_GRANT = """permission is hereby granted free of charge to any person obtaining a copy of this software and
associated documentation files the software to deal in the software without restriction including without limitation
the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies
or substantial portions of the software"""
_BSD_START = """redistribution and use in source and binary forms with or without modification are permitted provided
that the following conditions are met
[1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_END = "this software is provided by <holder:12> as is and any express or implied warranties"

#: Wordings that put a text under a license. ``[...]`` may be missing; ``<name:n>`` stands for up to n words of any kind.
LICENSE_TEXTS = {
    "apache-2.0": "licensed under the apache license [version] 2 [0]",
    "bsd-2-clause": f"{_BSD_START} {_BSD_END}",
    "bsd-3-clause": f"""{_BSD_START} [3] neither the name of <holder:12> nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission {_BSD_END}""",
    "cc-by-4.0": "licensed under [a] [the] [creative commons] cc by 4 0 [international] [license]",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] cc by nc 4 0 [international] [license]",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] cc by sa 4 0 [international] [license]",
    "gpl-2.0": "[licensed] under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2",
    "gpl-3.0": "[licensed] under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies""",
    "mit-notice": "released under the [terms of the] mit license",
    "mit-text": f"{_MIT_GRANT} the software is provided as is without warranty of any kind",
}


class _State(dict):
    """Where a reading stands in the templates; maps the next symbol to the state after it, worked out once."""

    __slots__ = ("accepted", "automaton", "places")

    def __missing__(self, symbol: int | None) -> _State:
        self[symbol] = after = self.automaton.step(self.places, symbol)
        return after


def parse_template(text: str) -> tuple[list[bytes | None], list[tuple[int, int]]]:
    """The words of a template, None for any word, and the jumps from one place to a later one."""
    words: list[bytes | None] = []
    jumps, opened = [], []
    for token in re.findall(r"<[^>]*:\d+>|[\[\]]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()):
        if token == "[":
            opened.append(len(words))
        elif token == "]":
            jumps.append((opened.pop(), len(words)))
        elif token[0] == "<":
            for _ in range(int(token[1:-1].rpartition(":")[2])):
                jumps.append((len(words), len(words) + 1))
                words.append(None)
        else:
            words.append(token.encode())
    if opened or not words or None in (words[0], words[-1]):
        raise ValueError(f"a template closes its regions, and starts and ends with words: {text}")
    return words, jumps


class TokenAutomaton:
    """Reads words and says which templates end at each.

    A template is a row of places, each passed by one word or, in a replaceable region, by any.
    Regions that may be missing can be jumped over. The reader stands at a set of places at
    once, held as bits, and remembers where each such set leads. With ``anywhere`` a template
    may start at every word, else at the first only; ``backwards`` reads from the last word on.
    """

    def __init__(self, templates: Iterable[str], anywhere: bool = True, backwards: bool = False, max_states: int = 20_000):
        self.anywhere, self.max_states = anywhere, max_states
        self.symbols: dict[bytes, int] = {}
        self.passes: dict[int | None, int] = {None: 0}
        self.reached: list[int] = []
        self.ends: list[int] = []
        start = any_word = 0
        for template in templates:
            words, jumps = parse_template(template)
            if backwards:
                words, jumps = words[::-1], [(len(words) - b, len(words) - a) for a, b in jumps]
            first = len(self.reached)
            for at, word in enumerate(words):
                if word is None:
                    any_word |= 1 << first + at
                else:
                    symbol = self.symbols.setdefault(word, len(self.symbols))
                    self.passes[symbol] = self.passes.get(symbol, 0) | 1 << first + at
            reached = [1 << first + at for at in range(len(words) + 1)]
            for a, b in sorted(jumps, reverse=True):
                reached[a] |= reached[b]
            self.reached += reached
            self.ends.append(1 << first + len(words))
            start |= reached[0]
        self.passes = {symbol: places | any_word for symbol, places in self.passes.items()}
        self.states: dict[int, _State] = {}
        self.start = self._state(start)

    def _state(self, places: int) -> _State:
        state = self.states.get(places)
        if state is None:
            if len(self.states) >= self.max_states:
                for old in self.states.values():
                    old.clear()
                self.states = {self.start.places: self.start}
            state = self.states[places] = _State()
            state.automaton, state.places = self, places
            state.accepted = tuple(i for i, end in enumerate(self.ends) if places & end)
        return state

    def step(self, places: int, symbol: int | None) -> _State:
        moved, after = places & self.passes[symbol], self.start.places if self.anywhere else 0
        while moved:
            lowest = moved & -moved
            after |= self.reached[lowest.bit_length()]
            moved ^= lowest
        return self._state(after)


class LicenseReader:
    """Finds where the wordings of templates stand in a text."""

    def __init__(self, templates: dict[str, str]):
        self.labels = list(templates)
        self.forwards = TokenAutomaton(templates.values())
        self.backwards = [TokenAutomaton([t], anywhere=False, backwards=True) for t in templates.values()]

    def _start(self, automaton: TokenAutomaton, words: list[bytes], last: int) -> int:
        """The earliest word from which a template reaches up to word ``last``."""
        state, first, symbol = automaton.start, last, automaton.symbols.get
        for at in range(last, -1, -1):
            state = state[symbol(words[at])]
            if state.accepted:
                first = at
            if not state.places:
                break
        return first

    def places(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """Label, first word and last word of each place, in the order of the last words."""
        found, state = [], self.forwards.start
        for at, symbol in enumerate(map(self.forwards.symbols.get, words)):
            state = state[symbol]
            if state.accepted:
                found += [(self.labels[i], self._start(self.backwards[i], words, at), at) for i in state.accepted]
        return found


def find_licenses(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Where the wordings of license templates stand in each text.

    ``templates`` maps labels to wordings. Words are compared with A-Z in lower case, whatever
    stands between them. ``[...]`` in a wording may be missing from a text, ``<name:n>`` stands
    for up to n words of any kind, and all other words must stand there exactly and in order.
    Keeps the columns of ``docs`` besides ``text`` and adds

    - ``n_words``, the words of the text;
    - ``n_license_words``, how many of them belong to some wording;
    - ``licenses``, an array of ``label``, ``first_word`` and ``last_word`` (from 0), by last word.

    A wording that may end at several words counts at each. Null and empty texts have no words.
    Each text is read once, from its first to its last word, so a very long one takes no more
    time for its length than others, and repeated rows each get their own result.
    """
    new = ["n_words", "n_license_words", "licenses"]
    kept = [c for c in docs.columns if c not in ("text", *new)]
    place = "array<struct<label:string,first_word:bigint,last_word:bigint>>"
    schema = docs.select(*kept, F.lit(0).cast("long").alias(new[0]), F.lit(0).cast("long").alias(new[1]), F.lit(None).cast(place).alias(new[2])).schema
    arrow_place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LicenseReader(templates)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, covered, found = [], [], []
                for text in part.column("text").to_pylist():
                    words = plain_words(text)
                    places = reader.places(words)
                    upto = count = 0
                    for _, first, last in sorted(places, key=lambda p: p[1:]):
                        count += max(0, last + 1 - max(first, upto))
                        upto = max(upto, last + 1)
                    sizes.append(len(words))
                    covered.append(count)
                    found.append([{"label": label, "first_word": first, "last_word": last} for label, first, last in places])
                columns = [pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(found, arrow_place)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + columns, [*kept, *new])

    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(scan, schema)
