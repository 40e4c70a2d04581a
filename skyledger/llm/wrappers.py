"""Wrapper induction based on Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001).

A wrapper is a union-free regular expression over tokens. Each page starts as a wrapper that matches only that page.
Aligning two wrappers produces one that matches the pages of both: differing text becomes a slot, an element missing
from one side becomes optional, and an element with differing occurrence counts becomes a repeated group, together
with any nodes between its occurrences.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby

from skyledger.llm.html_tokens import TEXT_LABEL, Token


@dataclass
class Wrapper:
    """An element or text node in the expression tree, with statistics for the ``seen`` tokens it matched.

    ``literal`` is the checksum of constant text, or None for a slot. Adjacent ``repeated`` children form one group.
    ``pages`` is the number of distinct pages that contain the node. To avoid double counting, siblings from the same
    pages take the maximum of their counts when merged into a group.
    """

    label: str
    children: list["Wrapper"]
    literal: int | None
    characters: int
    linked: int
    pages: int
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    _other_pages: int = field(default=0, init=False, repr=False, compare=False)
    _by_label: dict[str, list["Wrapper"]] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, token: Token, pages: int = 1) -> "Wrapper":
        """Build a wrapper for one page. Use ``pages=0`` to generalize other wrappers without adding to page counts."""
        children = [cls.of(child, pages) for child in token.children]
        return cls(
            token.label,
            children,
            zlib.crc32(token.text.encode()),
            len(token.text),
            token.linked,
            pages,
        )

    @classmethod
    def from_json(cls, text: str) -> "Wrapper":
        return json.loads(text, object_hook=lambda fields: cls(**fields))

    def to_json(self) -> str:
        return json.dumps(self, default=_public_fields, separators=(",", ":"))

    def parts(self) -> list["Wrapper"]:
        """Return this node and all its descendants in breadth-first order."""
        all_parts = [self]
        for part in all_parts:
            all_parts += part.children
        return all_parts

    def align(self, other: "Wrapper") -> "Wrapper":
        """Generalize this wrapper in place to also match the pages of ``other``, which must not be reused."""
        # Pages are disjoint across the two wrappers but shared within each, so sum the counts only after merging.
        for part in other.parts():
            part.pages, part._other_pages = 0, part.pages
        for part in self._merge(other).parts():
            part.pages, part._other_pages = part.pages + part._other_pages, 0
        return self

    def _merge(self, other: "Wrapper") -> "Wrapper":
        self._by_label = None
        self.pages = max(self.pages, other.pages)
        self._other_pages = max(self._other_pages, other._other_pages)
        self.seen += other.seen
        self.characters += other.characters
        self.linked += other.linked
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.literal != other.literal:
            self.literal = None
        if _labels(self.children) == _labels(other.children) and _repeated_labels(
            self.children
        ) == _repeated_labels(other.children):
            for left, right in zip(self.children, other.children):
                left._merge(right)
        else:
            self.children = _resolve_mismatch(self.children, other.children)
        return self

    def match(self, token: Token) -> Iterator[tuple["Wrapper | None", Token]]:
        """Pair each child of ``token`` with its matching node, or with None if it is unmatched."""
        if self._by_label is None:
            self._by_label = {}
            for part in self.children:
                self._by_label.setdefault(part.label, []).append(part)
        next_index = {}
        for child in token.children:
            candidates = self._by_label.get(child.label, ())
            index = next_index.get(child.label, 0)
            part = candidates[index] if index < len(candidates) else None
            if part and not part.repeated:
                next_index[child.label] = index + 1
            yield part, child

    def covers(self, token: Token) -> bool:
        """Return whether every descendant of ``token`` has a matching node."""
        return all(
            part is not None and part.covers(child) for part, child in self.match(token)
        )

    def excerpt(self, tokens: list[Token]) -> "Wrapper":
        """Return a copy pruned to the nodes whose labels occur in ``tokens``. The tokens must match this node."""
        children_by_label = defaultdict(list)
        for token in tokens:
            for child in token.children:
                children_by_label[child.label].append(child)
        matching_parts = (
            part for part in self.children if part.label in children_by_label
        )
        return replace(
            self,
            children=[
                part.excerpt(children_by_label[part.label]) for part in matching_parts
            ],
        )

    def __str__(self) -> str:
        if self.label == TEXT_LABEL:
            return "#slot" if self.literal is None else "#literal"
        inner = ""
        for is_group, members in groupby(self.children, lambda part: part.repeated):
            sequence = "".join(
                f"({part})?" if part.optional else str(part) for part in members
            )
            inner += f"({sequence})+" if is_group else sequence
        return f"<{self.label}>{inner}</{self.label}>"


class Alignment:
    """Aligns wrappers in pairs with similar page counts, to avoid traversing a large wrapper for every page."""

    def __init__(self):
        self._pile: list[Wrapper] = []

    def add(self, wrapper: Wrapper) -> None:
        while self._pile and self._pile[-1].seen < 2 * wrapper.seen:
            wrapper = self._pile.pop().align(wrapper)
        self._pile.append(wrapper)

    def finish(self) -> Wrapper:
        """Merge the added wrappers into one that matches all their pages. The alignment must not be reused."""
        return reduce(Wrapper.align, self._pile)


def _public_fields(part: Wrapper) -> dict:
    return {
        name: value for name, value in vars(part).items() if not name.startswith("_")
    }


def _labels(parts: list[Wrapper]) -> list[str]:
    return [part.label for part in parts]


def _repeated_labels(parts: list[Wrapper]) -> set[str]:
    return {part.label for part in parts if part.repeated}


def _resolve_mismatch(left: list[Wrapper], right: list[Wrapper]) -> list[Wrapper]:
    """Align two lists of children by detecting repeated groups first, then marking unmatched nodes as optional."""
    left_counts = Counter(_labels(left))
    right_counts = Counter(_labels(right))
    repeated = _repeated_labels(left + right)
    repeated.update(
        label
        for label in left_counts & right_counts
        if left_counts[label] != right_counts[label]
    )
    left = _merge_repeated_parts(left, repeated)
    right = _merge_repeated_parts(right, repeated)
    aligned = []
    for opcode, left_start, left_end, right_start, right_end in _diff_opcodes(
        _labels(left), _labels(right)
    ):
        if opcode == "equal":
            aligned += map(
                Wrapper._merge, left[left_start:left_end], right[right_start:right_end]
            )
            continue
        for part in left[left_start:left_end] + right[right_start:right_end]:
            part.optional = True
            aligned.append(part)
    # An element at different positions on the two sides now appears at both, so treat it as repeated too.
    moved = Counter(_labels(aligned)) - (left_counts | right_counts)
    return _merge_repeated_parts(aligned, _repeated_labels(aligned) | moved.keys())


def _diff_opcodes(left: list[str], right: list[str]) -> list[tuple]:
    if left == right:
        return [("equal", 0, len(left), 0, len(left))]
    return SequenceMatcher(None, left, right).get_opcodes()


def _merge_repeated_parts(parts: list[Wrapper], repeated: set[str]) -> list[Wrapper]:
    """Merge all occurrences of each repeated label into the first. Nodes between occurrences join the group."""
    last_index = {part.label: index for index, part in enumerate(parts)}
    merged, first_by_label, group_end = [], {}, -1
    for index, part in enumerate(parts):
        if part.label in first_by_label:
            first_by_label[part.label]._merge(part)
            continue
        if part.label in repeated or index < group_end:
            part.repeated, group_end, first_by_label[part.label] = (
                True,
                max(group_end, last_index[part.label]),
                part,
            )
            if merged and merged[-1].repeated:
                part.optional = merged[-1].optional = True
        merged.append(part)
    return (
        merged
        if first_by_label.keys() <= repeated
        else _merge_repeated_parts(merged, set(first_by_label))
    )
