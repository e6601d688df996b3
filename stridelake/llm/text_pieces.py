"""Cutting texts where a byte-level tokenizer's own split always cuts.

Such pieces (mostly one word with the space before it) are tokenised alike
wherever they stand, so a worker needs to tokenise each distinct piece once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

GROUP_CHARS = 4_000_000  # a worker looks up the pieces of so much text together

# White space other than single spaces and line breaks groups in ways that depend on its neighbours.
IRREGULAR = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


def regular_pieces(text: str) -> list[str] | None:
    """The pieces of ``text``, or None if its white space needs the tokenizer's own split."""
    if any(map(text.__contains__, IRREGULAR)):
        return None
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


def text_groups(texts: Iterable[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters; a longer text is whole in one list."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group
