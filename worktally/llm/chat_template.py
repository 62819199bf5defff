"""Chat template for serializing turns of typed content parts to text and parsing them back.

Each turn is wrapped in its role's opening and closing markers. Images, audio and documents become numbered
placeholders, which a model's encoder later expands into many tokens. Control tokens inside text are escaped with a
backslash after their first character, so content cannot inject turn boundaries or attachment placeholders.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

# Opening and closing markers per role. Any other role name is written between [ROLE] and [BODY].
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[BODY]", "[/ROLE]")
BOS_TOKEN = "<s>"

_FIXED_MARKERS = (
    BOS_TOKEN,
    *OTHER_ROLE_MARKERS,
    *(marker for pair in MARKERS.values() for marker in pair),
)
_PLACEHOLDER_PATTERN = r"\[(?:IMAGE|AUDIO|DOCUMENT)_[0-9]+\]"
CONTROL_TOKEN_PATTERN = re.compile(
    "|".join([*map(re.escape, _FIXED_MARKERS), _PLACEHOLDER_PATTERN])
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _FIXED_MARKERS))})")
_ESCAPE_PATTERN = re.compile(rf"(?={CONTROL_TOKEN_PATTERN.pattern}|[<\[]\\)[<\[]")
_UNESCAPE_PATTERN = re.compile(r"([<\[])\\")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    """Escape all control tokens in the text. :func:`unescape` is the inverse."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text, including placeholders, of each turn in formatted text."""
    pieces = _MARKER_PATTERN.split(formatted)
    role = ""
    for marker, text in zip(pieces[1::2], map(unescape, pieces[2::2])):
        if marker == OTHER_ROLE_MARKERS[0]:
            role = text
        elif marker == OTHER_ROLE_MARKERS[1] or marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER.get(marker, role), text


@dataclass(frozen=True)
class TokenCosts:
    """Token counting settings for each content part type. A marker counts as one token.

    Attributes:
        count_text: Returns the number of tokens in a text.
        patch_pixels: Side length of a square image patch. Each full or partial patch counts as one token.
        max_image_side: Larger images are first downscaled to this size. Also the default for unknown dimensions.
        tokens_per_second: Audio token rate; the total is rounded up. An unknown duration defaults to one second.
        tokens_per_page: Tokens per document page. An unknown page count defaults to one.
    """

    count_text: Callable[[str], int]
    patch_pixels: int = 16
    max_image_side: int = 1024
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512


class Attachment(NamedTuple):
    """Attachment metadata, including the code point offset of its placeholder."""

    placeholder: str
    kind: str
    uri: str | None
    offset: int
    tokens: int


class TurnWriter:
    """A visitor that flattens the parts of consecutive turns into one text."""

    def __init__(self, costs: TokenCosts):
        self.costs = costs
        self.pieces: list[str] = []
        self.unwritten: list[str] = []
        self.attachments: list[Attachment] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.turns = self.length = self.tokens = 0
        self.in_answer = False
        self._mark(BOS_TOKEN)

    def add_turn(self, role: str, parts: Iterable[Mapping]) -> None:
        if role in MARKERS:
            opening, closing = MARKERS[role]
        else:
            role_prefix, opening, closing = OTHER_ROLE_MARKERS
            self._mark(role_prefix)
            self.unwritten.append(role)
        self._mark(opening)
        self.in_answer = role == "assistant"
        for part in parts:
            self.visit(part)
        self._mark(closing)
        self.in_answer = False
        self.turns += 1

    def visit(self, part: Mapping) -> None:
        """Dispatch on part type. Unknown types fall back to document if the part has a URI, otherwise to text."""
        fallback = self.visit_document if part["uri"] else self.visit_text
        getattr(self, f"visit_{part['type']}", fallback)(part)

    def visit_text(self, part: Mapping) -> None:
        self.unwritten.append(part["text"] or "")

    def visit_image(self, part: Mapping) -> None:
        max_side = self.costs.max_image_side
        patch_size = self.costs.patch_pixels
        sides = [
            _valid_or_default(part[name], max_side) for name in ("width", "height")
        ]
        patch_counts = (
            math.ceil(side * max_side / (max(*sides, max_side) * patch_size))
            for side in sides
        )
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: Mapping) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(
                _valid_or_default(part["seconds"], 1) * self.costs.tokens_per_second
            ),
        )

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            _valid_or_default(part["pages"], 1) * self.costs.tokens_per_page,
        )

    def _attach(self, kind: str, part: Mapping, n_tokens: int) -> None:
        placeholder = f"[{kind.upper()}_{len(self.attachments) + 1}]"
        self._mark(placeholder, n_tokens)
        self.attachments.append(
            Attachment(
                placeholder, kind, part["uri"], self.length - len(placeholder), n_tokens
            )
        )

    def _mark(self, control_token: str, n_tokens: int = 1) -> None:
        """Flush the buffered text, then append a control token.

        The buffer is joined before escaping so that adjacent parts cannot combine into a control token.
        """
        if text := escape("".join(self.unwritten)):
            if self.in_answer:
                self.loss_spans.append((self.length, self.length + len(text)))
            n_tokens += self.costs.count_text(text)
        self.unwritten.clear()
        self.pieces += text, control_token
        self.length += len(text) + len(control_token)
        self.tokens += n_tokens


def _valid_or_default(value: float | None, default: int) -> float:
    return value if value is not None and 0 < value < 2**31 else default
