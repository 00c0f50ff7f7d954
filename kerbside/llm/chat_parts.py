"""Chat template markers, typed content parts, and the visitor that flattens parts into a turn."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

CONVERSATION_START = "<s>"
TURN_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Other roles use generic markers that include the role name: [ROLE]tool[SAYS]...[/ROLE]
ROLE_START = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

MARKERS = (
    CONVERSATION_START,
    *sum(TURN_MARKERS.values(), ()),
    ROLE_START,
    ROLE_SAYS,
    ROLE_END,
)
_MARKER = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_RESERVED = re.compile(
    "|".join(map(re.escape, (*MARKERS, *PLACEHOLDERS.values(), "\\")))
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    r"""Escape control tokens with a backslash, as in ``<\/s>``, and double existing backslashes."""
    return _RESERVED.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text."""
    role_by_end_marker = {end: role for role, (_, end) in TURN_MARKERS.items()}
    pieces = _MARKER.split(formatted)
    for preceding_text, marker in zip(pieces[::2], pieces[1::2]):
        if marker == ROLE_SAYS:
            role_by_end_marker[ROLE_END] = unescape(preceding_text)
        elif marker in role_by_end_marker:
            yield role_by_end_marker[marker], unescape(preceding_text)


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Token count settings for placeholders. ``unsized_tokens`` is used if the size is unknown."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256


@dataclass(frozen=True)
class TextPart:
    text: str

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: float
    height: float

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: float

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart


def part_of(record: dict | None) -> Part:
    """Convert a struct to a ``Part`` based on its ``type`` field.

    An unrecognised type is treated as a document if it has a ``uri``, and as text otherwise. Sizes
    that are missing, non-positive or above one billion are set to 0, meaning unknown.
    """
    record = record or {}
    kind, uri = record.get("type"), record.get("uri")

    def get_size(name: str) -> float:
        return record[name] if 0 < (record.get(name) or 0) <= 1e9 else 0

    if kind == "image":
        return ImagePart(uri, get_size("width"), get_size("height"))
    if kind == "audio":
        return AudioPart(uri, get_size("seconds"))
    if kind == "document" or (kind != "text" and uri is not None):
        return DocumentPart(uri, get_size("pages"))
    return TextPart(record.get("text") or "")


@dataclass
class FlatTurn:
    """A formatted turn. Offsets are in code points from the start of the turn.

    ``fixed_tokens`` counts markers and expanded placeholders. The remaining tokens come from
    ``prose``, the escaped text spans between them.
    """

    text: str = ""
    prose: list[str] = field(default_factory=list)
    fixed_tokens: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)


class TurnFlattener:
    """Visitor that flattens one turn's parts in order. The loss mask covers only assistant text."""

    def __init__(self, role: str, expansion: PlaceholderExpansion):
        self._role, self._expansion = role, expansion
        self._turn, self._waiting_text = FlatTurn(), []

    def flatten(self, parts: Iterable[Part]) -> FlatTurn:
        start, end = TURN_MARKERS.get(self._role, (ROLE_SAYS, ROLE_END))
        if self._role not in TURN_MARKERS:
            self._add_control(ROLE_START)
            self._waiting_text.append(self._role)
        self._add_control(start)
        for part in parts:
            part.accept(self)
        self._add_control(end)
        return self._turn

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts to escape them together, since a control token could span them.
        self._waiting_text.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self._expansion.patch_pixels
        n_patches = math.ceil(part.width / patch_size) * math.ceil(
            part.height / patch_size
        )
        self._attach("image", part.uri, n_patches)

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(part.seconds * self._expansion.tokens_per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(part.pages) * self._expansion.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        n_tokens = n_tokens or self._expansion.unsized_tokens
        self._add_control(PLACEHOLDERS[kind], n_tokens)
        start = len(self._turn.text) - len(PLACEHOLDERS[kind])
        attachment = {"kind": kind, "uri": uri, "start": start, "n_tokens": n_tokens}
        self._turn.attachments.append(attachment)

    def _add_control(self, control_token: str, n_tokens: int = 1) -> None:
        turn = self._turn
        escaped_text = escape("".join(self._waiting_text))
        if escaped_text:
            turn.prose.append(escaped_text)
            if self._role == "assistant":
                turn.loss_spans.append(
                    (len(turn.text), len(turn.text) + len(escaped_text))
                )
        turn.text += escaped_text + control_token
        turn.fixed_tokens += n_tokens
        self._waiting_text = []
