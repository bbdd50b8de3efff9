"""A chat template that escapes text to prevent marker injection and round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

# Opening and closing turn markers for each standard role.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
BOS_TOKEN = "<s>"
# Markers for any other role. The role name goes between the first two.
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    r"""Renders turns as `<s>[INST]question[/INST][REPLY]answer</s>`.

    Text and role names are escaped by doubling backslashes and inserting one after the first
    character of each control string, so `</s>` becomes `<\/s>`. The control strings are the markers
    plus `reserved`, which should list the tokenizer's own special tokens.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        reserved: Sequence[str] = (),
    ) -> None:
        self._markers = dict(markers)
        self._role_of = {opening: role for role, (opening, _) in markers.items()}
        all_markers = [
            BOS_TOKEN,
            *OTHER_ROLE_MARKERS,
            *(marker for pair in markers.values() for marker in pair),
        ]
        self.control_strings = list(dict.fromkeys([*all_markers, *reserved]))
        # Requiring brackets ensures that control strings cannot overlap or complete one another.
        for token in self.control_strings:
            if not re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token):
                raise ValueError(
                    f"{token!r} must be one name in square or angle brackets"
                )
        if len({*self._role_of, OTHER_ROLE_MARKERS[0]}) <= len(markers):
            raise ValueError("each role needs an opening marker of its own")
        self._control = re.compile(
            f"({'|'.join(map(re.escape, self.control_strings))})"
        )

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text) if "\\" in text else text

    def render(
        self, turns: Iterable[Turn], begin: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the (start, end) span of each turn's escaped text."""
        parts, spans = [BOS_TOKEN if begin else ""], []
        offset = len(parts[0])
        for role, text in turns:
            opening, closing = self._markers.get(role) or self._other_markers(role)
            body = self.escape(text)
            start = offset + len(opening)
            spans.append((start, start + len(body)))
            parts += [opening, body, closing]
            offset = start + len(body) + len(closing)
        return "".join(parts), spans

    def _other_markers(self, role: str) -> tuple[str, str]:
        role_prefix, role_suffix, closing = OTHER_ROLE_MARKERS
        return f"{role_prefix}{self.escape(role)}{role_suffix}", closing

    def parse(self, formatted: str) -> list[Turn]:
        """Parse the output of `render` back into turns. Raises `ValueError` for any other text."""
        has_bos = formatted.startswith(BOS_TOKEN)
        parts = self._control.split(formatted.removeprefix(BOS_TOKEN))
        segments = zip(parts[1::2], map(self.unescape, parts[2::2]))
        turns = []
        for marker, text in segments:
            if marker == OTHER_ROLE_MARKERS[0]:
                turns.append(Turn(text, next(segments, ("", ""))[1]))
            else:
                turns.append(Turn(self._role_of.get(marker, ""), text))
            next(segments, None)
        if self.render(turns, has_bos)[0] != formatted:
            raise ValueError("the text is not a conversation in this template")
        return turns
