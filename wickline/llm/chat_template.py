"""Chat templates: turn delimiters, text escaping and parsing of formatted conversations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BRACKETED = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


def _default_turn_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[RESP]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that start a conversation and delimit each role's text.

    Roles missing from `turns` use the (prefix, separator, suffix) in `other` and are rendered as
    prefix, role, separator, text, suffix. The loss mask covers the texts of `trained_role`.

    Each control string is enclosed in angle or square brackets with no nested brackets, so no two
    can overlap. Escaping doubles backslashes and inserts one after the first character of any
    control string in the text. This prevents turn injection and is reversed by removing the escape
    characters.
    """

    start: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_turn_delimiters
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(map(_BRACKETED.fullmatch, self.control_strings)):
            raise ValueError(
                "a control string must be one pair of brackets without a backslash"
            )
        openers = [
            self.start,
            self.other[0],
            *(header for header, _ in self.turns.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError(
                "the start and every role need an opening string of their own"
            )

    @property
    def control_strings(self) -> list[str]:
        return sorted(
            {
                self.start,
                *self.other,
                *(m for pair in self.turns.values() for m in pair),
            }
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.control_strings:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, using only the text."""
        prefix, sep, suffix = map(re.escape, self.other)
        headers = (
            "|".join(re.escape(header) for header, _ in self.turns.values()) or "(?!)"
        )
        footers = "|".join(
            [suffix, *(re.escape(footer) for _, footer in self.turns.values())]
        )
        regex = F.lit(f"(?s)({headers}|{prefix}.*?{sep})(.*?)(?:{footers})")

        def parse_role(header: Column) -> Column:
            cases = [
                F.when(header == opener, role)
                for role, (opener, _) in self.turns.items()
            ]
            custom_role = F.regexp_extract(header, f"(?s){prefix}(.*){sep}", 1)
            return F.coalesce(*cases, self.unescape(custom_role))

        def parse_turn(header: Column, text: Column) -> Column:
            return F.struct(
                parse_role(header).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(
            *(F.regexp_extract_all(formatted, regex, i) for i in (1, 2)), parse_turn
        )

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss mask."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substring(formatted, span.start + 1, span.end - span.start)
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")
