"""Column expressions for rendering and parsing the chat template.

A system turn is ``[SYS]text[/SYS]``, a user turn ``[INST]text[/INST]`` and an assistant turn
``<s>text</s>``. Other roles use ``[ROLE]name[/ROLE]text</s>``. Control strings in role names and
text are escaped by inserting an escape character after their first character, and literal escape
characters are doubled. This prevents turn injection and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagebasket.llm.expressions import let, matches

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
OTHER_END = "</s>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_START,
    ROLE_END,
)
_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_CLOSING_PATTERN = "|".join(re.escape(closing) for _, closing in ROLE_MARKERS.values())


def escape(text: Column) -> Column:
    """Escape all control strings and literal escape characters in ``text``."""
    return F.regexp_replace(text, f"{ESCAPE}|(?={_CONTROL_PATTERN}).", f"$0{ESCAPE}")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def opening(role: Column) -> Column:
    """Return the opening marker for a turn with the given role."""
    return F.coalesce(
        _get_role_marker(role, 0),
        F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END)),
    )


def closing(role: Column) -> Column:
    """Return the closing marker for a turn with the given role."""
    return F.coalesce(_get_role_marker(role, 1), F.lit(OTHER_END))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, _CONTROL_PATTERN)
        known_roles = (
            F.when(turn.startswith(start), role)
            for role, (start, _) in ROLE_MARKERS.items()
        )
        return F.struct(
            F.coalesce(*known_roles, unescape(parts[1])).alias("role"),
            unescape(F.element_at(parts, -1)).alias("text"),
        )

    def drop_last(turns: Column) -> Column:
        return F.slice(turns, 1, F.size(turns) - 1)

    return F.transform(
        let(F.split(formatted_text, _CLOSING_PATTERN), drop_last), parse_turn
    )


def rough_token_count(text: Column) -> Column:
    """Estimate tokens: one per run of up to four alphanumerics, one per other visible character."""
    return F.size(matches(text, r"[\p{L}\p{N}]{1,4}|\S"))


def _get_role_marker(role: Column, index: int) -> Column:
    return F.coalesce(
        *(F.when(role == name, pair[index]) for name, pair in ROLE_MARKERS.items())
    )
