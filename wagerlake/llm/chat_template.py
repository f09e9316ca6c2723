"""Chat template formatting and parsing, with escaping to prevent special token injection."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

# Patterns for what follows a special token's first character, allowing leading backslashes. They
# cover this template's <|...|> and the <s>, <<SYS>> and [INST] tokens used by other tokenizers.
_AFTER_ANGLE = r"\\*+(?:\||/?s>|/?SYS>>)"
_AFTER_BRACKET = r"\\*+/?INST\]"


def escape(text: Column) -> Column:
    """Insert a backslash after each special token's first character, leaving other text unchanged.

    Tokens that already look escaped get an additional backslash, which makes this reversible.
    """
    return F.regexp_replace(
        text, rf"<(?={_AFTER_ANGLE})|\[(?={_AFTER_BRACKET})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    escape_pattern = rf"\\(?:(?<=<.)(?={_AFTER_ANGLE})|(?<=\[.)(?={_AFTER_BRACKET}))"
    return F.regexp_replace(text, escape_pattern, "")


def turn_header(role: Column) -> Column:
    """Build a turn's header, to be followed by the escaped text and ``TURN_END``."""
    return F.concat(F.lit(TURN_START), escape(role), F.lit(ROLE_END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into an array of structs with each turn's ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_END, 1), TURN_START, -1)
        text = F.substring_index(turn, ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )
