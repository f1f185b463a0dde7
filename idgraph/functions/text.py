"""Text normalization for comparing IDs and attributes loosely.

Values are trimmed, inner runs of white space become one space, and letters
are upper-cased by the Unicode *simple* case mapping: one character in, one
out, so 'ß' stays 'ß' where a full mapping would give 'SS'.  A value that is
empty afterwards counts as null.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus the four ASCII separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_RUN = f"(?U){_SPACE}+"
_EDGE = f"(?U)^{_SPACE}+|{_SPACE}+$"


def _special_upper() -> tuple[str, str]:
    """Characters whose full upper-case mapping differs from the simple one.

    Upper-casing expands them to several characters; the simple mapping
    keeps one.  Returns the characters and their simple upper-case forms, as
    two aligned strings.  The simple form is taken from Python's single-code
    point result where one exists, else the character is kept.
    """
    chars, simple = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        up = ch.upper()
        if len(up) > 1:
            title = ch.title()
            chars.append(ch)
            simple.append(title if len(title) == 1 and title != ch and _is_upperish(title) else ch)
    return "".join(chars), "".join(simple)


def _is_upperish(ch: str) -> bool:
    import unicodedata
    return unicodedata.category(ch) in ("Lu", "Lt")


_SPECIAL, _SPECIAL_SIMPLE = _special_upper()
# Private-use stand-ins that upper() leaves alone while the rest is mapped.
_HOLD = "".join(chr(0xF0000 + i) for i in range(len(_SPECIAL)))


def simple_upper(text: Column) -> Column:
    held = F.translate(text, _SPECIAL, _HOLD)
    return F.translate(F.upper(held), _HOLD, _SPECIAL_SIMPLE)


def normalize_text(text: Column) -> Column:
    """Trimmed, single-spaced, simple-upper-cased text; null when empty."""
    squeezed = F.regexp_replace(F.regexp_replace(text, _EDGE, ""), _RUN, " ")
    upper = simple_upper(squeezed)
    return F.when(F.length(upper) > 0, upper)
