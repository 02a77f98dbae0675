"""Unicode character class support for Python's built-in `re` module.

Regex engines disagree on recently added characters. The classes are therefore expanded into explicit ranges from
Arrow's Unicode tables, which match the tokenizer library's; a test compares the two on every code point.
"""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_CHAR_CLASS_PATTERN = r"\\p\{[LN]}|\\[sS]"


def _all_characters() -> pa.Array:
    """Return every code point except surrogates, converting in chunks to limit memory use."""
    chunks = np.array_split(np.r_[:0xD800, 0xE000 : sys.maxunicode + 1], 64)
    return pa.concat_arrays(
        [pa.array(map(chr, chunk.tolist()), pa.string()) for chunk in chunks]
    )


def _to_character_ranges(characters: pa.Array, mask: pa.BooleanArray) -> str:
    bounds = np.flatnonzero(
        np.diff(mask.to_numpy(zero_copy_only=False), prepend=False, append=False)
    )
    return "".join(
        f"{characters[start]}-{characters[stop - 1]}"
        for start, stop in bounds.reshape(-1, 2)
    )


@cache
def compile_with_classes(pattern: str) -> re.Pattern:
    r"""Compile a pattern that uses `\p{L}`, `\p{N}` and `\s` inside or outside brackets, and `\S` outside them."""
    characters = _all_characters()
    class_ranges = {
        r"\p{L}": _to_character_ranges(characters, pc.utf8_is_alpha(characters)),
        r"\p{N}": _to_character_ranges(characters, pc.utf8_is_numeric(characters)),
        r"\s": _WHITE_SPACE,
        r"\S": f"^{_WHITE_SPACE}",
    }

    def expand_class(match: re.Match) -> str:
        return f"[{re.sub(_CHAR_CLASS_PATTERN, lambda escape: class_ranges[escape[0]], match[0].strip('[]'))}]"

    return re.compile(re.sub(rf"\[[^]]*]|{_CHAR_CLASS_PATTERN}", expand_class, pattern))
