"""Map Unicode characters to their script (writing system)."""

import sys
from functools import cache

import numpy as np
import regex

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Reserved script ids; the ids for SCRIPT_RANGES follow in order.
NO_LETTER, MARK, OTHER_LETTER = range(3)
SCRIPT_COUNT = OTHER_LETTER + 1 + len(SCRIPT_RANGES)


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to script id."""
    block_script_ids = np.full(sys.maxunicode + 1, OTHER_LETTER, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_LETTER + 1):
        for first, last in ranges:
            block_script_ids[first : last + 1] = script_id
    table = np.full_like(block_script_ids, NO_LETTER)
    for match in regex.finditer(
        r"(\p{L}+)|\p{M}+", "".join(map(chr, range(len(table))))
    ):
        table[slice(*match.span())] = (
            block_script_ids[slice(*match.span())] if match[1] else MARK
        )
    return table
