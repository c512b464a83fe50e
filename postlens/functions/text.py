"""Text expressions: words, tokens, place names and UTF-16 offsets.

The patterns below define the tokeniser and the keyword matcher used by every
job; they are plain Java regular expressions evaluated by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word for keyword matching: a maximal run of letters, marks, digits or '_'.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"

# A token: the HTML entity '&amp' (without ';'), a word, or any other single
# code point that is neither white space (Z) nor a control/format/unassigned
# character (C).  '@', '#', ';' and each emoji come out as separate tokens.
TOKEN_PATTERN = r"&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]"

# Everything the token pattern skips is white space or a C character, so a
# gap group in front of each token reconstructs the text exactly.
GAP_AND_TOKEN_PATTERN = r"([\p{Z}\p{C}]*)(" + TOKEN_PATTERN + ")"

# Leading and trailing white space for place names: Unicode white space,
# separators (no-break space included) and the byte-order mark.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def words(text: Column) -> Column:
    """Array of words of a text, in order (for keyword matching)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Array of token strings of a text, original case, in text order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_gaps(text: Column) -> Column:
    """Array of the skipped text in front of each token (aligned with tokens)."""
    return F.regexp_extract_all(text, F.lit(GAP_AND_TOKEN_PATTERN), 1)


def lower_all(arr: Column) -> Column:
    """Lower-case every string of an array."""
    return F.transform(arr, lambda x: F.lower(x))


def utf16_length(s: Column) -> Column:
    """Length of a string in UTF-16 code units (``length`` counts code points)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def trim_space(s: Column) -> Column:
    """Trim leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def state_of_place(full_name: Column) -> Column:
    """State part of a place name: the text after the first comma, trimmed.

    ``'Austin, TX'`` gives ``'TX'``; a name without a comma is kept whole
    (``instr`` is 0, so the substring starts at 1).
    """
    start = F.instr(full_name, ",") + 1
    return trim_space(F.substr(full_name, start))
