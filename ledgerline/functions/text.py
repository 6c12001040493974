"""Text cleaning and case mapping with Unicode *simple* (one-to-one) mappings.

Spark's ``lower``/``upper`` follow Java's full mappings: upper-casing ``ß``
gives ``SS``, lower-casing ``İ`` gives ``i`` plus a combining dot, and a final
``Σ`` becomes ``ς``. Text keys here must keep one character per character, so
the few characters whose full mapping differs are translated first. The sets
are derived from Python's Unicode tables by a rule, not written out by hand.
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends when cleaning text: the space, no-break
# space, ogham space mark, the en quad to hair space range, narrow no-break
# space, medium mathematical space and ideographic space. Tabs and newlines
# are kept.
CLEAN_TRIM_CHARS = "   " + "".join(chr(c) for c in range(0x2000, 0x200B)) \
    + "  　"

# Text hashed in place of a NULL natural key by surrogate_key.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Simple lower-case of the two characters whose Java mapping is not simple:
# capital I with dot above, and capital sigma (Java picks final sigma by context).
_LOWER_FROM = "İΣ"
_LOWER_TO = "iσ"

# First code point of the placeholder range used while upper-casing; it lies in
# supplementary private use area B, which carries no case mapping.
_PLACEHOLDER_BASE = 0x100000


@functools.lru_cache(maxsize=1)
def _upper_special() -> tuple[str, str, str]:
    """Characters whose full upper-case mapping is longer than one character.

    Returns (originals, placeholders, simple upper-case results). The simple
    mapping of such a character is the single character whose lower case it
    is (so ``ß`` maps to ``ẞ`` and ``ᾳ`` to ``ᾼ``), or the character itself.
    """
    lower_of = {}
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        low = ch.lower()
        if len(low) == 1 and low != ch and low not in lower_of:
            lower_of[low] = ch
    originals, results = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if len(ch.upper()) > 1:
            originals.append(ch)
            results.append(lower_of.get(ch, ch))
    placeholders = [chr(_PLACEHOLDER_BASE + i) for i in range(len(originals))]
    return "".join(originals), "".join(placeholders), "".join(results)


def simple_lower(c: Column | str) -> Column:
    """Lower-case with the Unicode simple mapping (``İ`` -> ``i``, ``Σ`` -> ``σ``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(c, _LOWER_FROM, _LOWER_TO))


def simple_upper(c: Column | str) -> Column:
    """Upper-case with the Unicode simple mapping, ``ß`` becoming ``ẞ``.

    Characters with a multi-character full mapping are parked on placeholders
    so ``upper`` leaves them alone, then replaced by their simple upper case.
    """
    c = F.col(c) if isinstance(c, str) else c
    originals, placeholders, results = _upper_special()
    return F.translate(F.upper(F.translate(c, originals, placeholders)), placeholders, results)


def clean_text(c: Column | str) -> Column:
    """Lower-case, strip the space characters above, and turn '' into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.btrim(simple_lower(c), F.lit(CLEAN_TRIM_CHARS))
    return F.nullif(stripped, F.lit(""))


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of a natural key's text; NULL hashes a fixed sentinel."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(F.coalesce(c.cast("string"), F.lit(NULL_KEY_SENTINEL)))


def phone_digits(phone: Column) -> Column:
    """The digits of a phone number without a leading 1 of eleven, or NULL if it has none."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.nullif(national, F.lit(""))
