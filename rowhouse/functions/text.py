"""Text clean-up expressions for listing fields.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; null input gives null output unless stated otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split() sees it: tab to carriage return,
# U+001C-001F, space, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's trim() removes spaces only, so listing text uses this set.
WS_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Emoji blocks removed from titles and descriptions: regional indicators U+1F1E0-1F1FF,
# pictographs and emoticons U+1F300-1F64F, transport U+1F680-1F6FF, and miscellaneous
# symbols and dingbats U+2600-27BF.
EMOJI_CLASS = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{2600}-\x{27BF}]"

# The precomposed (NFC) Vietnamese letters that are not plain ASCII, lower case: each
# vowel a ă â e ê i o ô ơ u ư y under the tones level, grave, acute, hook above, tilde and
# dot below (the unmarked a e i o u y are ASCII and left out), then đ.
VIETNAMESE_LOWER = (
    "à á ả ã ạ "
    "ă ằ ắ ẳ ẵ ặ "
    "â ầ ấ ẩ ẫ ậ "
    "è é ẻ ẽ ẹ "
    "ê ề ế ể ễ ệ "
    "ì í ỉ ĩ ị "
    "ò ó ỏ õ ọ "
    "ô ồ ố ổ ỗ ộ "
    "ơ ờ ớ ở ỡ ợ "
    "ù ú ủ ũ ụ "
    "ư ừ ứ ử ữ ự "
    "ỳ ý ỷ ỹ ỵ "
    "đ"
).replace(" ", "")


def vietnamese_letters() -> str:
    """The 134 precomposed Vietnamese letters that are not plain ASCII, both cases."""
    return VIETNAMESE_LOWER + VIETNAMESE_LOWER.upper()


def code_point_ranges(chars: str) -> str:
    """A regex class body for a set of characters, consecutive code points merged into
    ranges."""
    cps = sorted(set(map(ord, chars)))
    spans = []
    start = prev = cps[0]
    for cp in cps[1:]:
        if cp != prev + 1:
            spans.append((start, prev))
            start = cp
        prev = cp
    spans.append((start, prev))
    return "".join(
        f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in spans
    )


def fast_class_body(chars: str) -> str:
    """A regex class body that Java's engine tests quickly.

    Java compiles the single characters below U+0100 of a class into one bitmap lookup,
    but tests every range and every other character as a separate predicate, one after
    another. So the Latin-1 members are listed one by one and the rest as merged ranges.
    """
    low = sorted(c for c in set(chars) if ord(c) < 0x100)
    high = "".join(c for c in set(chars) if ord(c) >= 0x100)
    singles = "".join(f"\\x{{{ord(c):x}}}" for c in low)
    return singles + (code_point_ranges(high) if high else "")


# Characters kept by keep_allowed_chars: ASCII letters and digits, tab to carriage
# return, space, '.', ',' and the Vietnamese letters.
ALLOWED_CHARS = (
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789\t\n\x0b\x0c\r .,"
    + vietnamese_letters()
)
DISALLOWED_CLASS = "[^" + fast_class_body(ALLOWED_CHARS) + "]+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (see ``WS_CLASS``)."""
    return F.regexp_replace(c, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")


def strip_layout(c: Column, tabs: bool = True) -> Column:
    """Delete newlines (and tabs unless ``tabs=False``), then strip both ends.

    Adjacent words fuse where a newline separated them; blank input gives ``''``.
    """
    deleted = "\n\t" if tabs else "\n"
    return strip_ws(F.translate(c, deleted, ""))


def collapse_whitespace(c: Column) -> Column:
    """Replace each whitespace run by one space; an empty result becomes null."""
    return F.nullif(F.regexp_replace(c, WS_CLASS + "+", " "), F.lit(""))


def split_location(c: Column) -> tuple[Column, Column]:
    """Split a card location into (district, city) at commas, both stripped.

    The city is null when the location has no comma; later parts are ignored.
    """
    parts = F.split(c, ",")
    district = strip_ws(F.get(parts, 0))
    city = strip_ws(F.get(parts, 1))
    return district, city


def street_name(address: Column) -> Column:
    """Street from an address line: drop every 'Đường', keep text before the first comma.

    ``address`` must already be collapsed (null when blank).
    """
    without_word = strip_ws(F.replace(address, F.lit("Đường"), F.lit("")))
    return strip_ws(F.substring_index(without_word, ",", 1))


def strip_emoji(c: Column) -> Column:
    """Delete code points of the emoji blocks in ``EMOJI_CLASS``; nothing else changes."""
    return F.regexp_replace(c, EMOJI_CLASS, "")


def contains_emoji(c: Column) -> Column:
    """True when the text holds an emoji of ``EMOJI_CLASS``; false for null."""
    return F.coalesce(c.rlike(EMOJI_CLASS), F.lit(False))


def keep_allowed_chars(c: Column, extra_letters: str = "") -> Column:
    """Keep ASCII letters and digits, whitespace, '.', ',' and Vietnamese letters.

    No normalisation happens first, so decomposed accents are deleted; no trimming.
    ``extra_letters`` widens the allowed set (for example the combining tone marks
    U+0300, U+0301, U+0303, U+0309 and U+0323 to keep decomposed Vietnamese text).
    """
    if not extra_letters:
        return F.regexp_replace(c, DISALLOWED_CLASS, "")
    return F.regexp_replace(c, "[^" + fast_class_body(ALLOWED_CHARS + extra_letters) + "]+", "")


def clean_text(c: Column) -> Column:
    """Emoji removal followed by the allowed-character filter (titles, descriptions).

    No emoji is an allowed character, so the filter alone gives exactly the result of
    both steps, in one pass over the text.
    """
    return keep_allowed_chars(c)


def digits_only(c: Column) -> Column:
    """Delete every character other than ASCII 0-9 (decimal separators included)."""
    return F.regexp_replace(c, "[^0-9]", "")


def has_non_digit(c: Column) -> Column:
    """True when the text contains a character other than ASCII 0-9; null stays null."""
    return c.rlike("[^0-9]")


def legal_status_prefix(c: Column, sep: str = "/", trim: bool = False) -> Column:
    """Text before the first ``sep``; untrimmed unless ``trim=True``."""
    prefix = F.substring_index(c, sep, 1)
    return strip_ws(prefix) if trim else prefix
