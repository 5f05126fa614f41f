"""Column expressions for post text: HTML entity decoding and social-media tokenisation.

Both run as built-in Spark expressions (regular expressions, higher-order array functions
and a literal map), so they stay in the JVM and scale with the number of executors.

Tokenisation scans the decoded text left to right; at each position the first of eleven
token classes that matches wins, and unmatched white space is skipped:

1. phone numbers, 2. http(s) URLs, 3. emoticons, 4. markup tags, 5. @mentions,
6. hashtags, 7. words of ASCII letters with inner ``'``, ``-`` or ``_``, 8. numbers with
one separator, 9. runs of word characters, 10. ellipses, 11. any other single character.

Tokens that contain a URL keep their case; all others are lowercased unless the caller
asks to preserve case.  Matching is case-insensitive in the sense of Python's ``re.I``;
the character classes below spell that out explicitly (including the four non-ASCII
letters that fold into ASCII: U+0130, U+0131, U+017F and U+212A), because the JVM's own
case-insensitive mode folds them differently.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it for str.isspace().
WS = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}")
SPACE = "[" + WS + "]"
NON_SPACE = "[^" + WS + "]"
# Word characters: Unicode letters, numbers and underscore.
WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
# ASCII letters, plus the non-ASCII letters that case-fold into them.
LETTER = r"[a-zA-Z\x{130}\x{131}\x{17F}\x{212A}]"
LETTER_OR_INNER = r"[a-zA-Z\x{130}\x{131}\x{17F}\x{212A}'\-_]"

PHONE = (
    r"(?:\+?[01][\-" + WS + r".]*)?"
    r"(?:\(?" + DIGIT + r"{3}[\-" + WS + r".)]*)?"
    + DIGIT + r"{3}[\-" + WS + r".]*" + DIGIT + r"{4}"
)
# URL body: ASCII letters, '!' and the range '$'..'_' (digits, upper case, most
# punctuation).  Written as one flat class so long URLs never recurse in the matcher.
URL = r"[hH][tT][tT][pP][sS\x{17F}]?://[!$-_a-z\x{130}\x{131}\x{17F}\x{212A}]+"
_EYES = r"[:;=8]"
_NOSE = r"[\-oO*']"
_MOUTH = r"[)\](\[dDpP/:}{@|\\]"
EMOTICON = (r"[<>]?" + _EYES + _NOSE + "?" + _MOUTH
            + "|" + _MOUTH + _NOSE + "?" + _EYES + r"[<>]?")
TAG = r"<[^>]+>"
MENTION = "@" + WORD + "+"
HASHTAG = "#+" + WORD + r"[\p{L}\p{N}_'\-]*" + WORD
COMPOUND = LETTER + LETTER_OR_INNER + "+" + LETTER
NUMBER = r"[+\-]?" + DIGIT + r"+[,/.:\-]" + DIGIT + r"+[+\-]?"
WORDS = WORD + "+"
# Two or more dots with optional white space between: a dot, any dots or white space,
# and a final dot (flat classes again, so a long run of dots cannot overflow the stack).
ELLIPSIS = r"\.[." + WS + r"]*\."
OTHER = NON_SPACE

TOKEN_CLASSES = (PHONE, URL, EMOTICON, TAG, MENTION, HASHTAG, COMPOUND, NUMBER, WORDS,
                 ELLIPSIS, OTHER)
TOKEN_PATTERN = "|".join("(?:" + c + ")" for c in TOKEN_CLASSES)

DECIMAL_ENTITY = r"&#[0-9]+;"
NAMED_ENTITY = r"&[A-Za-z0-9_]+;"
MAX_CODE_POINT = 0x10FFFF


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL text of the literal map from HTML 4 entity name to its character (the standard
# 252 names); built once, parsed by Spark as a single expression.
_ENTITY_MAP_SQL = "map(" + ", ".join(
    _sql_string(name) + ", " + _sql_string(chr(code))
    for name, code in sorted(html.entities.name2codepoint.items())) + ")"


def _entity_map() -> Column:
    """Literal map from HTML 4 entity name to its character."""
    return F.expr(_ENTITY_MAP_SQL)


def code_point_char(n: Column) -> Column:
    """The one-character string for code point ``n``; NULL for surrogates or out of range.
    The decoder drops one leading byte-order mark, so one is put before every character."""
    ok = n.isNotNull() & (n <= MAX_CODE_POINT) & ~n.between(0xD800, 0xDFFF)
    return F.when(ok, F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(n), 8, "0"))), "UTF-32"))


def decode_entities(text: Column) -> Column:
    """Resolve HTML entities the way the tokenizer expects.

    1. Each distinct decimal entity ``&#N;`` is replaced everywhere by code point N, in
       order of first occurrence, when N is a valid non-surrogate code point.
    2. In that result, each distinct ``&name;`` other than ``&amp;`` that is an HTML 4
       entity name is replaced by its character; unknown names stay.
    3. If step 2 saw any ``&name;`` other than ``&amp;``, every ``&amp;`` becomes
       ``" and "``; otherwise ``&amp;`` stays as it is.
    Text without ``&`` is returned untouched without evaluating any of this.
    """
    decimals = F.array_distinct(F.regexp_extract_all(text, F.lit(DECIMAL_ENTITY), 0))

    def replace_decimal(acc: Column, ent: Column) -> Column:
        digits = F.substring(ent, F.lit(3), F.length(ent) - 3)
        char = code_point_char(digits.try_cast("bigint"))
        return F.when(char.isNull(), acc).otherwise(F.replace(acc, ent, char))

    step1 = F.aggregate(decimals, text, replace_decimal)
    names = F.filter(F.array_distinct(F.regexp_extract_all(step1, F.lit(NAMED_ENTITY), 0)),
                     lambda e: e != F.lit("&amp;"))
    entity_map = _entity_map()

    def replace_named(acc: Column, ent: Column) -> Column:
        char = F.try_element_at(entity_map, F.substring(ent, F.lit(2), F.length(ent) - 2))
        return F.when(char.isNull(), acc).otherwise(F.replace(acc, ent, char))

    step2 = F.aggregate(names, step1, replace_named)
    step3 = F.when(F.size(names) > 0, F.replace(step2, F.lit("&amp;"), F.lit(" and "))) \
        .otherwise(step2)
    return F.when(F.instr(text, "&") > 0, step3).otherwise(text)


def contains_url(token: Column) -> Column:
    """True when the token contains an http(s) URL match anywhere (a plain substring
    test rules out almost every token before the regular expression runs)."""
    return F.when(token.contains("://"), token.rlike(URL)).otherwise(F.lit(False))


def tokenize(text: Column, preserve_case: bool = False) -> Column:
    """Ordered token list of already-decoded text (see the module docstring)."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    if preserve_case:
        return tokens
    return F.transform(tokens, lambda t: F.when(contains_url(t), t).otherwise(F.lower(t)))


def tokenize_text(text: Column, preserve_case: bool = False) -> Column:
    """Decode entities, then tokenise: the full path from raw post text to tokens."""
    return tokenize(decode_entities(text), preserve_case)
