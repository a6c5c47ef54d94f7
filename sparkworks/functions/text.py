"""Text column expressions: normalisation, masking and tokenising.

All of these are built-in Spark SQL functions (``regexp_replace``, ``split``,
``filter``, ``transform``), so they run inside the JVM over whole texts with no
Python per row. Patterns use Java regular expressions, where ``\\w`` is
``[A-Za-z0-9_]`` and ``\\d`` is ``[0-9]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders written in place of recognised spans; their spelling is part of the output format.
EMOTICON_TOKEN = " normalizedemonicon "
URL_TOKEN = " normalizedurl "
EMAIL_TOKEN = " normalizedemailadress "
CURRENCY_TOKEN = " normalizedcurrencysymbol "
NUMBER_TOKEN = " normalizednumber "

# The emoticons recognised by the cleaner, as literal strings.
EMOTICONS = [":-)", ":)", ":D", ":o)", ":]", ":3", ":c)", ":>", "=]", "8)"]
# Web addresses: an optional scheme, "www.", a host word and one of three endings.
URL_PATTERN = r"(http://|https://)?www\.\w+?\.(de|com|co.uk)"
# E-mail addresses as the cleaner defines them; ".*" runs to the line's last ending.
EMAIL_PATTERN_PLAIN = r"\w+(\.|-)*\w+@.*\.(com|de|uk)"
# The same matches, written so a long word cannot make the matcher backtrack: a match
# always starts at a word start, and the local part is word chars, optionally one run
# of dots or hyphens, then word chars (two at least without the run).
EMAIL_PATTERN = r"(?<!\w)(?:\w++[.-]++\w++|\w{2,}+)@.*\.(?:com|de|uk)"
CURRENCY_PATTERN = "[$€£]"
# The nine named HTML entities that are deleted; "&nbsp;" is kept.
HTML_ENTITIES = ["lt", "gt", "amp", "cent", "pound", "yen", "euro", "copy", "reg"]
ENTITY_PATTERN = "&(" + "|".join(HTML_ENTITIES) + ");"
NUMBER_PATTERN = r"\d+"
# Punctuation and special characters that become spaces.
PUNCTUATION_PATTERN = r"[.,:\-!?\n\t%#*|=()\"></]"
EDGE_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _literal_alternation(literals: Sequence[str]) -> str:
    return "(" + "|".join(r"\Q" + s + r"\E" for s in literals) + ")"


def normalize_pattern(text: Column, pattern: str, token: str) -> Column:
    """Replace every match of ``pattern`` by ``token``."""
    return F.regexp_replace(text, pattern, token.replace("\\", "\\\\").replace("$", "\\$"))


def normalize_emoticons(text: Column, token: str = EMOTICON_TOKEN) -> Column:
    return normalize_pattern(text, _literal_alternation(EMOTICONS), token)


def normalize_urls(text: Column, token: str = URL_TOKEN) -> Column:
    return normalize_pattern(text, URL_PATTERN, token)


def normalize_emails(text: Column, token: str = EMAIL_TOKEN) -> Column:
    return normalize_pattern(text, EMAIL_PATTERN, token)


def normalize_currency(text: Column, token: str = CURRENCY_TOKEN) -> Column:
    return normalize_pattern(text, CURRENCY_PATTERN, token)


def strip_html_entities(text: Column) -> Column:
    return F.regexp_replace(text, ENTITY_PATTERN, "")


def normalize_numbers(text: Column, token: str = NUMBER_TOKEN) -> Column:
    return normalize_pattern(text, NUMBER_PATTERN, token)


def strip_punctuation(text: Column) -> Column:
    """Punctuation becomes spaces, space runs collapse, trailing spaces go."""
    spaced = F.regexp_replace(F.regexp_replace(text, PUNCTUATION_PATTERN, " "), " +", " ")
    return F.regexp_replace(spaced, " +\\z", "")


def trim_control(text: Column) -> Column:
    """Remove characters up to U+0020 at both ends."""
    return F.regexp_replace(text, EDGE_CONTROL_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Lower-case, then emoticons, URLs, e-mails, currency, entities, numbers, punctuation, trim."""
    out = F.lower(text)
    out = normalize_emoticons(out)
    out = normalize_urls(out)
    out = normalize_emails(out)
    out = normalize_currency(out)
    out = strip_html_entities(out)
    out = normalize_numbers(out)
    out = F.regexp_replace(F.regexp_replace(out, PUNCTUATION_PATTERN, " "), " +", " ")
    return trim_control(out)


def mask_contacts(text: Column) -> Column:
    """Web addresses, then e-mail addresses, replaced by placeholders; case kept."""
    return normalize_emails(normalize_urls(text))


def count_matches(text: Column, pattern: str) -> Column:
    """Number of non-overlapping leftmost matches of ``pattern``."""
    return F.regexp_count(text, F.lit(pattern)).cast("int")


def alpha_tokens(text: Column) -> Column:
    """Split at every single space, lower-case, keep pieces made only of a to z (in order).

    A null text gives an empty list.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), " ", -1)
    return F.filter(F.transform(pieces, F.lower), lambda t: t.rlike(r"\A[a-z]+\z"))


def letter_digit_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters and decimal digits, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def title_phrase(title: Column) -> Column:
    """The words of a film title as people write it: "Vale, The (1972)" gives "the vale"; empty without words."""
    name = F.regexp_replace(F.regexp_replace(title, r"\s+\z", ""), r"\s*\(\d{4}\)\z", "")
    name = F.regexp_replace(name, r"(?s)\A(.*), The\z", "The $1")
    return F.array_join(F.transform(letter_digit_runs(name), F.lower), " ")


def content_tokens(text: Column, stop_words: Sequence[str] = (), min_length: int = 3) -> Column:
    """Letter-only runs of at least ``min_length`` characters, not stop words, lower-cased.

    Stop words are compared before lower-casing.
    """
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None

    def keep(t: Column) -> Column:
        wanted = t.rlike(r"\A\p{L}+\z") & (F.length(t) >= min_length)
        return wanted & ~F.array_contains(stops, t) if stops is not None else wanted

    return F.transform(F.filter(letter_digit_runs(text), keep), F.lower)


def whitespace_words(text: Column) -> Column:
    """Words as maximal runs of characters other than space, tab, LF, CR, FF and VT."""
    return F.filter(F.split(text, "[ \\t\\n\\r\\f\\x0B]+", -1), lambda w: w != "")
