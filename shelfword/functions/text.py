"""Native column expressions for text cleaning, tokenization and stemming."""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfword.config import STEM_ENDINGS

# Unicode whitespace and the four ASCII separators, as characters and as a regex class body.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
# These match a whitespace character and a character that is neither whitespace nor a letter. The
# first part of each pattern is only an optimization that rules out most characters early.
_SEPARATOR_PATTERN = rf"[[^а-я]&&[{_WHITESPACE_CLASS}]]"
_NOISE_PATTERN = rf"[[^а-я]&&[^\p{{L}}{_WHITESPACE_CLASS}]]"


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's default ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column) -> Column:
    """Sanitize a TSV field: replace tabs and line breaks with spaces and trim; null if empty."""
    return empty_as_null(strip(F.regexp_replace(text, r"[\t\r\n]", " ")))


def words(text: Column | str) -> Column:
    """Split text into lowercase words, keeping punctuation. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATOR_PATTERN), ""
    )


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and remove everything except letters and whitespace."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOISE_PATTERN, "")


def split_letter_tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens with non-letters removed. Tokens may be empty."""
    return F.split(normalise_text(text), _SEPARATOR_PATTERN)


def build_alternation_pattern(endings: Sequence[str]) -> str:
    """Build a regex group that matches any of the given literal strings."""
    return f"(?:{'|'.join(map(re.escape, endings))})" if endings else "(?!)"


def stem(word: Column, endings: Sequence[str] = STEM_ENDINGS) -> Column:
    """Stem a lowercase word by removing the longest ending that leaves at least 3 characters."""
    return F.regexp_replace(
        word, rf"^(.{{3,}}?){build_alternation_pattern(endings)}\z", "$1"
    )


def stem_words(word_list: Column, endings: Sequence[str] = STEM_ENDINGS) -> Column:
    return F.transform(word_list, lambda word: stem(word, endings))


def to_sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def format_word_list(word_list: Column | str) -> Column:
    """Join words into a comma-separated string for display."""
    return F.array_join(word_list, ", ")


def format_template(template: str, **values: Column) -> Column:
    """Substitute column values into a template's ``{name}`` placeholders."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat(*parts)
