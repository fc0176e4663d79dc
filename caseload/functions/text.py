"""Text predicates and splitters.

"Blank" means the space character, as Spark's ``trim`` defines it: tabs and other
whitespace are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions._util import as_col


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing spaces; null stays null."""
    return F.trim(as_col(c))


def has_phrase(c: Column | str, phrase: str) -> Column:
    """True when the text contains ``phrase``, ignoring case. Null text gives null (never kept)."""
    return F.lower(as_col(c)).contains(phrase.lower())


def word_pattern(words: Iterable[str]) -> str:
    """A Java regex matching any of ``words`` as a whole word.

    A whole word has no letter, digit or underscore right before or after it, so
    ``gun-like`` contains ``gun`` while ``handgun`` and ``guns`` do not.
    """
    alternatives = "|".join(re.escape(w) for w in words)
    return rf"(?<![\p{{L}}\p{{Nd}}_])(?:{alternatives})(?![\p{{L}}\p{{Nd}}_])"


def has_word(c: Column | str, words: Iterable[str]) -> Column:
    """True when the lower-cased text holds any of ``words`` as a whole word."""
    words = [w.lower() for w in words]
    if not words:
        return F.lit(False)
    return F.lower(as_col(c)).rlike(word_pattern(words))


def tokens(c: Column | str) -> Column:
    """Blank-separated tokens in order; runs of blanks and outer blanks give no empty token.

    Null text gives a null array, which ``explode`` turns into no rows.
    """
    return F.array_remove(F.split(as_col(c), " +"), "")


def normalize_blanks(c: Column | str) -> Column:
    """Lower-cased text with outer blanks removed and inner runs of blanks made one space."""
    return F.lower(F.trim(F.regexp_replace(as_col(c), " +", " ")))


def address(c: Column | str) -> Column:
    """A street address in upper case without outer blanks, inner runs of blanks made one; null when empty."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(as_col(c), " +", " "))), F.lit(""))


def _first_space(c: Column) -> Column:
    return F.instr(c, " ")


def code_part(line: Column | str) -> Column:
    """The text before the first space of a code-list line, trimmed.

    A line without a space gives the whole line trimmed; a line starting with a space gives ''.
    """
    c = as_col(line)
    pos = _first_space(c)
    return F.trim(F.when(pos == 0, c).otherwise(F.substring(c, F.lit(1), pos - 1)))


def description_part(line: Column | str) -> Column:
    """The text after the first space of a code-list line, trimmed; null when there is no space."""
    c = as_col(line)
    pos = _first_space(c)
    return F.when(pos > 0, F.trim(F.substring(c, pos + 1, F.length(c))))
