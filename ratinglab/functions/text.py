"""Column expressions for splitting tip texts and tagging words.

Two splits are used on purpose. Vocabulary tokens split on the single space character only, so
tabs, line breaks and punctuation stay inside tokens and doubled spaces give empty tokens.
Words for tagging split on runs of space, tab, carriage return and line feed.

A word's part of speech comes from the first rule that applies:

1. the lower-cased word is in the lexicon -> the lexicon's tag
2. empty, or holds a character outside ASCII A-Z and a-z -> ``X``
3. starts upper-case -> ``NNP``
4. ends in ``ly`` -> ``RB``; ``ing`` -> ``VBG``; ``ed`` -> ``VBD``; ``ble`` -> ``JJ``;
   ``s`` but not ``ss`` -> ``NNS``
5. otherwise -> ``NN``

Only plain nouns (``NN``) feed the tip features; the tagger ignores context on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = " "
WORD_SEPARATOR_CLASS = "[ \t\r\n]"
WORD_SEPARATOR_REGEX = WORD_SEPARATOR_CLASS + "+"
NOUN_TAG = "NN"

# Suffix rules of the tagger, tested in this order after the lexicon, letter and case rules.
SUFFIX_TAGS = (("ly", "RB"), ("ing", "VBG"), ("ed", "VBD"), ("ble", "JJ"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(text: Column | str) -> Column:
    """Split on the single space character, keeping empty tokens."""
    return F.split(_c(text), TOKEN_SEPARATOR, -1)


def words(text: Column | str) -> Column:
    """Split on runs of whitespace; a leading or trailing run yields an empty word."""
    return F.split(_c(text), WORD_SEPARATOR_REGEX, -1)


def rule_tag(word: Column | str) -> Column:
    """Tag of a word by rules 2-5 (the lexicon rule is applied by a join)."""
    w = _c(word)
    tag = F.when((w == "") | w.rlike("[^A-Za-z]"), F.lit("X")).when(w.rlike("^[A-Z]"), F.lit("NNP"))
    for suffix, suffix_tag in SUFFIX_TAGS:
        tag = tag.when(w.endswith(suffix), F.lit(suffix_tag))
    tag = tag.when(w.endswith("s") & ~w.endswith("ss"), F.lit("NNS"))
    return tag.otherwise(F.lit(NOUN_TAG))


def word_tag(word: Column | str, lexicon_tag: Column | str) -> Column:
    """Final tag: the lexicon's tag when the lower-cased word is listed, else the rules."""
    return F.coalesce(_c(lexicon_tag), rule_tag(word))
