"""Language identification by a weighted vote, as a native expression.

For each of English, French, German and Spanish a text scores
``3 x stop-word hits + letter-cue hits``:

* stop-word hits: lower-cased letter runs found in that language's stop list
  (Spark's lists, minus words the four languages share), the strongest
  signal in running prose;
* letter cues: counts of letters and letter groups typical of the language
  (diacritics, ``sch``, ``ción``, ``eux``, ``th``), which still speak when a
  text is a list of names or fragments with few function words.

The best score wins; ties go to the earlier language in ``LANGUAGES``; a text
that scores nothing anywhere is ``und``.  Everything is one projection over
the text, so detection adds no shuffle and stays inside the JVM.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

LANGUAGES = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}
UNDETERMINED = "und"

# Letters and letter groups typical of each language (Java regular expressions).
LETTER_CUES = {
    "en": "th|wh|ght|ly\\b",
    "fr": "[èêçàâîôûëœ]|eux|eau|oi",
    "de": "[äöüß]|sch|ung|keit|lich|ei",
    "es": "[ñáíóú¿¡]|ción|ll|rr|os\\b",
}
STOP_WORD_WEIGHT = 3
CUE_WEIGHT = 1


@lru_cache(maxsize=None)
def _vocabularies() -> dict[str, tuple[str, ...]]:
    """Each language's stop words that no other of the four languages shares."""
    lists = {code: {w for w in StopWordsRemover.loadDefaultStopWords(name) if "'" not in w}
             for code, name in LANGUAGES.items()}
    unique = {}
    for code, words in lists.items():
        others = set().union(*(lists[c] for c in lists if c != code))
        unique[code] = tuple(sorted(words - others))
    return unique


def _member_of(words):
    listed = list(words)
    return lambda t: t.isin(listed)


def stop_words_found(lowered: Column) -> Column:
    """The text's words that are a stop word of any of the languages."""
    return F.filter(F.split(lowered, "[^\\p{L}]+"), _member_of(w for words in _vocabularies().values() for w in words))


def language_scores(lowered: Column, found: Column) -> dict[str, Column]:
    """Score of each language for a lower-cased text and its ``stop_words_found``."""
    vocab = _vocabularies()
    return {code: F.size(F.filter(found, _member_of(vocab[code]))) * STOP_WORD_WEIGHT
            + F.regexp_count(lowered, F.lit(LETTER_CUES[code])) * CUE_WEIGHT
            for code in LANGUAGES}


def detect_language(col: Column) -> Column:
    """Code of the most likely language among en, fr, de, es, or ``und``.

    One ``greatest`` over (score, order, code) candidates evaluates every
    score once.  The ``und`` candidate scores 0 but ranks first among
    equals, so it wins exactly when no language scores anything.  The
    candidates are made inside a function of the text's parts, so that these
    are split off once, not for each language.
    """
    def best(text: Column) -> Column:
        ranked = [F.struct(score.alias("n"), F.lit(-i).alias("order"), F.lit(code).alias("code"))
                  for i, (code, score) in enumerate(language_scores(text["lowered"], text["found"]).items())]
        undetermined = F.struct(F.lit(0).alias("n"), F.lit(1).alias("order"), F.lit(UNDETERMINED).alias("code"))
        return F.greatest(*ranked, undetermined)["code"]

    lowered = F.lower(col)
    parts = F.array(F.struct(lowered.alias("lowered"), stop_words_found(lowered).alias("found")))
    return F.when(col.isNull(), F.lit(UNDETERMINED)).otherwise(F.transform(parts, best)[0])


def is_english(col: Column) -> Column:
    """True when the text is detected as English; never null."""
    return F.coalesce(detect_language(col) == F.lit("en"), F.lit(False))
