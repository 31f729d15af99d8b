"""Line-level quality filtering that uses only built-in DataFrame functions and needs no shuffle.

Each line is evaluated independently, failing lines are removed, and a document that loses too much text is rejected.
The rules follow Raffel et al. (JMLR 2020) and Penedo et al., "The RefinedWeb dataset", 2023.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.spans import evaluate_once
from tillhouse.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lowercase boilerplate and navigation phrases in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "subscribe to our newsletter",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
)
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "next",
    "previous",
    "read more",
    "sign in",
    "log in",
    "share",
    "back to top",
    "skip to content",
    "startseite",
    "weiterlesen",
    "anmelden",
    "accueil",
    "lire la suite",
    "se connecter",
    "inicio",
    "leer más",
    "iniciar sesión",
)

_MENU_SEPARATOR_PATTERN = r"[|»›·•]| [>/] "
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]|[:;]\s*+$"""
_DECORATION_PATTERN = rf"{SYMBOL_PATTERN}{{2,}}|[!?]{{2,}}"


@dataclass(frozen=True)
class LineRules:
    """Line filtering rules and the maximum fraction of a document they may remove.

    navigation: a standalone menu item, or two or more separators, at least one per ``chars_per_separator`` characters.
    boilerplate: a line of up to ``boilerplate_chars`` characters that contains a boilerplate phrase.
    punctuation: no sentence terminator, or runs of symbols or ``!?`` that exceed ``max_decoration`` of the line length.
    """

    max_lost_share: float = 0.3
    chars_per_separator: int = 30
    boilerplate_chars: int = 200
    max_decoration: float = 0.1
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null. Blank lines always pass."""
        separator_count = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
        is_menu = separator_count >= F.greatest(
            F.lit(2), F.length(line) / self.chars_per_separator
        )
        is_menu_item = line.rlike(
            rf"(?iu)\A[\s\p{{Punct}}«»]*+{_build_alternation_pattern(self.navigation_phrases)}[\s\p{{Punct}}«»…]*+\z"
        )
        is_boilerplate = (F.length(line) <= self.boilerplate_chars) & F.lower(
            line
        ).rlike(_build_alternation_pattern(self.boilerplate_phrases))
        decoration_length = F.octet_length(line) - F.octet_length(
            F.regexp_replace(line, _DECORATION_PATTERN, "")
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_menu | is_menu_item, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN)
                | (decoration_length > self.max_decoration * F.length(line)),
                "punctuation",
            )
        )


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Apply ``rules`` to every row and add four result columns, replacing existing columns of the same name.

    ``clean_text`` is ``text`` with failing lines removed, ``failed_rules`` holds the sorted names of the failed rules,
    ``lost_share`` is the fraction of characters in non-blank lines that was removed, and ``kept`` is whether that
    fraction is within the limit. No rows are dropped.

    Null or blank text has a ``lost_share`` of zero but isn't ``kept``; null is treated as empty. Each row is
    evaluated independently and in full, so ids, duplicates and document length don't affect the result.
    """

    def evaluate_line(line: Column) -> Column:
        char_count = F.when(line.rlike(WORD_PATTERN), F.length(line)).otherwise(0)
        return F.struct(
            line.alias("line"),
            char_count.alias("chars"),
            rules.failure(line).alias("failure"),
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines["chars"], F.lit(0), lambda acc, char_count: acc + char_count
        )

    def summarise_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["failure"].isNull())
        removed_fraction = F.try_divide(
            count_chars(lines) - count_chars(valid_lines), count_chars(lines)
        )
        return F.struct(
            F.array_join(valid_lines["line"], "\n").alias("clean_text"),
            F.sort_array(F.array_distinct(F.array_compact(lines["failure"]))).alias(
                "failed_rules"
            ),
            F.coalesce(removed_fraction, F.lit(0.0)).alias("lost_share"),
            F.coalesce(removed_fraction <= rules.max_lost_share, F.lit(False)).alias(
                "kept"
            ),
        )

    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    # Use a generator so the summary is computed once per row, however many of its fields are used downstream.
    summary = F.inline(
        F.transform(F.array(F.transform(lines, evaluate_line)), summarise_lines)
    )
    evaluated = documents.select(F.struct("*").alias("document"), summary)
    document = F.col("document")
    for name in evaluated.columns[1:]:
        document = document.withField(name, F.col(name))
    return evaluated.select(document.alias("document")).select("document.*")


def text_statistics(text: Column) -> Column:
    """Return a struct of five text statistics, all zero for null input.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_words_in_repeated_trigrams(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return evaluate_once(split_words(text), compute_counts)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Candidates are found by sorting longs that pack the trigram hash in the high bits and its position in the low
    bits. Only those candidates are compared as strings.
    """

    def get_trigram(position: Column) -> Column:
        return F.slice(words, position, 3)

    def find_duplicates(sorted_items: Column, key) -> Column:
        def matches_neighbour(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_neighbour)

    def unpack_trigram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", get_trigram(position)).alias("triple"),
            position.alias("position"),
        )

    positions = F.sequence(F.lit(1), F.size(words) - 2)
    packed_keys = F.transform(
        positions,
        lambda position: F.shiftleft(F.hash(get_trigram(position)).cast("long"), 32)
        + position,
    )
    candidates = evaluate_once(
        F.sort_array(packed_keys),
        lambda arr: find_duplicates(arr, lambda n: F.shiftright(n, 32)),
    )
    trigrams = F.sort_array(F.transform(candidates, unpack_trigram))
    duplicates = evaluate_once(
        trigrams, lambda arr: find_duplicates(arr, lambda item: item["triple"])
    )
    covered_positions = F.transform(
        duplicates["position"],
        lambda position: F.array(position, position + 1, position + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"
