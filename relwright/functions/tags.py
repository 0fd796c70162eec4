"""Hashtags in file names: tag extraction and the clean object name.

A name is split at every single blank; the last piece is cut at its first '.'; every
piece after the first is a tag candidate, reduced to what follows its last '#'; empty
candidates are dropped. Tags keep case and accents and are literals, never patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_candidates(name: Column) -> Column:
    """Array of tags ('#' + text) in order of appearance, repeats removed."""
    pieces = F.split(name, " ", -1)
    n = F.size(pieces)
    last_cut = F.substring_index(F.element_at(pieces, -1), ".", 1)
    cut = F.concat(F.slice(pieces, 1, n - 1), F.array(last_cut))
    rest = F.slice(cut, 2, F.greatest(n - 1, F.lit(1)))
    rest = F.when(n > 1, rest).otherwise(F.array().cast("array<string>"))
    stripped = F.transform(rest, lambda p: F.substring_index(p, "#", -1))
    kept = F.filter(stripped, lambda t: t != "")
    return F.array_distinct(F.transform(kept, lambda t: F.concat(F.lit("#"), t)))


def reject_reason(name: Column, tags: Column) -> Column:
    """'no_tags', 'no_space' or null before the clean name is judged."""
    first_piece = F.split(name, " ", -1)[0]
    rest_has_hash = F.instr(F.substring(name, F.length(first_piece) + 1, 1 << 30), "#") > 0
    return (
        F.when(~name.contains("#"), F.lit("no_tags"))
        .when(~rest_has_hash, F.lit("no_space"))
        .when(F.size(tags) == 0, F.lit("no_tags"))
    )


def clean_name(name: Column, tags: Column) -> Column:
    """Remove the first literal occurrence of each tag in order, then blanks and '#'."""

    def drop_first(acc, tag):
        at = F.instr(acc, tag)
        return F.when(
            at > 0,
            F.concat(F.substring(acc, 1, at - 1), F.substring(acc, at + F.length(tag), 1 << 30)),
        ).otherwise(acc)

    without_tags = F.aggregate(tags, name, drop_first)
    return F.translate(without_tags, " #", "")
