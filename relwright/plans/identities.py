"""One author behind a full and a shortened name, such as 'Smith, John' and 'Smith, J'.

A fore name of more than one character stands for one person. A shortened one is given to
the full name that it can shorten and whose company it keeps: every co-author they share,
and the whole team of an article, counts the more, the fewer articles show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relwright.operators.relational import deal
from relwright.sources.tables import stage

#: Accents and other marks that a decomposed letter carries.
MARKS = r"\p{M}+"


def _folded(name: Column) -> Column:
    """A name without case, accents and outer blanks."""
    plain = F.translate(F.lower(F.trim(name)), ACCENTED, PLAIN)
    return F.regexp_replace(plain, MARKS, "")


def _letters() -> tuple[str, str]:
    """Accented small letters up to U+024F and U+1E00 to U+1EFF, and the letters they are built on."""
    import unicodedata

    pairs = [(c, unicodedata.normalize("NFD", c)[0]) for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c == c.lower()]
    pairs = [(c, base) for c, base in pairs if base != c]
    return "".join(c for c, _ in pairs), "".join(base for _, base in pairs)


ACCENTED, PLAIN = _letters()


def resolve_author_names(signatures: DataFrame, article: list[str]) -> DataFrame:
    """``signatures`` with ``person``, equal for rows taken to be one human.

    ``signatures`` has last_name, fore_name and the columns ``article`` that identify an
    article; more columns are kept and play no part. Rows with a null name are left out.
    Persons are 64-bit hashes.

    A shortened name whose company fits no full name, or several equally well, is one person
    within the articles of the same team. Alone in its article it is a person of its own.
    """
    key = F.xxhash64(_folded(F.col("last_name")), F.substring(_folded(F.col("fore_name")), 1, 1))
    full = F.when(F.length("fore_name") > 1, F.xxhash64(F.lit("name"), "last_name", "fore_name"))
    names = F.collect_set(F.struct("last_name", "fore_name", key.alias("key"))).alias("names")
    team = F.when(F.size("names") > 1, F.xxhash64(F.lit("team"), F.array_sort("names.key")))
    articles = signatures.groupBy(F.xxhash64(*article).alias("_article")).agg(names)
    articles = stage(articles.withColumn("team", team), "author-teams")
    signed = articles.select("_article", "team", F.inline("names")).withColumn("full", full)

    # What a shortened name stands for follows from its team, so it is asked once for all articles of the team.
    members = signed.filter(F.col("team").isNotNull()).groupBy("team", "key").agg(
        F.min("full").alias("least"), F.max("full").alias("greatest"), F.bool_or(F.col("full").isNull()).alias("asked"))
    asked = stage(members, "author-members").filter("asked")
    # A full name that signs in the same team shares all of its company, and no other name shares as much.
    same_team = asked.filter(F.col("least").isNotNull()).select("team", "key", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("found"))
    found = same_team.unionByName(_found_by_company(asked.filter(F.col("least").isNull()).select("team", "key"), articles, signed))

    alone = F.xxhash64(F.lit("alone"), "_article", "key")
    among = F.when(F.col("team").isNotNull(), F.xxhash64(F.lit("team"), "team", "key")).otherwise(alone)
    short = signed.filter(F.col("full").isNull()).join(found, ["team", "key"], "left")
    persons = short.select("_article", "last_name", "fore_name", F.coalesce("found", among).alias("person"))
    kept = [c for c in signatures.columns if c != "person"]
    named = signatures.select(*kept, F.xxhash64(*article).alias("_article")).dropna(subset=["last_name", "fore_name"])
    return named.join(persons, ["_article", "last_name", "fore_name"], "left").select(*kept, F.coalesce(full, "person").alias("person"))


def _found_by_company(asked: DataFrame, articles: DataFrame, signed: DataFrame) -> DataFrame:
    """(team, key, found): the full name that shares most company with the shortened name ``key`` of a team.

    The signs of company are the keys of all who sign, and the team as a whole; a name's own key
    tells nothing. Pairs are made within a team, so work follows the length of author lists.
    They are made where all names of a key have met: only lists of signs are shuffled, never
    pairs or scores. Even the most frequent names are a few thousandths of all.
    """
    together = articles.filter(F.col("team").isNotNull()).select("team", F.array_append(F.array_distinct("names.key"), F.col("team")).alias("signs"))
    count, pairs = together.agg(F.count("*"), F.coalesce(F.sum(F.size("signs").cast("bigint") * F.size("signs")), F.lit(0))).first()
    weight = together.select(F.explode("signs").alias("sign")).groupBy("sign").agg(
        F.round(1000 * F.log(1 + F.lit(count) / F.count("*"))).cast("int").alias("weight"))
    teams = together.dropDuplicates(["team"])

    weighed = teams.join(asked.select("team").distinct(), "team", "left_semi").select("team", F.explode("signs").alias("sign")).join(weight, "sign")
    weighed = weighed.groupBy("team").agg(F.collect_list(F.struct("sign", "weight")).alias("signs"))
    wanted = asked.join(weighed, "team").select("key", "team", F.lit(None).cast("bigint").alias("full"), "signs.sign", "signs.weight")
    full = signed.filter(F.col("full").isNotNull()).join(asked.select("key").distinct(), "key", "left_semi").select("team", "key", "full").distinct()
    known = full.join(teams, "team").select("key", F.lit(None).cast("bigint").alias("team"), "full", F.col("signs").alias("sign"), F.array().cast("array<int>").alias("weight"))

    met = deal(wanted.unionByName(known), pairs, "key").select("key", "team", "full", F.inline(F.arrays_zip("sign", "weight")))
    by_sign = met.filter(F.col("sign") != F.col("key")).groupBy("key", "sign").agg(
        F.collect_set("full").alias("fulls"), F.collect_list(F.when(F.col("team").isNotNull(), F.struct("team", "weight"))).alias("teams"))
    shared = by_sign.select("key", "teams", F.explode("fulls").alias("full")).select("key", "full", F.inline("teams"))
    scores = shared.groupBy("key", "team", "full").agg(F.sum("weight").alias("score"))
    # The greatest and the smallest name with the best score: they differ when several fit equally well.
    best = scores.groupBy("key", "team").agg(F.max(F.struct("score", "full")).alias("a"), F.max(F.struct("score", F.bitwise_not("full").alias("full"))).alias("b"))
    return best.filter(F.col("a.full") == F.bitwise_not("b.full")).select("team", "key", F.col("a.full").alias("found"))
