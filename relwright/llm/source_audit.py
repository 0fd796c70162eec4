"""How far the sources of each language diverge in their choice of words.

Terms are counted in columns: inside ``mapInArrow``, Arrow's own functions lower-case and
split the texts, encode the terms as numbers and count them by hash, so a task hands on one
row per source and term. The merged counts are dealt into shards by term; each shard holds
all sources for its terms and adds up its part of every divergence with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relwright.sources.tables import read_table, stage

#: What separates terms: all ASCII characters but letters.
GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no share is zero; shares are parts of SCALE.
SMOOTHING, SCALE = 5, 10**9
#: Terms listed for each source.
LISTED = 50
#: Bytes of text split at once, rows of counts that a task holds back, and rows of counts in a shard.
SPLIT, HELD, SHARD = 1 << 23, 1 << 18, 1 << 16
COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(rows: pa.Table) -> pa.Table:
    """COUNTS of the rows (lang, source, text), and for each source a row with the empty term and its documents.

    ``n`` counts occurrences and ``docs`` the documents that hold the term.
    """
    rows = pa.table([pc.fill_null(rows[c], "").combine_chunks() for c in ("lang", "source", "text")], ["lang", "source", "text"])
    sources = rows.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])
    marks = pa.table([sources["lang"], sources["source"], pa.array([""] * len(sources), "string"), pa.array(np.zeros(len(sources), np.int64)), sources["count_all"]], ["lang", "source", "term", "n", "docs"])
    split = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), GAP).combine_chunks()
    split = split if isinstance(split, pa.Array) else pa.concat_arrays(split.chunks)
    terms = pa.table([pc.list_parent_indices(split), pc.list_flatten(split)], ["row", "term"])
    terms = terms.filter(pc.not_equal(terms["term"], ""))
    if not len(terms):
        return marks
    coded = terms["term"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    inside = pa.table([terms["row"], coded.indices], ["row", "code"]).group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    named = pa.table([rows["lang"].take(inside["row"]), rows["source"].take(inside["row"]), inside["code"], inside["count_all"]], ["lang", "source", "code", "n"])
    found = named.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    counts = pa.table([found["lang"], found["source"], coded.dictionary.take(found["code"]), found["n_sum"], found["count_all"]], ["lang", "source", "term", "n", "docs"])
    return pa.concat_tables([marks, counts])


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's rows, merged as they come and handed on once there are HELD of them."""
    held: list[pa.Table] = []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        sizes = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SPLIT)) + 1).tolist(), len(rows)] if len(rows) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            held.append(count_terms(rows.slice(a, b - a)))
            if sum(map(len, held)) > HELD:
                held = [_merge(held)]
                if len(held[0]) > HELD // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merge(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """COUNTS over all rows (lang, source, text), stored. Nulls count as empty texts and names."""
    rows = docs.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")])
    partial = rows.mapInArrow(_partial_counts, COUNTS)
    return stage(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / total), for counts up to total < 2**53: by long division, three digits at a time."""
    whole, rest = np.zeros(np.broadcast(counts, total).shape, np.int64), counts
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def _shard_parts(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """One shard of one language: the part of each pair's divergence, and the leading terms of each source."""
    names, sizes = sources["source"].to_pylist(), sources["size"].to_numpy()
    order = np.argsort(np.array([x.encode() for x in names], object), kind="stable")
    names, sizes = [names[i] for i in order], sizes[order]
    lang, terms_kept = sources["lang"][0].as_py(), sources["kept"][0].as_py()
    pairs = np.zeros((len(names), len(names)), np.int64)
    coded = counts["term"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    codes, terms = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    rows = pc.index_in(counts["source"].combine_chunks(), pa.array(names, "string")).to_numpy(zero_copy_only=False)
    values, listed = counts["n"].to_numpy(), [[] for _ in names]
    by_term = np.argsort(codes, kind="stable")
    step = max(1, (1 << 20) // max(1, len(names)))
    for start in range(0, len(terms), step):  # a block of terms for all sources
        end = min(start + step, len(terms))
        part = by_term[np.searchsorted(codes[by_term], start) : np.searchsorted(codes[by_term], end)]
        table = np.zeros((len(names), end - start), np.int64)
        table[rows[part], codes[part] - start] = values[part]
        share = shares(table + SMOOTHING, (sizes + SMOOTHING * terms_kept)[:, None])
        whole = shares(table.sum(axis=0) + SMOOTHING, np.int64(sizes.sum() + SMOOTHING * terms_kept))
        for i in range(len(names)):
            pairs[i, i + 1 :] += np.abs(share[i + 1 :] - share[i]).sum(axis=1)
            lead = np.where(table[i] > 0, share[i] - whole, 0)
            found = np.flatnonzero(lead > 0)
            if len(found) > LISTED:  # with all that tie for the last place
                found = found[lead[found] >= np.partition(lead[found], -LISTED)[-LISTED]]
            listed[i] += zip(lead[found].tolist(), terms.take(pa.array(found + start)).to_pylist(), strict=True)
    out = [(names[i], "pair", names[j], int(pairs[i, j])) for i in range(len(names)) for j in range(i + 1, len(names))]
    for name, leading in zip(names, listed, strict=True):
        out += [(name, "term", term, value) for value, term in sorted(leading, key=lambda x: (-x[0], x[1].encode()))[:LISTED]]
    columns = list(zip(*out, strict=True)) or [()] * 4
    return pa.table([pa.array([lang] * len(out), "string"), *[pa.array(c, t) for c, t in zip(columns, ("string", "string", "string", "int64"), strict=True)]], ["lang", "source", "part", "item", "value"])


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, shard: int = SHARD) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    A source gives each term that ``least_documents`` documents of the language hold a
    share of its text. In part ``pair`` the item is another source, and the value the
    summed difference of all shares. In part ``term`` it is a term that the source uses
    more than the language does, with that difference; the first LISTED are returned.
    Ranks follow the value, then the item. Null texts and names count as empty ones,
    repeated rows each count, and an empty table gives no rows.
    """
    counts = term_counts(docs)
    terms = counts.filter("term <> ''")
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents)
    used = stage(terms.join(kept.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n"), "kept-terms")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    languages = used.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang")
    sources = (
        counts.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "kept", "rows")])
    )
    # Every shard of a language gets all its sources; the number of shards follows the rows of counts.
    shards = F.expr(f"cast(rows div {shard} as int)")
    dealt = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), shards)))
    spread = used.join(languages.select("lang", shards.alias("last")), "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("last") + 1).cast("int"))
    parts = spread.drop("last").groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard")).applyInArrow(_shard_parts, "lang string, source string, part string, item string, value long")
    merged = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    both = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).otherwise(F.array(F.struct("source", "item")))
    each = merged.select("lang", F.explode(both).alias("of"), "part", "value").select("lang", "of.source", "part", "of.item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return each.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= LISTED))


def run_audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` diverge within each language."""
    return audit(read_table(spark, folder, "documents"))
