"""Drop boilerplate lines: those that a large share of a site's pages repeat.

For every site, the different pages that hold a line are counted and divided by
all different pages of the site. Lines above the ratio are removed from the
site's pages and stay in those of other sites. Copies and near copies of a text
count as one page, so a text that is copied often does not become boilerplate.

A long line does not recur by chance. Where several different pages hold one, of
whatever sites, it stays in one of them and goes from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.simhash import near_duplicates
from aerolake.llm.staging import staged

#: Share of a site's pages above which a line is boilerplate. Most lines that
#: recur on a dozen pages are on about 1%, ordinary sentences on less than 0.5%.
RATIO = 0.005
#: Words from which a line is long.
LONG = 10
#: Parts into which the holders of one line are spread when its fate is looked up.
SPREAD = 64
#: Share of all pages from which a text's copies are cut without a shuffle; there are at most its inverse.
FREQUENT = 0.001


def _line_key(line: Column) -> Column:
    """What identifies a line: its text without surrounding blanks, hashed."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) == ""


def _held_lines(pages: DataFrame, site: str, text: str) -> DataFrame:
    """``site``, ``copy``, ``page``, ``key``, ``long`` and ``n`` of every line of every text.

    ``copy`` is the hash of the text, ``page`` that of one text among its near
    copies, and ``n`` counts the site's pages with this text. A text without lines
    has a null key.
    """
    found = near_duplicates(pages.select(F.xxhash64(text).alias("page"), F.col(text).alias("text")), "page")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("of"), "component_id").distinct()
    copies = staged(copies, "page_copies")
    lines = F.filter(F.split(text, "\n", -1), lambda x: ~_is_blank(x))
    is_long = lambda x: F.size(F.split(F.btrim(x, F.lit(" \t\r")), "[ \t]+")) >= LONG
    found = F.transform(lines, lambda x: F.struct(_line_key(x).alias("key"), is_long(x).alias("long")))
    held = pages.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("copy"), F.explode_outer(F.array_distinct(found)).alias("line")
    )
    held = held.groupBy("site", "copy", "line.key", "line.long").agg(F.count("*").alias("n"))
    held = held.join(copies, held["copy"] == copies["of"], "left")
    page = F.coalesce("component_id", "copy").alias("page")
    return staged(held.select("site", "copy", page, "key", "long", "n"), "held_lines")


def _repeated_passages(held: DataFrame, least_pages: int) -> DataFrame:
    """``of`` and ``keeper``: each long line on several pages, and the page that keeps it."""
    pages = held.where("long").select("key", "page").distinct()
    keepers = pages.groupBy(F.col("key").alias("of")).agg(F.min("page").alias("keeper"), F.count("*").alias("holding"))
    return keepers.where(F.col("holding") >= least_pages).drop("holding")


def _boilerplate(held: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``on`` and ``of``: the sites and keys of boilerplate lines.

    A line is boilerplate when more than ``ratio`` of the site's pages and at
    least ``least_pages`` of them hold it, near copies counted as one page. Pages
    whose site is null form a site of their own.
    """
    pages = held.where("key is not null").select("site", "key", "page").distinct()
    counts = pages.groupBy(F.col("site").alias("on"), F.col("key").alias("of")).agg(F.count("*").alias("holding"))
    counts = counts.where(F.col("holding") >= least_pages)
    totals = held.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("all"))
    common = counts.join(totals, F.col("on").eqNullSafe(F.col("site")))
    return common.where(F.col("holding") > ratio * F.col("all")).select("on", "of")


def _lines_to_cut(held: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``on``, ``of``, ``n`` and ``keys``: what each text loses on each site, and how many pages hold it there."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    # A line may be on most pages, so each lookup meets only some of its holders.
    held = held.where("key is not null").withColumn("own_part", F.pmod("copy", F.lit(SPREAD)))
    same_line = (F.col("key") == F.col("of")) & (F.col("own_part") == F.col("part"))
    common = staged(_boilerplate(held, ratio, least_pages), "boilerplate").select("*", parts)
    passages = staged(_repeated_passages(held, least_pages), "repeated_passages").select("*", parts)
    cut = held.join(common, same_line & F.col("site").eqNullSafe(F.col("on"))).select("site", "copy", "key", "n")
    extra = held.where("long").join(passages, same_line & (F.col("page") != F.col("keeper")))
    cut = cut.union(extra.select("site", "copy", "key", "n"))
    cut = cut.groupBy(F.col("site").alias("on"), F.col("copy").alias("of"))
    return staged(cut.agg(F.max("n").alias("n"), F.collect_set("key").alias("keys")), "lines_to_cut")


def drop_boilerplate(
    pages: DataFrame, site: str, text: str = "text", ratio: float = RATIO, least_pages: int = 5
) -> DataFrame:
    """The same rows and columns, with boilerplate and repeated long lines cut from ``text``.

    Blank lines and the order of lines stay. A null text stays null, and a
    text of nothing but boilerplate becomes empty. A long line that at least
    ``least_pages`` different pages hold stays in one of them and its near copies,
    unless it is boilerplate there.
    """
    cuts = _lines_to_cut(_held_lines(pages, site, text), ratio, least_pages)
    is_frequent = F.col("n") > FREQUENT * pages.count()
    frequent = F.broadcast(cuts.where(is_frequent)).select(
        F.col("on").alias("frequent_on"), F.col("of").alias("frequent_of"), F.col("keys").alias("frequent_keys")
    )
    rows = pages.select(F.struct(*[pages[name] for name in pages.columns]).alias("page"))
    own_site, copy = F.col("page")[site], F.xxhash64(F.col("page")[text])
    rows = rows.join(frequent, own_site.eqNullSafe(F.col("frequent_on")) & (copy == F.col("frequent_of")), "left")
    # Copies of a frequent text have what they need; they spread over all tasks.
    known = F.col("frequent_keys").isNotNull()
    rows = rows.select("page", "frequent_keys", F.when(known, F.monotonically_increasing_id()).otherwise(copy).alias("copy"))
    others = cuts.where(~is_frequent).hint("shuffle_hash")
    rows = rows.join(others, own_site.eqNullSafe(F.col("on")) & (F.col("copy") == F.col("of")), "left")
    keys = F.coalesce("frequent_keys", "keys")
    kept = F.filter(
        F.split(F.col("page")[text], "\n", -1), lambda x: _is_blank(x) | ~F.array_contains(keys, _line_key(x))
    )
    cleaned = F.when(keys.isNull(), F.col("page")[text]).otherwise(F.array_join(kept, "\n")).alias(text)
    return rows.select(*[cleaned if name == text else F.col("page")[name].alias(name) for name in pages.columns])
