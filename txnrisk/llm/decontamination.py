"""Finds the documents that quote benchmark items, with SQL functions alone.

The shingle at every offset of a document is looked up in an index of the items' shingles. Stretches whose hits could
add up to a quotation are then compared with the item word for word, and every passage in them is scored. No stretch
that could hold a quotation is passed over, so the result is that of comparing every passage with every item.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.llm.frames import MaterializedTable, fingerprint
from txnrisk.storage import materialize

# A passage is so many words longer than its item, to allow for inserted words.
_PASSAGE_SLACK = 24
# Similarities are rounded to so many digits. Bounds on them leave room for that.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class Decontaminator:
    """A document quotes an item if one passage of it holds ``min_similarity`` of the weight of the item's shingles.

    Words are runs of letters and digits in lower case. A shingle weighs less the more items have it, so that
    instructions common to a benchmark count for little. A passage may begin at any word and is up to 24 words longer
    than the item. Every such quotation is found, be it whole, edited or an excerpt.
    Items of fewer than ``min_item_words`` words occur by chance and are not looked for.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    min_item_words: int = 5

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """For each row: ``doc_id``, ``contaminated``, the quoted ``item_ids`` and their highest ``similarity``.

        ``benchmark`` has ``item_id`` and ``text``. Null and empty texts, on either side, match nothing. A clean row
        has no items and similarity 0. The result depends on the text alone, not on the row's id or its repeats.
        """
        found = self._quotations(docs, benchmark).add_to(
            docs.select("doc_id", "text"), fingerprint("text")
        )
        return found.select(
            "doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("similarity").alias("similarity"),
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows of ``docs`` that quote no item."""
        found = self._quotations(docs, benchmark).beside(docs, fingerprint("text"))
        return found.filter("similarity IS NULL").select("row.*")

    def _quotations(self, docs: DataFrame, benchmark: DataFrame) -> MaterializedTable:
        items = benchmark.select("item_id", _words("text").alias("words"))
        items = items.groupBy("words").agg(collect_set("item_id").alias("item_ids"))
        items = items.filter(
            size("words") >= max(self.min_item_words, self.shingle_words, 2)
        )
        span = (size("words") + _PASSAGE_SLACK).alias("span")
        items = MaterializedTable.store(
            items.select(xxhash64("words").alias("item"), "item_ids", "words", span)
        )
        texts = docs.select("doc_id", fingerprint("text").alias("doc"), "text")
        shares = self._shingle_shares(items)

        proposed = self._places(texts, self._index(shares)).matches(texts, "doc")
        places = proposed.select("doc", _words("text").alias("words"), "places").select(
            "*", inline("places")
        )
        words = F.slice("words", col("start") + 1, 2 * col("span")).alias("words")
        scored = self._best_passages(
            places.select("doc", "item", "start", "span", words).distinct(), shares
        )
        names = MaterializedTable.store(items.rows.select("item", "item_ids"))
        quoted = names.add_to(
            scored.filter(col("similarity") >= self.min_similarity), "item"
        )
        item_ids = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
            "item_ids"
        )
        return MaterializedTable.store(
            quoted.groupBy("doc").agg(F.max("similarity").alias("similarity"), item_ids)
        )

    def _index(self, shares: DataFrame) -> MaterializedTable:
        """By the hash of a shingle, the items that it lies ``within`` and the share ``needed`` of their listed ones.

        An item is not listed under its most widely shared shingles as long as these cannot make a quotation on their
        own. They count as found instead, so that a stock phrase does not lead to every item that has it.
        """
        item = Window.partitionBy("item")
        least = self.min_similarity - 10**-_ROUNDING_DIGITS
        is_stock = col("is_shared") & (
            F.sum("share").over(item.orderBy("share", "shingle")) < least
        )
        needed = least - zeroifnull(
            F.sum(when(col("is_stock"), col("share"))).over(item)
        )
        listed = (
            shares.withColumn("is_stock", is_stock)
            .withColumn("needed", needed)
            .filter("NOT is_stock")
        )
        within = collect_list(struct("item", "span", "share", "needed")).alias("within")
        return MaterializedTable.store(
            listed.groupBy(xxhash64("shingle").alias("hash")).agg(within)
        )

    def _places(self, texts: DataFrame, index: MaterializedTable) -> MaterializedTable:
        """For each text that may quote an item, the ``places`` (item, start, span) of the stretches to be searched.

        A stretch is two passages long and overlaps the next by one, so that every passage lies wholly in some stretch.
        """
        shingles = texts.withColumn("words", _words("text")).select(
            "doc_id", "doc", self._shingles()
        )
        hashed = shingles.select(
            "doc_id", "doc", "offset", xxhash64("shingle").alias("hash")
        )
        hits = index.matches(hashed, "hash").select(
            "doc_id", "doc", "offset", inline("within")
        )
        latest = col("offset") - col("offset") % col("span")
        hits = hits.withColumn(
            "start", explode(array(latest, latest - col("span")))
        ).filter("start >= 0")
        summed = hits.groupBy("doc_id", "doc", "item", "start", "span", "needed").agg(
            F.sum("share").alias("at_most")
        )
        places = collect_set(struct("item", "start", "span")).alias("places")
        return MaterializedTable.store(
            summed.filter("at_most >= needed").groupBy("doc").agg(places)
        )

    def _best_passages(self, stretches: DataFrame, shares: DataFrame) -> DataFrame:
        """For each ``doc`` and ``item``, the highest ``similarity`` of any passage in their stretches.

        A shingle counts for the passages that reach it but not its previous occurrence. Their first words form a
        range, so a running sum over the ends of these ranges scores all passages at once.
        """
        stretch = ["doc", "item", "start"]
        key = struct("item", "shingle")
        by_shingle = MaterializedTable.store(shares.select(key.alias("key"), "share"))
        hits = by_shingle.matches(
            stretches.select(*stretch, "span", self._shingles()), key
        )
        offset, share = col("offset"), col("share")
        previous = lag("offset").over(
            Window.partitionBy(*stretch, "shingle").orderBy("offset")
        )
        ranges = hits.withColumn(
            "first", greatest(previous + 1, offset + self.shingle_words - col("span"))
        )
        changes = ranges.select(
            *stretch,
            stack(lit(2), "first", share, offset + 1, -share).alias("at", "change"),
        )
        held = changes.withColumn(
            "held", F.sum("change").over(Window.partitionBy(*stretch).orderBy("at"))
        )
        return held.groupBy("doc", "item").agg(
            F.round(F.max("held"), _ROUNDING_DIGITS).alias("similarity")
        )

    def _shingles(self) -> Column:
        """A row with ``offset`` and ``shingle`` for each shingle of ``words``."""
        words = col("words")
        last = array_size(words) - self.shingle_words

        def shingle(offset: Column) -> Column:
            return concat_ws(
                " ", *(words[offset + n] for n in range(self.shingle_words))
            )

        offsets = when(last >= 0, sequence(lit(0), last))
        return posexplode(transform(offsets, shingle)).alias("offset", "shingle")

    def _shingle_shares(self, items: MaterializedTable) -> DataFrame:
        """Each distinct shingle's ``share`` of its item, by inverse frequency among the items."""
        shingles = (
            items.rows.select("item", "span", self._shingles())
            .drop("offset")
            .distinct()
        )
        common = MaterializedTable.store(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        weight = log1p(items.count / coalesce("count", lit(1)))
        share = (weight / F.sum(weight).over(Window.partitionBy("item"))).alias("share")
        is_shared = col("count").isNotNull().alias("is_shared")
        return materialize(
            common.add_to(shingles, "shingle").select(
                "item", "span", "shingle", share, is_shared
            )
        )


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
