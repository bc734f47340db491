"""Removes lines whose template recurs across documents, with SQL functions alone.

Lines are parsed as log messages are (after He et al., 2017). Tokens with a digit are variable from the start. A tree
of fixed depth then sorts the lines by their number of tokens and their leading tokens. Within a leaf, tokens that
its lines agree on are constant and the others variable. Agreement is counted rather than settled line by line, so
the templates do not depend on the order of the lines and no leaf has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.llm.frames import MaterializedTable, fingerprint
from txnrisk.storage import materialize

_WILDCARD = "<*>"
_TOKEN_PATTERN = r"\S+"
_TOKEN_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Fewer agreeing tokens than this, beyond the leading ones, are a coincidence in prose.
_MIN_MATCHING_TOKENS = 3


@dataclass(frozen=True)
class BoilerplateLineRemover:
    """Drops the lines of every template that occurs in ``min_docs`` documents or more.

    A line of more than ``passage_words`` words does not repeat by chance, so it also recurs if just two documents
    have it word for word.

    With ``keep_first``, the document with the smallest id keeps such lines, so that no text leaves the corpus
    altogether. A line is generalised only if ``min_similarity`` of its tokens are shared with other lines of its
    leaf, however large that is; otherwise it matches only itself. Numbers are masked only in lines that are at
    least half words, which leaves rows of figures alone.
    """

    min_docs: int = 3
    keep_first: bool = True
    leading_tokens: int = 2
    min_similarity: float = 0.7
    passage_words: int = 50

    def drop_recurring(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the remaining lines as ``text``, and a column ``n_lines_dropped`` that replaces any such.

        Lines end at line feeds. Blank lines always stay, null text stays null, and a text that loses all its lines
        becomes empty. Documents are counted by id, so neither repeats within a document nor repeated rows make a
        template recur. Rows without an id are not counted, but do lose their recurring lines.
        """
        return self._drop(docs, self._templated_lines, _find_duplicate_passages)

    def drop_templates(self, docs: DataFrame) -> DataFrame:
        """Like ``drop_recurring``, for just the templates that occur in ``min_docs`` documents."""
        return self._drop(docs, self._templated_lines)

    def drop_passages(self, docs: DataFrame) -> DataFrame:
        """Like ``drop_recurring``, for just the long lines that repeat word for word."""
        return self._drop(docs, _find_duplicate_passages)

    def _drop(
        self, docs: DataFrame, *searches: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        doc = fingerprint("doc_id", "text")
        keyed = docs.select("doc_id", doc.alias("doc"), "text")
        numbered = keyed.select(
            "doc_id", "doc", posexplode(F.split("text", "\n")).alias("number", "line")
        )
        lines = materialize(
            self._parse(numbered.filter(col("line").rlike(r"\S"))).drop("tokens")
        )

        found = (
            search(lines, keyed).select("doc_id", "doc", "number", "first_id")
            for search in searches
        )
        doomed = reduce(DataFrame.union, found)
        if self.keep_first:
            doomed = doomed.filter("doc_id IS DISTINCT FROM first_id")
        dropped = MaterializedTable.store(
            doomed.groupBy("doc").agg(collect_set("number").alias("dropped"))
        )
        return _remove_lines(dropped.beside(docs, doc))

    def _templated_lines(self, lines: DataFrame, docs: DataFrame) -> DataFrame:
        """The lines whose template recurs, each with the smallest id among its documents, ``first_id``."""
        learned = self._generalise(self._variants(lines, docs)).add_to(
            lines, struct("leaf", "shape")
        )
        templated = learned.withColumn("shape", coalesce("template", "shape"))
        counted = templated.groupBy("leaf", "shape").agg(
            F.min("doc_id").alias("first_id"), count_distinct("doc_id").alias("docs")
        )
        template = struct("leaf", "shape")
        recurring = MaterializedTable.store(
            counted.filter(col("docs") >= self.min_docs).select(
                template.alias("key"), "first_id"
            )
        )
        return recurring.matches(templated, template)

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` by its masked ``tokens``, their hash ``shape``, and the hash of its path, ``leaf``.

        A long line also gets a hash of its unmasked tokens, ``passage``.
        """

        def tokens_of(line: Column) -> Column:
            return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)

        line, masked = col("line"), col("masked")
        with_wildcards = tokens_of(
            regexp_replace(line, _TOKEN_WITH_DIGIT_PATTERN, _WILDCARD)
        )
        is_wordy = 2 * array_size(array_remove(masked, _WILDCARD)) >= array_size(masked)
        path = size("tokens"), F.slice("tokens", 1, self.leading_tokens)
        verbatim = when(is_wordy, xxhash64(tokens_of(line))).otherwise(col("shape"))
        return (
            lines.withColumn("masked", when(line.rlike("[0-9]"), with_wildcards))
            .withColumn("tokens", when(is_wordy, masked).otherwise(tokens_of(line)))
            .withColumns({"leaf": xxhash64(*path), "shape": xxhash64("tokens")})
            .withColumn("passage", when(size("tokens") > self.passage_words, verbatim))
            .drop("line", "masked")
        )

    def _variants(self, lines: DataFrame, docs: DataFrame) -> DataFrame:
        """The tokens of each distinct line in the leaves where there is something to generalise."""
        is_mixed = (F.min("shape") < F.max("shape")) & (count("*") >= self.min_docs)
        mixed = MaterializedTable.store(
            lines.groupBy("leaf").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
        )
        first_place = F.min(struct("doc", "number")).alias("at")
        examples = (
            mixed.matches(lines, "leaf").groupBy("leaf", "shape").agg(first_place)
        )
        wanted = MaterializedTable.store(
            examples.groupBy("at.doc").agg(collect_list("at.number").alias("numbers"))
        )
        found = wanted.matches(docs, "doc").select(
            F.split("text", "\n").alias("lines"), "numbers"
        )
        chosen = found.select("lines", explode("numbers").alias("number")).selectExpr(
            "lines[number] AS line"
        )
        return materialize(self._parse(chosen))

    def _generalise(self, variants: DataFrame) -> MaterializedTable:
        """The ``template`` of each line that agrees enough with its leaf: a hash of its constant tokens and places."""
        tokens = variants.select(
            "shape", "leaf", size("tokens").alias("length"), posexplode("tokens")
        )
        cells = tokens.select(
            "shape", "leaf", "length", xxhash64("leaf", "pos", "col").alias("cell")
        )
        shared = MaterializedTable.store(
            cells.groupBy("cell").count().filter("count > 1")
        )
        agreeing = sort_array(collect_list(struct("count", "cell")), asc=False).alias(
            "agreeing"
        )
        lines = (
            shared.matches(cells, "cell")
            .groupBy("leaf", "shape", "length")
            .agg(agreeing)
        )

        # The support is the number of lines that back the line's tokens, up to the least backed one that is needed.
        needed = greatest(
            ceil(col("length") * self.min_similarity),
            lit(self.leading_tokens + _MIN_MATCHING_TOKENS),
        )
        support = get("agreeing", (needed - 1).cast("int"))["count"]
        supported = lines.withColumn("support", support).filter("support IS NOT NULL")
        constant = F.filter(
            "agreeing", lambda token: 2 * token["count"] > col("support")
        )["cell"]
        template = xxhash64(sort_array(constant)).alias("template")
        return MaterializedTable.store(
            supported.select(struct("leaf", "shape").alias("key"), template)
        )


def _find_duplicate_passages(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The long lines that several documents have word for word, each with the smallest of their ids, ``first_id``."""
    passages = lines.filter("passage IS NOT NULL")
    key = struct("leaf", "passage")
    ids = passages.groupBy("leaf", "passage").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return MaterializedTable.store(
        ids.filter("first_id < last_id").select(key.alias("key"), "first_id")
    ).matches(passages, key)


def _remove_lines(rows: DataFrame) -> DataFrame:
    """Take the lines numbered in ``dropped`` out of the text in the struct ``row``."""
    is_touched = col("dropped").isNotNull()
    lines = col("lines")
    staying = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    text = when(
        is_touched, array_join(transform(staying, lambda number: lines[number]), "\n")
    )
    row = col("row").withField("text", coalesce(text, "row.text"))
    row = row.withField(
        "n_lines_dropped", zeroifnull(array_size("dropped")).cast("long")
    )
    split = rows.withColumn("lines", when(is_touched, F.split("row.text", "\n")))
    return split.select(row.alias("row")).select("row.*")
