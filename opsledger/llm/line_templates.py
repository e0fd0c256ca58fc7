"""Dropping lines that recur across documents, as they stand or as instances of a template.

Lines are parsed like log messages, by a tree of fixed depth: the number of words
chooses a branch, the leading words choose the node, and a node's templates are
its lines with the variable fields left open. Words with a digit always count as
variable; besides, one stretch of the remaining words may vary.

Any two documents may happen to phrase a short sentence alike. So lines that differ count as
recurring only if very many documents hold their template, and if most of its words are constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

MIN_WORDS = 5
LEADING_WORDS = 3
STRETCHES = 3
CONSTANT_WORDS = 8
# Documents that must hold a template before lines that differ count as its instances.
MIN_DOCUMENTS = 50
_VARIABLE = "<*>"
# These run over all text: one passes over single spaces, the other never goes back.
_UNEVEN_SPACE = r" \s+|[^\S ]\s*"
_WITH_DIGIT = r"(?<![^ ])[^ \d]*+\d[^ ]*+"
_LAST = (1 << 63) - 1


def line_templates(
    line: Column, min_words: int = MIN_WORDS, leading: int = LEADING_WORDS, stretches: int = STRETCHES
) -> Column:
    """Hashes of the line's own words (an even number) and of the templates it is an instance of (odd ones).

    Two lines share a template if they have equally many words, the same leading
    words, and differ in the words of a single stretch at most. A template needs
    ``CONSTANT_WORDS`` constant words, at least two in three of those outside the open stretch.
    A line of fewer than ``min_words`` words has null.
    """

    def parse(words: Column) -> Column:
        count = F.size(words)
        rest = F.greatest(count - leading, F.lit(0))
        node = F.xxhash64(count, F.slice(words, 1, leading))
        constant = F.size(F.array_remove(words, _VARIABLE))

        def stretch(number: int) -> Column:
            first, end = ((rest * n / stretches).cast("int") for n in (number, number + 1))
            return F.slice(words, first + leading + 1, end - first)

        def template(number: int, hashes: Column) -> Column:
            left = hashes[stretches] - F.size(F.array_remove(stretch(number), _VARIABLE))
            fixed = F.xxhash64(node, F.lit(number), *(hashes[m] for m in range(stretches) if m != number))
            return F.when((left >= CONSTANT_WORDS) & (3 * left >= 2 * (count - F.size(stretch(number)))), fixed.bitwiseOR(F.lit(1)))

        hashes = F.array(*(F.xxhash64(stretch(n)) for n in range(stretches)), constant.cast("bigint"))
        return F.transform(F.array(hashes), lambda h: F.array(*(template(n, h) for n in range(stretches))))[0]

    # Arrays of one element make their content a named value, which is then computed once.
    def parse_line(own: Column) -> Column:
        words = F.split(F.regexp_replace(own, _WITH_DIGIT, _VARIABLE), " ")
        templates = F.transform(F.array(words), parse)[0]
        found = F.array_compact(F.array_append(templates, F.xxhash64(own).bitwiseAND(F.lit(-2))))
        spaces = F.length(own) - F.length(F.translate(own, " ", ""))
        return F.when((spaces >= min_words - 1) & (own != ""), found)

    return F.transform(F.array(F.trim(F.regexp_replace(line, _UNEVEN_SPACE, " "))), parse_line)[0]


def drop_recurring_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove from every document the lines that an earlier document holds, and later instances of common templates.

    A line goes if an earlier document has the same words in a line, or another instance of a template
    that at least ``min_documents`` documents hold. Earlier means a smaller ``doc_id``; rows without
    one come last. Lines of fewer than ``min_words`` words always stay, and so do repetitions within one document.
    Returns all columns of ``documents`` with the new ``text`` (null stays null), and
    ``dropped_lines``, the 0-based numbers of the lines removed.
    """
    name = "row_key"
    while name in documents.columns:
        name += "_"
    keyed = documents.withColumn(name, F.xxhash64("doc_id", "text"))
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST))

    def parse(line: Column, number: Column) -> Column:
        return F.struct(number.alias("line_no"), line_templates(line, min_words).alias("templates"))

    lines = F.filter(F.transform(F.split("text", "\n"), parse), lambda line: line["templates"].isNotNull())
    parsed = stage(keyed.select(name, place.alias("place"), lines.alias("lines")), "line_templates")
    # Each document counts once for a template, however many of its lines are instances.
    own = parsed.select("place", F.explode(F.array_distinct(F.flatten("lines.templates"))).alias("template"))
    spread = own.groupBy("template").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("documents")
    )
    enough = (F.col("template") % 2 == 0) | (F.col("documents") >= min_documents)
    recurring = stage(spread.where(enough & (F.col("first") < F.col("last"))).select("template", "first"), "line_templates")
    templates = parsed.select(name, "place", F.explode("lines").alias("line")).select(
        name, "place", "line.line_no", F.explode("line.templates").alias("template")
    )
    dropped = templates.join(recurring, "template").where("place > first").groupBy(name).agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
    )
    none = F.array().cast("array<int>")
    kept = F.filter(
        F.split("text", "\n"), lambda _, number: ~F.array_contains(F.col("dropped_lines"), number)
    )
    return (
        keyed.drop("dropped_lines")
        .join(dropped, name, "left")
        .withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("dropped_lines", F.coalesce("dropped_lines", none))
        .drop(name)
    )
