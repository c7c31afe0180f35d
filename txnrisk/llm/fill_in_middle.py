"""Fill-in-the-middle training texts: cut a text in three, and move its middle to the end.

A text is a row of units, each a run of ASCII letters or one other character. Where it is cut
follows from a digest of its id, so the same id gives the same cuts. A pattern made for
each row counts the units of prefix and middle (``unit{a}`` and ``unit{b-a}``), so one match finds
all three parts and puts them in their new order. Its quantifiers are possessive: they never
step back, so long texts take linear time and no stack.

``psm`` order is prefix, suffix, middle, and ``spm`` is suffix, prefix, middle, each part after its marker.
A text stays ``plain`` if it is empty, if it holds a marker itself, or by chance. Since no
part holds a marker, the text can be put together again from the output.

A null text counts as empty and a null id as an empty one. Rows with the same id are cut
at the same shares. Only ``doc_id`` and ``text`` are read, so other columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
BLOCK = 1000


def once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, however often later columns use them.

    Spark copies a column's expression into each of its uses, but not across a generator.
    """
    return frame.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def count_units(text: Column) -> Column:
    """How many units a text has.

    Blocks of ``BLOCK`` units are counted first and single ones only in the last block, so memory
    never holds all units of a long text.
    """
    blocks = F.regexp_count(text, F.lit(f"{UNIT}{{1,{BLOCK}}}+"))
    rest = F.regexp_replace(text, rf"\A(?:{UNIT}{{{BLOCK}}}+)*+", "")
    whole = blocks - (rest != "").cast("int")
    return whole.cast("long") * BLOCK + F.regexp_count(rest, F.lit(UNIT))


def draws(doc_id: Column, seed: str) -> list[Column]:
    """Four 32-bit numbers from the digest of ``seed``, a colon and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document."""
    cut1, cut2, plain, order = draws(F.col("doc_id"), seed)
    rows = once(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), n=count_units(F.col("text")))
    text, n = F.col("text"), F.col("n")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(order % 100 < SPM_PERCENT, "spm").otherwise("psm"))
    rows = once(rows, form=form, first=F.least(cut1 % (n + 1), cut2 % (n + 1)), second=F.greatest(cut1 % (n + 1), cut2 % (n + 1)))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\z", F.col("first"), F.col("second") - F.col("first"))
    moved = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    rows = once(rows, output=F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, moved)))
    parts = cut_output(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", F.length(parts[0]).cast("long").alias("prefix_chars"),
                       F.length(parts[1]).cast("long").alias("middle_chars"), "output")


def cut_output(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of an output text; null for plain ones."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    def by_form(psm: Column, spm: Column) -> Column:
        return F.when(form == "psm", psm).when(form == "spm", spm)

    middle = F.substring_index(output, MIDDLE, -1)
    return (by_form(between(PREFIX, SUFFIX), between(PREFIX, MIDDLE)), by_form(middle, middle),
            by_form(between(SUFFIX, MIDDLE), between(SUFFIX, PREFIX)))


def restore(made: DataFrame) -> DataFrame:
    """What :func:`fill_in_middle` returns, with the text that ``output`` was made of in ``restored``."""
    prefix, middle, suffix = cut_output(F.col("output"), F.col("form"))
    return made.withColumn("restored", F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat(prefix, middle, suffix)))
