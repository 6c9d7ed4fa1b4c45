"""Quality rules for documents: shape of the text and lines repeated across a host.

The first rules look at one document: too few words, or too many words inside
repeated three-word windows.  The others look across documents: a line that
stands in more than ``max_percent`` of the different texts of one host is a menu, a
notice or a template, if these are more than ``min_texts``; more than ``max_texts``
are too many on a host of any size.  Such a line is removed everywhere but in one text, and a document that
loses more than ``max_lost_percent`` of its words this way is rejected.  Exact
copies count as one text, and the text that keeps a line is always the first by
the same order, so one member of a family of copies stays whole.

Only built-in functions are used.  A null text has no words, no symbols and no
lines; a null source is a host of its own; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import BLANKS, table
from emporia.operators.lineage import materialize

WORD = f"[^{BLANKS}]+"
SYMBOLS = "[#*$%&|<>]"


def in_host(*values) -> Column:
    """A number for values within their host, which is a source; a null source is a host of its own."""
    return F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), *values)


def host_text() -> Column:
    """A number for the text within its host: all rules depend on these two only."""
    return in_host("text")


def normalised(line: Column) -> Column:
    """Lower case, with runs of blanks and digits as one blank; a line without letters, such as a row of numbers, as it is."""
    return F.when(line.rlike(r"\p{L}"), F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))).otherwise(line)


def repeated_window_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: how many words lie in three-word windows that occur at least twice in the array ``words``.

    Each window becomes one number, its hash above its place, and the numbers are
    sorted, so that windows with equal bits of the hash become neighbours.  These few
    are sorted again by their words, which brings equal ones together; their places,
    in order, then cover three words each less the overlap.
    """
    place_bits = 28  # more places than a text of Spark's largest size has words
    n = F.size(words)
    windows = F.arrays_zip(F.col(words), F.slice(words, F.lit(2), n), F.slice(words, F.lit(3), n))
    number = lambda w, at: F.xxhash64(w).bitwiseAND(F.lit(-(1 << place_bits))).bitwiseOR(at.cast("long"))
    numbered = docs.withColumn("__n", F.sort_array(F.transform(windows, number)))

    def like_a_neighbour(same):
        return F.filter("__n", lambda x, i: same(x, F.get("__n", i + 1)) | same(x, F.get("__n", i - 1)))

    place = lambda x: x.bitwiseAND(F.lit((1 << place_bits) - 1)).cast("int")
    same_hash = lambda x, y: F.shiftright(x, place_bits).eqNullSafe(F.shiftright(y, place_bits))
    spelled = lambda x: F.struct(F.struct(*[F.get(words, place(x) + i).alias(f"w{i}") for i in range(3)]).alias("window"), place(x).alias("at"))
    twins = numbered.withColumn("__n", like_a_neighbour(same_hash)).withColumn("__n", F.sort_array(F.transform("__n", spelled)))
    same_words = lambda x, y: x["window"].eqNullSafe(y["window"])
    places = F.sort_array(F.transform(like_a_neighbour(same_words), lambda x: x["at"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    step = lambda s, at: F.struct((s["n"] + at + 3 - F.greatest(s["end"], at)).cast("long").alias("n"), (at + 3).alias("end"))
    return twins.withColumn(out, F.aggregate(places, start, step, lambda s: s["n"])).drop("__n")


def split_words(text: Column) -> Column:
    """The words of a text: other blanks become spaces first, as splitting at one character needs no regular expression."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    counted = docs.withColumn("__words", split_words(text)).withColumn("__lines", lines)
    measured = repeated_window_words(counted, "__words", "n_repeat_words").withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__words", "__lines")
    return measured.withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))


def frequent_lines(docs: DataFrame, max_texts: int, max_percent: int, min_texts: int) -> DataFrame:
    """(host_text, lines, lost_words): per text the hashes of the lines it loses and their words."""
    lines = docs.select(host_text().alias("host_text"), "source", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(WORD))
    hashed = lines.select(
        "host_text", "at", in_host(normalised(F.col("line"))).alias("line"), F.regexp_count("line", F.lit(WORD)).alias("words")
    )
    # Copies of a text give the same rows, which become one here.
    per_text = materialize(hashed.groupBy("host_text", "at", "line").agg(F.max("words").alias("words")))
    seen = per_text.groupBy("line", "host_text").agg(F.lit(1)).groupBy("line").agg(F.count(F.lit(1)).alias("texts"), F.min("host_text").alias("keeper"))
    # A line's host is that of any text it stands in; the least limit goes first, as few lines pass it.
    host = in_host().alias("host")
    texts = docs.where("text is not null").select(host, host_text().alias("keeper")).distinct()
    limits = texts.groupBy("host").agg(F.least(F.lit(max_texts), F.greatest(F.lit(min_texts), F.count(F.lit(1)) * max_percent / 100)).alias("limit"))
    often = seen.where(F.col("texts") > min(max_texts, min_texts)).join(texts, "keeper").join(limits, "host")
    frequent = materialize(often.where(F.col("texts") > F.col("limit")).select("line", "keeper"))
    return (
        per_text.join(frequent, "line")
        .where(F.col("host_text") != F.col("keeper"))
        .groupBy("host_text")
        .agg(F.collect_set("line").alias("lines"), F.sum("words").alias("lost_words"))
    )


def apply_rules(docs: DataFrame, max_texts: int = 500, max_percent: int = 20, min_texts: int = 5, max_lost_percent: int = 80) -> DataFrame:
    """``docs`` measured, with ``lost_lines`` (hashes), ``lost_words`` and the verdict ``kept``."""
    lost = frequent_lines(docs, max_texts, max_percent, min_texts).select(F.col("host_text").alias("__text"), F.col("lines").alias("lost_lines"), "lost_words")
    measured = measure(docs.withColumn("__key", host_text()))
    joined = measured.join(lost, F.col("__key") == F.col("__text"), "left").drop("__key", "__text").fillna(0, ["lost_words"])
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") * 100 <= F.col("n_words") * max_lost_percent))


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without rejected documents and without the lines removed from the others; limits as in ``apply_rules``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    # A plain filter would be moved below the measures and compute them again for every word.
    judged = apply_rules(docs.select("source", "text", row), **limits).withColumn("__kept", F.explode(F.array("kept")))
    kept = judged.where("__kept")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lost_lines", in_host(normalised(line))) | ~line.rlike(WORD))
    text = F.array_join(rest, "\n")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    original = lambda c: F.col("__row").getField(c)
    return kept.select(*[(F.when(F.col("lost_lines").isNotNull(), changed[c]).otherwise(original(c)) if c in changed else original(c)).alias(c) for c in docs.columns])


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its measures, whether the single-document rules fail it, and whether it is kept."""
    judged = apply_rules(table(spark, source, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
