"""Rule-based text quality.

A table of thresholds on length, symbol, stop-word and line ratios becomes one
Spark projection: every rule is a column expression over the same measures, so
documents are judged inside the scan's own tasks without a shuffle and without
user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les pour qui que un une "
    "con del el en es la las lo los no para por que se su un una y"
).split()

#: Rule name, measure, smallest and largest accepted value (None: no bound).
THRESHOLDS = [
    ("words", "n_words", 50, None),
    ("repeated_words", "repeat_share", None, 0.5),
    ("word_length", "mean_word_length", 2.0, 15.0),
    ("symbols", "symbol_share", None, 0.05),
    ("stop_words", "stop_share", 0.03, None),
    ("repeated_lines", "dup_line_share", None, 0.5),
]


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by three-word windows that occur
    at least twice in the text.

    Windows are first matched on 32 hash bits packed with their position, so
    that one numeric sort finds the few that may repeat; those are compared
    word by word.
    """
    return (
        df.withColumn("packed", F.expr("""
            sort_array(transform(slice(words, 1, greatest(n_words - 2, 0)), (w, i) ->
                shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), 32) | i))"""))
        .withColumn("maybe", F.expr("""
            filter(packed, (x, i) ->
                shiftright(x, 32) <=> shiftright(get(packed, i + 1), 32)
                or shiftright(x, 32) <=> shiftright(get(packed, i - 1), 32))"""))
        .withColumn("windows", F.expr("""
            array_sort(transform(transform(maybe, x -> cast(x & 4294967295L as int)), i ->
                struct(words[i] as a, words[i + 1] as b, words[i + 2] as c, i as at)))"""))
        .withColumn("places", F.expr("""
            array_sort(transform(filter(windows, (x, i) ->
                struct(x.a, x.b, x.c) <=> struct(get(windows, i + 1).a, get(windows, i + 1).b, get(windows, i + 1).c)
                or struct(x.a, x.b, x.c) <=> struct(get(windows, i - 1).a, get(windows, i - 1).b, get(windows, i - 1).c)),
                x -> x.at))"""))
        .withColumn("n_repeat_words", F.expr("""
            aggregate(transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3))),
                      0L, (total, n) -> total + n)"""))
        .drop("packed", "maybe", "windows", "places")
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (all its columns) and its measures.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, and the ratios that ``THRESHOLDS`` names.
    """
    stop = ", ".join(f"'{word}'" for word in sorted(set(STOP_WORDS)))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = (rows
            .withColumn("words", F.split(F.btrim("text", F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+"))
            .withColumn("words", F.expr("if(get(words, 0) = '', slice(words, 1, 0), words)"))
            .withColumn("lines", F.filter(F.split("text", "\n"),
                                          lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_lines", F.size("lines").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("text", F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
            .withColumn("n_stop", F.expr(
                f"size(filter(words, w -> lower(rtrim('.,;:!?', w)) in ({stop})))")))
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        _share(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
        _share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        _share(F.col("n_stop"), F.col("n_words")).alias("stop_share"),
        _share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"))
    # unnesting keeps later filters on the measures from being pushed below
    # them, where each would compute every measure again
    return _repeated_windows(rows).select("row", F.inline_outer(F.array(measures)))


def failed_rules(thresholds=None) -> Column:
    """The threshold table as one expression: names of the rules that fail."""
    checks = []
    for name, column, low, high in thresholds or THRESHOLDS:
        bad = F.lit(False)
        if low is not None:
            bad = bad | (F.col(column) < low)
        if high is not None:
            bad = bad | (F.col(column) > high)
        checks.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*checks))


def judge(docs: DataFrame, text_col: str = "text", thresholds=None) -> DataFrame:
    """Measures, ``failed_rules`` and ``kept`` of every document.

    The document's own columns stay together in ``row``, so no column name of
    ``docs`` can clash.  Null text counts as empty; a text without words has
    zero for every measure and fails the length rule.  Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    return (measure(docs, text_col).withColumn("failed_rules", failed_rules(thresholds))
            .withColumn("kept", F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, text_col: str = "text", thresholds=None) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judge(docs, text_col, thresholds).where("kept").select("row.*")
