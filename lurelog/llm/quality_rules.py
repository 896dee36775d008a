"""Quality rules whose cutoffs adapt to each language and source.

Every text is measured with built-in SQL functions. Fixed rules reject texts
that are too short or that mostly repeat themselves. The other cutoffs are
not constants: quantile sketches, which Spark merges across tasks, describe
how each measure is spread within a language and source, and a text is
rejected when it lies far outside that spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import stage

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Adaptive measures, each with the least distance above the ninth decile
#: that counts as far out, so that a source whose texts are all alike does not
#: reject the first text that differs a little.
ADAPTIVE = {"symbol_share": 0.01, "dup_line_share": 0.34, "mean_word_chars": 1.0}
MIN_GROUP_ROWS = 100


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _neighbours(values: Column, combine) -> Column:
    """``combine(x, next x)`` over an array of at least one element."""
    pairs = F.size(values) - 1
    return F.zip_with(F.slice(values, F.lit(1), pairs), F.slice(values, F.lit(2), pairs), combine)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def covered(starts: Column) -> Column:
        steps = _neighbours(starts, lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = _let(
        ordered,
        lambda s: F.flatten(
            _neighbours(s, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
        ),
    )
    return _let(F.sort_array(F.array_distinct(twins)), covered)


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` with the measures of ``text``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` are counts over the whole text; a null or empty text
    has zeros. Other columns of the input are ignored, whatever their names.
    """
    kept = [F.col(c).alias(f"_{c}") for c in keep]
    text = F.coalesce(F.col("text"), F.lit(""))
    d = documents.select(*kept, text.alias("text"))
    d = d.select("*", F.array_remove(F.split("text", GAPS), "").alias("words"))
    d = d.select(
        "*",
        F.size("words").alias("n"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.transform(F.sequence(F.lit(1), F.col("n") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    d = d.select("*", F.when(F.col("n") > WINDOW, windows).alias("hashes"))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    return d.select(
        *(F.col(f"_{c}").alias(c) for c in keep),
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("hashes").isNotNull() & repeats, _repeated_words(F.col("hashes"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def _shares(measured: DataFrame) -> DataFrame:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return measured.select(
        "*",
        per("n_symbols", "word_chars").alias("symbol_share"),
        per("n_dup_lines", "n_lines").alias("dup_line_share"),
        per("word_chars", "n_words").alias("mean_word_chars"),
    )


def cutoffs(measured: DataFrame) -> DataFrame:
    """One row per language and source with the highest value that each
    adaptive measure may have there.

    A cutoff lies as far above the ninth decile as that lies above the median.
    Most texts have no symbols or repeated lines, so quartiles would be equal.
    Groups under ``MIN_GROUP_ROWS`` rows take the cutoffs of their language.
    A null language or source is a group of its own.
    """

    def quantiles(*keys: str) -> DataFrame:
        sketches = [F.percentile_approx(m, [0.5, 0.9], 1000).alias(m) for m in ADAPTIVE]
        return _shares(measured).filter("n_words > 0").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *sketches)

    own, whole = quantiles("lang", "source"), quantiles("lang").select(F.col("lang").alias("_lang"), F.struct(*ADAPTIVE).alias("whole"))
    joined = own.join(whole, F.col("lang").eqNullSafe(F.col("_lang")), "left")

    def cutoff(name: str, margin: float) -> Column:
        q = F.when(F.col("rows") >= MIN_GROUP_ROWS, F.col(name)).otherwise(F.col("whole")[name])
        return (q[1] + F.greatest(F.lit(margin), q[1] - q[0])).alias(f"max_{name}")

    return joined.select("lang", "source", *(cutoff(m, margin) for m, margin in ADAPTIVE.items()))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (the fixed rules) and ``kept`` to every row.

    A text without words always fails the fixed rules. A text of a group
    without cutoffs is held to the fixed rules alone.
    """
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{m}" for m in ADAPTIVE))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    far_out = F.lit(False)
    for m in ADAPTIVE:
        far_out = far_out | F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False))
    return (
        _shares(measured)
        .join(limits, same, "left")
        .select("*", failed.alias("base_failed"), (~failed & ~far_out).alias("kept"))
        .drop("_lang", "_source")
    )


def assess(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Measures every document once, derives the cutoffs from all of them and
    returns the columns ``keep``, the measures, the cutoffs and the verdict.

    ``documents`` needs ``text``, ``lang`` and ``source``; repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    keep = list(dict.fromkeys([*keep, "lang", "source"]))
    measured = stage(measure(documents, keep), "measured")
    return judge(measured, stage(cutoffs(measured), "cutoffs"))
