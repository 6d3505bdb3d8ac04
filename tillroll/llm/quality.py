"""Quality rules for documents: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "on", "with", "as", "by", "be", "this", "it", "are", "at",
    "or", "from", "was", "an", "not", "le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "est", "que",
    "qui", "dans", "pour", "par", "sur", "pas", "au", "avec", "der", "die", "das", "und", "ist", "ein", "eine",
    "nicht", "mit", "von", "zu", "den", "für", "auf", "im", "sich", "el", "los", "las", "y", "una", "es", "por",
    "con", "para", "no", "se", "del", "al",
)

#: measure, least and greatest value of an acceptable document (None: no limit).
THRESHOLDS = (
    ("mean_word_chars", 2.0, 14.0),
    ("marks_per_word", None, 0.3),
    ("stop_word_ratio", 0.01, None),
    ("dup_line_ratio", None, 0.5),
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
RUN = 5

_WHITE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITE), "")


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _neighbours(name: str, change) -> Column:
    """``change`` of each element and the next one.

    The array is only read outside the lambda: an expression inside would run once per element.
    """
    pairs = F.greatest(F.size(name) - 1, F.lit(0))
    return F.zip_with(F.slice(name, 1, pairs), F.slice(name, 2, pairs), change)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``q_repeat``: words inside runs of five words that the text holds twice or more.

    Runs are compared by hash.  Only texts with a repeated run have their runs sorted, which puts
    equal runs side by side; the places of repeated runs then give the words they cover.
    """
    count = F.greatest(F.size("q_hashes") - RUN + 1, F.lit(0))
    hashes = docs.withColumn("q_hashes", F.transform("q_words", lambda w: F.xxhash64(w)))
    runs = hashes.withColumn("q_runs", F.transform(
        F.arrays_zip(*[F.slice("q_hashes", k + 1, count) for k in range(RUN)]), lambda run: F.xxhash64(run)))
    ranked = runs.withColumn("q_sorted", F.when(
        F.size(F.array_distinct("q_runs")) < F.size("q_runs"),
        F.sort_array(F.transform("q_runs", lambda r, i: F.struct(r.alias("run"), i.alias("at"))))))
    places = ranked.withColumn("q_places", F.sort_array(F.array_distinct(F.flatten(_neighbours(
        "q_sorted", lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"]))
        .otherwise(F.array().cast("array<int>")))))))
    gaps = _neighbours("q_places", lambda a, b: F.least(F.lit(RUN), b - a).cast("long"))
    covered = F.aggregate(gaps, F.lit(RUN).cast("long"), lambda a, b: a + b)
    return places.withColumn("q_repeat", F.coalesce(covered, F.lit(0).cast("long")))


def _judged(docs: DataFrame, text_col: str, thresholds: tuple) -> DataFrame:
    """(q_row, measures ..., base_failed, kept) for every row of ``docs``, which ``q_row`` holds."""
    text = F.col("q_text")
    docs = docs.select(F.struct("*").alias("q_row"), F.coalesce(F.col(text_col), F.lit("")).alias("q_text"))
    docs = docs.select("q_row", "q_text", words_of(text).alias("q_words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("q_lines"))
    counts = _repeated_words(docs).select(
        "q_row",
        F.size("q_words").cast("long").alias("n_words"),
        F.length(F.array_join("q_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long").alias("n_dup_lines"),
        F.col("q_repeat").alias("n_repeat_words"),
        F.size("q_lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        # One stop word is granted, so that only texts of over a hundred words can fail for having none.
        (F.size(F.filter("q_words", lambda w: w.isin(*STOP_WORDS))) + 1).cast("long").alias("n_stop_words"))
    ratios = counts.withColumn("n_marks", F.col("n_symbols") + F.col("n_exclamations")).withColumns({
        "mean_word_chars": _ratio("word_chars", "n_words"),
        "marks_per_word": _ratio("n_marks", "n_words"),
        "stop_word_ratio": _ratio("n_stop_words", "n_words"),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines")})
    accepted = F.lit(True)
    for measure, least, greatest in thresholds:
        accepted &= F.lit(True) if least is None else F.col(measure) >= least
        accepted &= F.lit(True) if greatest is None else F.col(measure) <= greatest
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return ratios.withColumn("base_failed", failed).withColumn("kept", ~failed & accepted)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Counts, ratios and verdict for every document.

    ``base_failed`` is true for fewer than 10 words, or if over 20 percent of the words lie in
    repeated five-word runs.  ``kept`` is true if neither that nor any rule of ``thresholds``
    rejects the document.  Null, empty and blank texts have no words and fail.  Each input row,
    repeated or not, gives one row; columns besides id and text are ignored.
    """
    return _judged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", thresholds).select(
        F.col("q_row.id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_chars", "marks_per_word", "stop_word_ratio", "dup_line_ratio")


def keep_good_documents(docs: DataFrame, text_col: str = "text", thresholds: tuple = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, with all their columns.

    Unfolding an array of one or no row, and not a filter, leaves the verdict to be computed once:
    Spark would copy a filter's whole expression below each projection that it is built from.
    """
    row = F.when(F.col("kept"), F.array("q_row"))
    return _judged(docs, text_col, thresholds).select(F.inline(row))
