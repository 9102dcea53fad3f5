"""Quality rules whose cutoffs are proven not to reject many good texts.

Each rule compares one measure of a text with a cutoff.  Labelled good texts show
how many of them a cutoff would reject; it is allowed only if an exact binomial
test rules out, for every class of texts, that its true rate of false
rejections is above its share of the limit.  The tests of all cutoffs, rules and
classes share one error probability, so all chosen cutoffs hold at once, and with
them the limit for the verdict of all rules together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import read, saved

BLANK = r"[\x20\x09-\x0D]+"
GRAM = 5
# Share of good texts that the rules may reject together in any class, and the
# probability that the chosen cutoffs break this.
MAX_FALSE_REJECTIONS = 0.01
ERROR = 0.05
# Upper ends of the length classes, in words; longer texts are the last class.
LENGTH_CLASSES = (100, 400, 1500)
# Bytes per character from which a text counts as written in another script than the
# Latin one.  Some scripts have no spaces, so their words and signs follow other measures.
OTHER_SCRIPT = 1.5
CLASSES = 2 * (len(LENGTH_CLASSES) + 1)

# Measure of each rule, and the cutoffs to choose from: a text above the cutoff fails.
RULES = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.5],
    "repeated_word_share": [0.05, 0.1, 0.15],
    "word_length": [8.0, 10.0, 12.0, 15.0],
    "capital_share": [0.1, 0.2, 0.4, 0.6],
}


def text_measures(text: str) -> Column:
    """Counts over a whole text as a struct; a null text counts as empty.

    ``n_repeat_words`` are the words inside five-word sequences that occur at
    least twice in the text.  Such a sequence is known by a 64-bit hash; sorting
    the hashes with their positions brings equal ones together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, BLANK), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_lines(line: Column) -> Column:
        return F.size(line) - F.size(F.array_distinct(line))

    def of_words(word: Column) -> Column:
        return F.struct(F.size(word).cast("long").alias("n_words"),
                        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
                        _with(_gram_hashes(word), _repeated_words).cast("long").alias("n_repeat_words"))

    return F.struct(
        _with(words, of_words).alias("w"),
        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]", ""))).cast("long").alias("n_capitals"),
        (F.octet_length(whole) > F.length(whole) * OTHER_SCRIPT).alias("other_script"),
        F.size(lines).cast("long").alias("n_lines"),
        _with(lines, of_lines).cast("long").alias("n_dup_lines"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _gram_hashes(words: Column) -> Column:
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(1), F.size(words) - (GRAM - 1)))
    return F.coalesce(F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, GRAM))), F.array().cast("array<bigint>"))


def _repeated_words(grams: Column) -> Column:
    """Words covered by sequences whose hash occurs again."""
    def repeated(pairs: Column) -> Column:
        def same(pair: Column, k: Column) -> Column:
            return F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))
        return F.filter(pairs, lambda pair, k: same(pair, k - 1) | same(pair, k + 1))

    def covered(at: Column) -> Column:
        # Each sequence adds its words up to the next sequence's first one.
        return F.aggregate(F.transform(at, lambda start, k: F.least(F.lit(GRAM), F.coalesce(F.get(at, k + 1) - start, F.lit(GRAM)))),
                           F.lit(0), lambda total, n: total + n)

    pairs = F.array_sort(F.transform(grams, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    positions = F.array_sort(F.transform(_with(pairs, repeated), lambda pair: pair["at"]))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(_with(positions, covered))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the counts of every text and the measures that the rules use."""
    counts = documents.select("doc_id", text_measures("text").alias("m")).select("doc_id", "m.*").select("*", "w.*").drop("w")
    words = F.greatest(F.col("n_words"), F.lit(1))
    classes = sum(((F.col("n_words") > upper).cast("int") for upper in LENGTH_CLASSES), F.lit(0))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return counts.withColumns({
        "text_class": classes + F.col("other_script").cast("int") * (len(LENGTH_CLASSES) + 1),
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "capital_share": F.col("n_capitals") / chars})


def at_most_probability(rejected: str, n: str, rate: float) -> Column:
    """P(at most ``rejected`` of ``n`` independent texts are rejected), each with probability ``rate``.

    The exact binomial sum, added up in log space from one term to the next.
    """
    start = F.struct((F.col(n) * F.log1p(F.lit(-rate))).alias("term"), (F.col(n) * F.log1p(F.lit(-rate))).alias("total"))

    def add(sums: Column, k: Column) -> Column:
        term = sums["term"] + F.log((F.col(n) - k + 1) / k * F.lit(rate / (1 - rate)))
        high, low = F.greatest(sums["total"], term), F.least(sums["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(F.col(rejected) > 0, F.sequence(F.lit(1).cast("long"), F.col(rejected))).otherwise(F.array().cast("array<bigint>"))
    # Above the expected number the sum is over a half, and no cutoff passes.
    return F.when(F.col(rejected) > F.col(n) * rate, 1.0).otherwise(
        F.aggregate(steps, start, add, lambda sums: F.exp(sums["total"])))


def choose_cutoffs(measured: DataFrame, max_false: float = MAX_FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """The strictest proven cutoff of each rule and class of texts: ``text_class, <rule>_cutoff...``.

    ``measured`` holds the measures of good texts.  ``max_false`` is shared evenly by
    the rules, and ``error`` by all tests (Bonferroni).  A rule without a proven cutoff in a class, as with
    few labels, has null there and rejects nothing.
    """
    tests = CLASSES * sum(map(len, RULES.values()))
    rejected = [F.count_if(F.col(rule) > cutoff).alias(f"{rule}_{k}") for rule, cutoffs in RULES.items() for k, cutoff in enumerate(cutoffs)]
    counts = measured.groupBy("text_class").agg(F.count("*").alias("n"), *rejected)
    return counts.select("text_class", *[
        F.coalesce(*[F.when(at_most_probability(f"{rule}_{k}", "n", max_false / len(RULES)) <= error / tests, cutoff)
                     for k, cutoff in enumerate(cutoffs)]).alias(f"{rule}_cutoff") for rule, cutoffs in RULES.items()])


def apply_rules(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A text of fewer than 10 words, or with over a fifth of its words in repeated
    sequences, fails outright.  Others are kept unless a measure is above the
    cutoff learned for their class from ``labels (doc_id, quality)``.
    Labels without an id or quality are left out; a document labelled more than
    once counts as good if all its labels do.
    """
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    judged = measured.withColumn("base_failed", base_failed)
    cutoffs = choose_cutoffs(judged.where("not base_failed").join(good, "doc_id", "left_semi"))
    fails = [F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule in RULES]
    failed = fails[0]
    for fail in fails[1:]:
        failed = failed | fail
    # One row for each class.
    return judged.join(F.broadcast(cutoffs), "text_class", "left").withColumn("kept", ~F.col("base_failed") & ~failed)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    measured = saved(measure(read(spark, data_dir, "documents")), "measures")
    return apply_rules(measured, read(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
