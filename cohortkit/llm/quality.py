"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that fails. Policies are versioned sets of rules: a
policy is applied, and the effect of leaving out one of its rules is counted,
by bitwise operations on the stored bits, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, without
from cohortkit.sources.storage import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Length in words, a power of two, of the windows in which repetition is looked for.
REPEAT_WINDOW = 8

#: Rules by bit position. Each is a condition on the measurements under which a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
#: Policies by version: the rules that reject a document.
POLICIES = {1: BASE_RULES, 2: tuple(RULES)}
CURRENT_POLICY = 2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules`` in the ledger's ``failed_bits``."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _repeat_starts(windows: str) -> Column:
    """Start positions, in order, of the windows whose hash occurs more than once in the array ``windows``."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the measurements of the whole text of each row of ``docs``.

    A word is a run of characters other than space and the ASCII controls 9 to
    13. Null and empty texts have no words. ``n_repeat_words`` counts the words
    inside 8-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    w = REPEAT_WINDOW
    words = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
        .otherwise(0).cast("long").alias("n_symbols"))
    hashed = words.select(
        "doc_id", "text_hash", "n_symbols", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"))
    # Hashes of 2, 4 and 8 words in a row, each from two of the half length; the last ones run over the end.
    windows, half = hashed, 1
    while half < w:
        later = F.slice("hashes", half + 1, F.greatest(F.size("hashes"), F.lit(1)))
        windows = windows.withColumn("hashes", F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)))
        half *= 2
    windows = windows.withColumn("windows", F.when(
        F.col("n_words") > w, F.slice("hashes", 1, (F.col("n_words") - (w - 1)).cast("int"))))
    # Sorted by hash, a repeated window stands next to its equal.
    placed = windows.withColumn("placed", _repeat_starts("windows"))
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.col("placed"))
    after = F.concat(F.slice("placed", 2, F.size("placed")), F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
    near = placed.withColumn("near", F.arrays_zip(
        F.col("placed").alias("at"), before.alias("before"), after.alias("after")))
    starts = near.withColumn("starts", F.array_sort(F.transform(
        F.filter("near", lambda x: x["at"].isNotNull() & (
            F.coalesce(x["at"]["h"] == x["before"]["h"], F.lit(False))
            | F.coalesce(x["at"]["h"] == x["after"]["h"], F.lit(False)))),
        lambda x: x["at"]["i"])))
    # A start covers the words up to the next start, at most a whole window.
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-w).alias("last")),
        lambda a, s: F.struct((a["n"] + F.least(F.lit(w), s - a["last"])).alias("n"), s.alias("last")),
        lambda a: a["n"])
    return starts.select("doc_id", "text_hash", *MEASURES[:-1], F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``measure`` with ``failed_bits``, which has one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measure(docs).withColumn("failed_bits", failed.cast("long"))


def passes(version: int = CURRENT_POLICY, bits: str = "failed_bits") -> Column:
    """Whether a ledger row passes the policy ``version``."""
    return F.col(bits).bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents it fails, and documents that only it rejects.

    The ledger is first reduced to one row per combination of failure bits.
    Returns ``rule``, ``n_failed`` and ``n_rescued`` (kept if the rule were left out).
    """
    mask = rule_mask(POLICIES[version])
    combined = ledger.groupBy("failed_bits").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                      for r in POLICIES[version]])
    each = combined.select("failed_bits", "n", F.inline(rules))
    failed = F.col("failed_bits").bitwiseAND(F.lit(mask))
    return each.groupBy("rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(failed == F.col("bit"), F.col("n")).otherwise(0)).alias("n_rescued"))


def keep_quality(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged. The ledger is stored first, so texts are measured once."""
    ledger = write_table(rule_ledger(docs), run_folder(docs.sparkSession, "quality"))
    return without(docs, ledger.where(~passes(version)))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of all documents, with the verdicts of the base rules and of the current policy."""
    ledger = rule_ledger(read_table(spark, root, "documents"))
    base_failed = F.col("failed_bits").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), passes().alias("kept"), "n_lines", "failed_bits")
