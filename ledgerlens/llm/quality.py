"""Quality rules kept as a ledger of bits, on which policies are applied later.

Every text is measured once. Each rule that it breaks sets one bit, so a policy
is only a mask of rules: applying another version, or asking what a rule costs,
needs bitwise operations on the ledger and no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import table

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Rule name -> SQL condition over the measurements; the position is the bit. Only append.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "n_words > 0 and 2 * n_capital_words > n_words",
    "exclamations": "5 * n_exclamations > n_words",
    "few_letters": "2 * n_letter_words < n_words",
    "stuttering": "4 * n_stutters > n_words",
}
BASE = ("too_few_words", "repeated_passages")
# A policy version is the set of rules that reject a document. Published versions never change.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines", "word_length"),
    "v2": tuple(RULES),
}


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column, n: Column) -> Column:
    """Words covered by windows of `WINDOW` words that occur twice or more in the text."""
    hashes = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        # Each start adds the words up to the next start, a whole window at most.
        step = F.transform(starts, lambda s, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), s - F.get(starts, i - 1))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        same = lambda w, other: F.coalesce(w["h"] == F.get(ordered, other)["h"], F.lit(False))
        kept = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return _let(F.array_sort(F.transform(kept, lambda w: w["i"])), covered)

    def count(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(pairs, repeated)).otherwise(F.lit(0).cast("long"))

    return F.when(n >= WINDOW, _let(hashes, count)).otherwise(F.lit(0).cast("long"))


def ledger(docs: DataFrame, text_col: str = "text", into: str = "quality") -> DataFrame:
    """`docs` with a struct column of all measurements and `failed`, the bits of broken rules.

    The struct replaces a column of the same name; all other columns stay. A
    null text is measured as an empty one, which has too few words. Repeated
    rows are measured each on their own, and an empty table stays empty.
    """
    text, words, n = F.coalesce(F.col("__text"), F.lit("")), F.col("__words"), F.size("__words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    having = lambda pattern: F.size(F.filter(words, lambda w: w.rlike(pattern)))
    measured = {
        "n_words": n,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": removed(r"[#*$%&|<>]+"),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": _repeat_words(words, n),
        "n_capital_words": having(r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$"),
        "n_exclamations": removed("!+"),
        "n_letter_words": having(r"\p{L}"),
        "n_stutters": _let(words, lambda all: F.size(F.filter(all, lambda w, i: (i > 0) & (w == F.get(all, i - 1))))),
    }
    inner = "__measured"
    unpacked = {name: f"{inner}.{name}" for name in measured}
    rules = {f"__rule{i}": F.expr(_qualified(rule, unpacked)) for i, rule in enumerate(RULES.values())}
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(rules.values()):
        failed = failed.bitwiseOR(F.when(rule, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return (
        docs.withColumn("__text", F.col(text_col).cast("string"))
        .withColumns({"__words": F.array_remove(F.split(text, BLANK), ""), "__lines": lines})
        .withColumn(inner, F.struct(*[v.cast("long").alias(k) for k, v in measured.items()]))
        .withColumn(into, F.struct(f"{inner}.*", failed.alias("failed")))
        .drop("__text", "__words", "__lines", inner)
    )


def _qualified(rule: str, names: dict[str, str]) -> str:
    return " ".join(names.get(word, word) for word in rule.split())


def passes(policy: str, failed: Column) -> Column:
    """Whether a document with these failure bits is kept under a policy version."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledgers: DataFrame, policy: str, failed: str = "quality.failed") -> DataFrame:
    """What each rule of a policy costs: documents it fails, and those that only it rejects.

    The ledger is first counted by failure bits (at most 2 to the number of
    rules); everything after that is bitwise work on these few rows.
    """
    counts = ledgers.groupBy(F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    return (
        counts.select("bits", "n", each.alias("r"))
        .groupBy("r.rule")
        .agg(total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("fails"), total(F.col("bits") == F.col("r.bit")).alias("only_this_rule"))
    )


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Measurements, broken rules and verdict for every document of `documents`."""
    docs = ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    q = F.col("quality")
    return docs.select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("base", q["failed"])).alias("base_failed"),
        passes("v2", q["failed"]).alias("kept"),
        q["failed"].alias("failed_rules"),
    )
