"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Long tokens with a digit and values assigned to a name are candidates. What
tells a key from an identifier, an address or a file name is its length, how
its characters change kind, how much of it is dictionary words, whether it
stands in a path, and the words beside it. A forest trained on labelled
findings weighs these.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.quality import BLANK
from ledgerlens.llm.store import saved, small_side, table

MASK = "[SECRET]"
KEY = "[A-Za-z0-9+/_.@%~!#$*^-]"
OTHER = KEY.replace("[", "[^")
LONG_WITH_DIGIT = rf"(?={KEY}*[0-9]){KEY}{{12,}}"
ASSIGNED = rf"[=:][\"']*{KEY}{{8,}}"
# A run of key characters with what stands before it, and the padding of base64 after it.
PIECE = rf"{OTHER}*{KEY}+(?:={{1,2}}+(?![\"']*{KEY}))?"
# Names that secrets are assigned to, and names of things that only look like secrets.
SECRET_NAMES = "api_key apikey auth bearer credential passwd password private_key pwd secret token".split()
OTHER_NAMES = "asset build checksum commit digest etag file hash id img md5 order page ref revision sha1 sha256 src trace uuid version".split()
# Common words of identifiers, addresses and placeholders.
DICTIONARY = "account admin and app asset build change client code com config data date default demo doc example file for from group here home image index info key link list local log mail main name net new number order page password path place port post product public read report sample script secret server service site table temp test text the time token type update user value version view web with word your".split()
# Labelled findings that are made when the caller gives none; also the most that are learned from.
LABELLED_ROWS = 4_000
TREES, DEPTH = 16, 7
FEATURES = "length digits capitals symbols changes hexadecimal dictionary path address assigned quoted secret_name other_name".split()


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `value`, `word` (the value and the name stuck to it), `before` and `after` of every candidate.

    What stands between white space can hold many, as in addresses and compact JSON.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.array_remove(F.split(F.col(text_col).cast("string"), BLANK), "").alias("words"))
    at = lambda all, i: F.coalesce(F.get(all, i), F.lit(""))
    once = lambda value, use: F.transform(F.array(value), use)[0]  # computes `value` a single time

    def hits(all: Column) -> Column:
        named = lambda i: at(all, i - 1).rlike("[=:]$")
        is_hit = lambda w, i: w.rlike(f"{LONG_WITH_DIGIT}|{ASSIGNED}") | ((F.length(w) >= 8) & named(i))

        def within(w: Column, i: Column) -> Column:
            def judged(pieces: Column) -> Column:
                def one(piece: Column, k: Column) -> Column:
                    name = F.when(piece.rlike(f"^{OTHER}*[=:]"), F.regexp_replace(at(pieces, k - 1), f"^{OTHER}+", "")).otherwise("")
                    before = F.when(k < 2, F.concat_ws(" ", at(all, i - 2), at(all, i - 1))).otherwise("")
                    found = F.struct(F.regexp_extract(piece, f"{KEY}+=*$", 0).alias("value"), F.concat(name, piece).alias("word"), before.alias("before"), at(all, i + 1).alias("after"))
                    return F.when(piece.rlike(f"{LONG_WITH_DIGIT}|{ASSIGNED}") | (named(i) & piece.rlike(f"{KEY}{{8,}}")), found)

                return F.filter(F.transform(pieces, one), lambda h: h.isNotNull())

            return F.when(is_hit(w, i), once(F.regexp_extract_all(w, F.lit(PIECE), F.lit(0)), judged))

        return F.flatten(F.filter(F.transform(all, within), lambda h: h.isNotNull()))

    return words.select("doc_id", F.explode(once(F.col("words"), hits)).alias("hit")).select("doc_id", "hit.*")


def with_features(found: DataFrame) -> DataFrame:
    """Candidates with the measures that the forest weighs."""
    value, context = F.col("value"), F.lower(F.concat_ws(" ", "before", F.regexp_extract("word", r"^(.*?)[=:]", 1)))
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = F.translate(value, upper + upper.lower() + digits, "A" * 26 + "a" * 26 + "9" * 10)
    share = lambda pattern, of=value: 1 - F.length(F.regexp_replace(of, pattern, "")) / F.length(value)
    flag = lambda test: test.cast("double")
    named = lambda names: flag(context.rlike(rf"(^|[^a-z])({'|'.join(names)})([^a-z]|$)"))
    measures = {
        "length": F.length(value).cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) / F.length(value),
        "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$") & value.rlike("[A-Fa-f]")),
        "dictionary": share("|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower(value)),
        "path": flag(F.col("word").rlike(r"://|^[^=:]*/[^=:]*/|\.[a-z]{2,5}[^a-zA-Z0-9]*$")),
        "address": flag(value.rlike(r"@[^@]*\.|^[0-9.:-]+$")),
        "assigned": flag(F.col("word").rlike("[=:]") | F.col("before").rlike("[=:]$")),
        "quoted": flag(F.col("word").rlike("[\"']")),
        "secret_name": named(SECRET_NAMES),
        "other_name": named(OTHER_NAMES),
    }
    return found.withColumns(measures)


def made_findings(spark: SparkSession, rows: int = LABELLED_ROWS) -> DataFrame:
    """Labelled texts with one made-up secret or look-alike each: `label` (1: secret) and `text`."""
    i, h = F.col("id"), lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    pick = lambda options, salt: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    size = lambda least, most: (F.pmod(F.xxhash64("id", F.lit("size")), F.lit(most - least + 1)) + least).cast("int")
    number = lambda salt, below: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(below)).cast("string")
    mixed = F.regexp_replace(F.base64(F.unhex(h("m"))), "=", "")
    key = F.when(i % 3 == 0, F.substr(h("k"), F.lit(1), size(16, 64))).when(i % 3 == 1, F.substr(mixed, F.lit(1), size(14, 43))).otherwise(h("k").substr(1, 40))
    issued = F.concat(pick(["AKIA", "ASIA"], "i"), F.upper(F.regexp_replace(F.base64(F.unhex(h("i"))), "[^A-Za-z0-9]", "").substr(1, 16)))
    secret_name, other_name = pick(SECRET_NAMES, "s"), pick(OTHER_NAMES, "o")
    # Passwords that people choose: made-up words, often with a number.
    syllables = lambda salt: F.concat(*[pick("ba cor den fil gro hum jas kel lim mon nor pra quin ros sta tur vel wim".split(), f"{salt}{n}") for n in range(2)])
    chosen = F.concat(F.initcap(syllables("u")), F.initcap(syllables("v")), F.when(i % 3 > 0, number("c", 9999)).otherwise(""))
    marked = F.concat(syllables("y"), pick(["!", "#", "$", "*", "^"], "y"), F.initcap(syllables("z")), number("d", 999), pick(["", "!", "#"], "z"))
    plain = F.concat(syllables("w"), syllables("x"))
    word = pick([*DICTIONARY, "le", "und", "que", "of", "is"], "w")
    secret = [F.concat(secret_name, F.lit(' = "'), key, F.lit('"')), F.concat(secret_name, F.lit("="), key), F.concat(secret_name, F.lit(": "), key), F.concat(word, F.lit(" "), issued), F.concat(secret_name, pick(["=", ": ", ":"], "a"), F.when(F.pmod(F.xxhash64("id", F.lit("m")), F.lit(4)) > 0, chosen).otherwise(marked))]
    other = [
        F.concat(other_name, F.lit(" "), key),
        F.concat(other_name, F.lit("="), key),
        F.concat(F.lit("https://example.com/"), other_name, F.lit("/"), key.substr(1, 24), pick([".js", ".png", ".html", "/"], "e")),
        F.concat(word, number("a", 9999), F.lit("@mail"), number("b", 99), F.lit(".example.com")),
        F.concat_ws(".", F.concat(F.lit("1"), number("a", 99)), F.concat(F.lit("1"), number("b", 99)), F.concat(F.lit("1"), number("c", 99)), F.concat(F.lit("1"), number("d", 99))),
        F.concat(word, F.lit(" "), F.rpad(number("a", 10**16), 16, "7")),
        F.concat(secret_name, F.lit("="), pick(["your_password_here", "changeme_default", "example_token_value", "test_user_password", "<password>your-secret"], "p")),
        F.concat_ws("_", word, pick(DICTIONARY, "x"), pick(DICTIONARY, "y"), number("a", 99)),
        F.concat(pick([*OTHER_NAMES, *DICTIONARY], "n"), pick(["=", ": ", ":"], "a"), F.when(i % 3 == 0, chosen).otherwise(plain)),
        F.concat(F.lit("2024-0"), number("a", 9), F.lit("-1"), number("b", 9), F.lit("T1"), number("c", 9), F.lit(":30:00")),
    ]
    choose = lambda options: F.element_at(F.array(*options), (F.floor(i / 2) % len(options) + 1).cast("int"))
    text = F.when(i % 2 == 1, choose(secret)).otherwise(choose(other))
    return spark.range(rows).select((i % 2).alias("label"), F.concat(word, F.lit(" "), pick(DICTIONARY, "z"), F.lit(" "), text, F.lit(" "), word).alias("text"))


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def train(labelled: DataFrame, label_col: str = "label", text_col: str = "text", most: int = LABELLED_ROWS) -> RandomForestClassificationModel:
    """A forest from labelled findings: text around one finding each, label 1 for a true secret.

    Learns from at most `most` findings, those first by hash.
    """
    found = with_features(candidates(labelled, label_col, text_col)).orderBy(F.xxhash64("word", "before")).limit(most)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7)
    return forest.fit(_assembled(found.withColumn("label", F.col("doc_id").cast("double"))))


def scan(docs: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate with `score`, the forest's probability, and `is_secret`.

    Null, empty and blank texts have no candidates, nor has an empty table. A
    value that stands twice in a text is found twice, with the words beside it
    each time. Only id and text are read, so other columns can't clash.
    """
    scored = model.transform(_assembled(with_features(candidates(docs, id_col, text_col))))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "value", "word", "before", "after", score.alias("score"), (score >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every secret of a document replaced by a mask; all rows and columns stay.

    Rows that share an id, or have none, are cleaned of each other's secrets too.
    """
    longest_first = F.reverse(F.array_sort(F.transform(F.collect_set("value"), lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    secrets = saved(findings.where("is_secret").groupBy(F.col("doc_id").alias("__doc")).agg(longest_first.alias("__secrets")), "secrets")
    masked = F.aggregate("__secrets", F.col(text_col), lambda text, s: F.replace(text, s["v"], F.lit(MASK)))
    joined = docs.join(small_side(secrets), docs[id_col].eqNullSafe(F.col("__doc")), "left")
    return joined.withColumn(text_col, F.coalesce(masked, F.col(text_col))).drop("__doc", "__secrets")


def scan_secrets(spark, data_dir: str) -> DataFrame:
    """All candidates of `documents` with the forest's verdict; values only as digests."""
    found = scan(table(spark, data_dir, "documents"), train(made_findings(spark)))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), F.col("value").substr(1, 4).alias("starts_with"), "before", "score", "is_secret")
