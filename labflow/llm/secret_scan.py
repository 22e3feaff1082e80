"""Credentials in documents: suspicious words judged by a random forest trained on labelled findings.

A candidate is a word of 16 or more characters with a digit, or any word that
a credential word announces, as in ``password = ...`` or ``pwd=...``. Shorter
words that nothing announces can't be told from ordinary ones, so a short
credential in the middle of prose is not found. Most candidates are harmless:
card numbers, addresses, hashes, placeholders. The forest sees how long the
value is, how often its characters change between small letters, capitals,
digits and signs, how much of it is made of words in use elsewhere in the
documents, what kind of path it lies under and which words stand around it.

Candidates, features and scores are SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

MIN_LENGTH = 16
# Labelled findings that the forest is trained on at most.
SAMPLE_FINDINGS = 20_000
# Texts in which a run of letters must occur as a word to count as one.
MIN_WORD_TEXTS = 3

# Words that announce a credential, and parts of paths that hold examples.
SECRET_WORDS = "pass|pwd|secret|token|api.?key|access.?key|credential|auth|private"
# At the end of the words in front: a credential word, then at most signs or a verb.
ANNOUNCED_BEFORE = rf"(?i)({SECRET_WORDS})[\w.-]*[^\p{{L}}\p{{N}}\s]*( ([^\p{{L}}\p{{N}}\s]+|is|was))?$"
# A credential word with a value behind it.
ANNOUNCED_INSIDE = rf"(?i)({SECRET_WORDS})[^=:>]*[=:>][^\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]"
EXAMPLE_PATHS = "test|example|sample|demo|mock|fixture|doc"

# Where nobody has judged findings yet: public formats of access keys, tokens and passwords, and of harmless values.
KNOWN_SECRETS = (
    r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[\w-]{35}|[sr]k_live_[A-Za-z0-9]{24,}"
    r"|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+|[0-9a-f]{40}|[0-9A-F]{40}|(?i:password|passwd|pwd)=[0-9A-Fa-f]{16,})$"
)
MAIL_ADDRESS = r"^[^@:/=\s]+@[\w-]+(\.[\w-]+)+$"
# Words around a finding are told apart by as many columns.
NEIGHBOUR_COLUMNS = 64

FEATURES = [
    "length", "changes", "digits", "capitals", "signs", "kinds", "known_letters", "announced_inside", "announced_before",
    "example_path", "path_depth", "neighbours",
]


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, position, path, before, value, after)`` for each suspicious word in ``documents (doc_id, path, text)``.

    ``position`` counts words from 0, ``before`` and ``after`` hold two words on
    each side and ``value`` is the word without quotes and other signs around it.
    """
    split = documents.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
    long_one = lambda w: (F.length(w) >= MIN_LENGTH) & w.rlike("[0-9]")
    announced = lambda w, before: w.rlike(r"[\p{L}\p{N}]") & (w.rlike(ANNOUNCED_INSIDE) | before.rlike(ANNOUNCED_BEFORE))
    word = lambda i: F.coalesce(F.try_element_at("words", F.greatest(i, F.lit(0)) + 1), F.lit(""))
    before = lambda i: F.concat_ws(" ", F.when(i > 1, word(i - 2)), F.when(i > 0, word(i - 1)))
    # Every word beside the two in front of it, so that no step looks them up in the text again.
    later = lambda n: F.concat(F.array(*[F.lit("")] * n), "words")
    in_turn = F.arrays_zip(F.col("words").alias("word"), later(1).alias("last"), later(2).alias("second_last"))
    place = lambda w, i: F.when(long_one(w["word"]) | announced(w["word"], F.concat_ws(" ", w["second_last"], w["last"])), i)
    places = split.withColumn("places", F.array_compact(F.transform(in_turn, place))).where(F.size("places") > 0)
    after = lambda i: F.trim(F.concat_ws(" ", word(i + 1), word(i + 2)))
    found = F.transform("places", lambda i: F.struct(i.alias("position"), before(i).alias("before"), word(i).alias("word"), after(i).alias("after")))
    rows = places.select("doc_id", "path", F.explode(found).alias("f")).select("doc_id", "path", "f.*")
    value = F.regexp_replace("word", r"^[^\p{L}\p{N}/+]+|[^\p{L}\p{N}/+=]+$", "")
    kept = rows.withColumn("value", value).where((F.length("value") >= MIN_LENGTH) | announced(F.col("word"), F.col("before")))
    return kept.select("doc_id", "position", "path", "before", "value", "after")


def known_findings(found: DataFrame) -> DataFrame:
    """Labels for a first forest: ``found`` candidates of known formats, each with made-up harmless ones in its place.

    Valid card numbers and mail addresses are false alarms. Candidates of any
    other form may be either, so they are left out.
    """
    card = F.col("value").rlike("^[0-9]{13,19}$") & F.expr("luhn_check(value)")
    harmless = card | F.col("value").rlike(MAIL_ADDRESS)
    secret = F.when(F.col("value").rlike(KNOWN_SECRETS), True).when(harmless, False)
    judged = found.select("path", "before", "value", "after", secret.alias("secret")).where("secret is not null")
    word = F.regexp_extract("before", r"(\p{L}+)\W*$", 1)
    # In the place of a secret: a placeholder, its own beginning as a short secret, and a plain word.
    examples = F.array(
        F.struct("value", "secret"),
        F.when(F.col("secret"), F.struct(F.concat(F.lit("password="), word, F.lit("_"), word, F.lit("_1234")).alias("value"), F.lit(False).alias("secret"))),
        F.when(F.col("secret"), F.struct(F.substring("value", 1, 10).alias("value"), F.lit(True).alias("secret"))),
        F.when(F.col("secret") & (word != ""), F.struct(word.alias("value"), F.lit(False).alias("secret"))),
    )
    return judged.select("path", "before", "after", F.explode(F.array_compact(examples)).alias("e")).select("path", "before", "e.value", "after", "e.secret")


def _letter_runs(value: Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit(r"(\p{L}{3,})"), 1)


def words_in_use(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Those letter runs of the findings that are words in several texts of ``documents``."""
    runs = findings.select(F.explode(_letter_runs(F.col("value"))).alias("run")).distinct()
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("run"))
    # Counted before the join, so that it meets one row per distinct word.
    common = words.groupBy("run").agg(F.count("*").alias("texts")).where(F.col("texts") >= MIN_WORD_TEXTS)
    return common.join(runs, "run", "left_semi").select("run")


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the forest's features to findings with ``path``, ``before``, ``value`` and ``after``; nulls count as empty."""
    value, before, path, after = (F.coalesce(c, F.lit("")) for c in ("value", "before", "path", "after"))
    # Words in front and behind are different features.
    marked = lambda text, mark: F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1), lambda word: F.concat(F.lit(mark), word))
    around = HashingTF(numFeatures=NEIGHBOUR_COLUMNS, binary=True, inputCol="words_around", outputCol="neighbours")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, r"\p{Ll}", "a"), r"\p{Lu}", "A"), r"\d", "0"), r"[^aA0]", "-")
    size = F.greatest(F.length(value), F.lit(1))
    share = lambda mark: F.regexp_count("classes", F.lit(mark)) / size
    known = (
        findings.select("value").distinct().select("value", F.explode(_letter_runs(F.col("value"))).alias("run"))
        .join(words, "run").groupBy("value").agg(F.sum(F.length("run")).alias("letters"))
    )
    return around.transform(
        findings.withColumn("classes", classes).join(known, "value", "left")
        .withColumn("length", F.length(value).cast("double"))
        .withColumn("changes", (F.length(F.regexp_replace("classes", r"(.)\1+", "$1")) - 1) / size)
        .withColumn("digits", share("0")).withColumn("capitals", share("A")).withColumn("signs", share("-"))
        .withColumn("kinds", F.length(F.array_join(F.array_distinct(F.split("classes", "")), "")).cast("double"))
        .withColumn("known_letters", F.coalesce(F.col("letters") / size, F.lit(0.0)))
        .withColumn("announced_inside", F.lower(value).rlike(f"({SECRET_WORDS})[^=:]*[=:]").cast("double"))
        .withColumn("announced_before", F.lower(before).rlike(SECRET_WORDS).cast("double"))
        .withColumn("example_path", F.lower(path).rlike(EXAMPLE_PATHS).cast("double"))
        .withColumn("path_depth", F.size(F.split(path, "/")).cast("double"))
        .withColumn("words_around", F.concat(marked(before, "<"), marked(after, ">")))
        .drop("classes", "letters")
    )


def judged_findings(documents: DataFrame, labelled: DataFrame | None = None, sample: int = SAMPLE_FINDINGS) -> DataFrame:
    """Every candidate of ``documents (doc_id, path, text)`` with its ``score`` from 0 to 1 and ``secret``, true from 0.5.

    ``labelled (path, before, value, after, secret)`` are findings that people
    have judged; without them those of known formats are used. At most
    ``sample`` distinct ones train the forest. If they aren't of both kinds, the
    score is null and every candidate counts as a secret, so that nothing is
    lost. Null and empty texts have no candidates; repeated documents are
    searched each; other columns are ignored.
    """
    found = stored(candidates(documents), "candidates")
    labelled = known_findings(found) if labelled is None else labelled
    labelled = labelled.where("value is not null and secret is not null").select("path", "before", "value", "after", "secret").distinct()
    labelled = stored(labelled.orderBy(F.xxhash64("value", "before"), "secret").limit(sample), "labelled")
    kinds = labelled.agg(F.count_distinct("secret")).first()[0]
    if kinds < 2:
        return found.withColumn("score", F.lit(None).cast("double")).withColumn("secret", F.lit(True))
    words = stored(words_in_use(documents, found.select("value").unionByName(labelled.select("value"))), "words-in-use")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    training = assemble(with_features(labelled, words)).select("features", F.col("secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=11).fit(training)
    scored = forest.transform(assemble(with_features(found, words)))
    score = vector_to_array("probability")[1]
    return scored.select(*found.columns, score.alias("score")).withColumn("secret", F.col("score") >= 0.5)


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which words in the documents are credentials?"""
    return judged_findings(spark.read.parquet(table_path(sf_dir, "documents")).withColumn("path", F.col("source")))
