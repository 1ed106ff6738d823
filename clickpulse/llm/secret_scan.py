"""Find secrets in documents, with a random forest that sorts out false alarms.

Patterns find candidates: long words that mix letters and digits, whatever is
assigned to a name such as ``password`` or said to be one, passwords in
addresses, and the bodies of key blocks. The forest is trained on
findings that people have labelled. It sees what a candidate is made of, how
much of it common words explain, and what stands around it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# A word with such a run of 16 characters or more, a letter and a digit among them.
CANDIDATE = r"(?<![\w\-/+.])(?=[\w\-/+.]*?[0-9])(?=[\w\-/+.]*?[A-Za-z])[\w\-/+.]{16,}+"

# Labelled findings that the forest is trained on, at most.
TRAINING_FINDINGS = 20_000

#: Parts of words that names, addresses and versions are made of.
COMMON_PARTS = (
    "example", "mail", "com", "org", "net", "http", "www", "image", "file", "test", "user", "page", "index",
    "version", "release", "build", "html", "json", "data", "name", "sample", "demo", "docs", "static", "assets",
)

# "key" and "api" only as words of their own in a name: neither "monkey" nor "capital".
SECRET_WORDS = (
    r"token|secret|passw|pwd|(?<![a-z])key|(?-i:(?<=[a-z])Key)|(?:access|private|api)key|(?<![a-z])api(?![a-z])|auth|credential|bearer"
)
PASSWORD_WORDS = "passw|pwd|secret"
HARMLESS_WORDS = "sha|md5|hash|digest|checksum|commit|revision|uuid|etag|version|id|see|from"

FEATURES = ("size", "digits", "capitals", "marks", "turns", "turns_per_char", "common", "hex_only", "said_secret", "said_password", "assigned", "placed", "said_harmless", "mail", "quoted", "test_path")

# A name with a secret word in it, and = or : after it.
_NAME = rf"(?:{SECRET_WORDS})[\w\-.]*+[\"'`\]]*+[\x20\x09]*+[=:]++>?"
# What is assigned: a quoted text on one line, or all up to the next white space but for closing marks; not one more such name.
_VALUE = rf"(?![\"'`]?[\w\-.]*?{_NAME}\s)(?:([\"'`])[^\r\n]+?(?<!\\)\2|\S+?(?=[,;\"'`]*+(?:\s|$)))"
ASSIGNMENT = rf"(?i){_NAME}\s*+({_VALUE})"
# "The password is ...", without closing marks.
_TOLD = rf"(?:{PASSWORD_WORDS})[\w\-]*+[\x20\x09]++(?:is|was)"
STATEMENT = rf"(?i){_TOLD}[\x20\x09]++(\S+?(?=[.,;!?\"'`)]*+(?:\s|$)))"
# The password of scheme://user:password@host.
ADDRESS = r"://[^\s/:@]*+:([^\s/@]++)(?=@)"
_BLOCK = r"-----BEGIN [A-Z\x20]{0,40}PRIVATE KEY[A-Z\x20]{0,40}-----"
KEY_BLOCK = rf"{_BLOCK}\s*+([^\-\s][^\-]*[^\-\s])(?=\s*+-----END)"

# Where values stand that count whatever they are made of. The first group is the value and ends the match.
PLACES = (ASSIGNMENT, STATEMENT, ADDRESS, KEY_BLOCK)


def _values_at(place: str, text: Column, words: Column) -> Column:
    """The values that stand in such places of a text, as an array of findings."""
    # Between the values lie the gaps of the text, each with what leads to the next value.
    whole, values, gaps = (F.regexp_extract_all(text, F.lit(place), F.lit(0)), F.regexp_extract_all(text, F.lit(place), F.lit(1)), F.split(text, place))
    rows = F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    ended = F.transform(
        rows,
        lambda r, i: F.regexp_count(
            F.concat(F.when(i > 0, F.get(values, i - 1)).otherwise(F.lit("")), r["gap"], F.substring(r["whole"], F.lit(1), F.length(r["whole"]) - F.length(r["value"]))),
            F.lit(r"\S\s"),
        ),
    )
    word_no = lambda i: F.aggregate(F.slice(ended, F.lit(1), i + 1), F.lit(0), lambda n, k: n + k)
    return F.transform(rows, lambda r, i: _finding(words, word_no(i), F.regexp_replace(r["value"], r"^([\"'`])(.+)\1$|^[\"'`]+(?=.)", "$2")))


def _finding(words: Column, word_no: Column, candidate: Column) -> Column:
    return F.struct(
        word_no.alias("word_no"),
        F.get(words, word_no).alias("word"),
        F.concat_ws(" ", F.get(words, word_no - 2), F.get(words, word_no - 1)).alias("before"),
        F.get(words, word_no + 1).alias("after"),
        candidate.alias("candidate"),
    )


def secret_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text, with the word that holds it and its neighbours.

    ``docs`` needs ``doc_id`` and ``text`` and may have a ``path``. Returns
    ``doc_id``, ``path``, ``word_no`` (from 0), ``candidate``, ``word``,
    ``before`` (the two words before it) and ``after``. A null text has none.
    A value in one of the ``PLACES`` counts whatever its length and characters;
    quoted ones and key blocks can have several words, of which ``word`` is the
    first. An empty table gives no rows, and repeated rows repeat their candidates.
    """
    path = F.col("path").cast("string") if "path" in docs.columns else F.lit(None).cast("string")
    words = docs.where(reduce(or_, [F.col("text").rlike(p) for p in (CANDIDATE, *PLACES)])).select(
        "doc_id", path.alias("path"), F.col("text").cast("string").alias("text"), F.split(F.regexp_replace("text", rf"^{SPACE}", ""), SPACE).alias("words")
    )
    numbered = F.filter(
        F.transform("words", lambda w, i: F.when(F.length(w) >= 16, F.struct(i.alias("word_no"), w.alias("word")))),
        lambda x: x.isNotNull() & x["word"].rlike(CANDIDATE),
    )
    runs = F.transform(
        numbered,
        lambda x: F.transform(F.regexp_extract_all(x["word"], F.lit(CANDIDATE), F.lit(0)), lambda c: _finding(F.col("words"), x["word_no"], c)),
    )
    text = F.col("text")
    placed = F.flatten(F.array_compact(F.array(*[F.when(text.rlike(p), _values_at(p, text, F.col("words"))) for p in PLACES])))
    found = words.withColumn("runs", F.flatten(runs)).withColumn("placed", placed)
    both = F.concat("runs", F.array_except("placed", "runs"))
    return found.select("doc_id", "path", F.explode(both).alias("hit")).select("doc_id", "path", "hit.word_no", "hit.word", "hit.before", "hit.after", "hit.candidate")


def _share(text: Column, pattern: str) -> Column:
    """The share of a text's characters that a pattern takes away."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def _described(findings: DataFrame) -> DataFrame:
    """Add the forest's features to findings; nulls read as empty text."""
    text = F.coalesce("candidate", F.lit(""))
    context = F.lower(F.concat_ws(" ", "before", F.replace(F.coalesce("word", F.lit("")), text, F.lit(" "))))
    # A short candidate may also occur in the name before it.
    around = F.concat_ws(" ", "before", "word")
    named = F.regexp_extract(around, rf"(?i)({_NAME}|{_TOLD}\s)", 1)
    turns = F.regexp_count(text, F.lit(r"(?<=[A-Za-z])[^A-Za-z]|(?<=[0-9])[^0-9]|(?<=[a-z])[A-Z]"))
    values = {
        "size": F.log1p(F.length(text)),
        "digits": _share(text, "[0-9]"),
        "capitals": _share(text, "[A-Z]"),
        "marks": _share(text, "[^A-Za-z0-9]"),
        "turns": F.least(turns, F.lit(100)),
        "turns_per_char": turns / F.greatest(F.length(text), F.lit(1)),
        "common": _share(F.lower(text), "|".join(COMMON_PARTS)),
        "hex_only": text.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "said_secret": context.rlike(SECRET_WORDS) | (named != ""),
        "said_password": named.rlike(f"(?i){PASSWORD_WORDS}"),
        "assigned": named != "",
        # in an address or a key block, where hardly anything else stands
        "placed": F.coalesce(F.contains("word", F.concat(F.lit(":"), text, F.lit("@"))), F.lit(False)) | around.rlike("PRIVATE KEY[A-Z ]*-----"),
        "said_harmless": context.rlike(rf"\b({HARMLESS_WORDS})"),
        # either half of a mail address
        "mail": F.coalesce("word", F.lit("")).rlike(r"^[^:/]*\w@\w"),
        "quoted": F.coalesce("word", F.lit("")).rlike("[\"'`]"),
        "test_path": F.lower(F.coalesce("path", F.lit(""))).rlike("test|example|fixture|doc"),
    }
    rows = findings.withColumns({f"_{name}": value.cast("double") for name, value in values.items()})
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features").transform(rows)


def train_secret_forest(labelled: DataFrame, most: int = TRAINING_FINDINGS, seed: int = 0) -> RandomForestClassificationModel | None:
    """Train on labelled findings: rows as ``secret_candidates`` returns them, with ``secret`` 1 for a real one and 0 for a false alarm.

    At most ``most`` rows are used, drawn by a hash of the candidate and what
    stands before it. Rows with a null label are left out; without any other
    there is no forest.
    """
    rows, drawn = labelled.where("secret in (0, 1)"), F.xxhash64("candidate", "before")
    found = rows.count()
    if not found:
        return None
    # The lowest hashes: about twice as many as wanted, so that few rows meet in the task that sorts them.
    share = min(1.0, 2 * most / found)
    rows = rows.where(drawn <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))).orderBy(drawn, "candidate", "before").limit(most)
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction", numTrees=20, maxDepth=6, seed=seed
    )
    return forest.fit(_described(rows).withColumn("_label", F.col("secret").cast("double")).select("_features", "_label"))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets with a probability of ``least`` or more.

    Returns ``doc_id``, ``word_no``, ``n_chars``, ``sha256`` of the secret, so that
    reports don't spread it, and ``probability``. Without a forest every
    candidate is returned, with a probability of null.
    """
    found = secret_candidates(docs)
    if forest is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = forest.transform(_described(found)).withColumn("probability", F.get(vector_to_array("_probability"), F.lit(1)))
    return (
        scored.where(F.coalesce("probability", F.lit(1.0)) >= least)
        .select("doc_id", "word_no", F.length("candidate").alias("n_chars"), F.sha2(F.col("candidate").cast("binary"), 256).alias("sha256"), "probability")
    )
