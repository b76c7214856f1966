"""Secrets in text: a random forest decides which token-like strings are credentials.

Any long run of token characters is a candidate if it has a digit or a credential word stands
just before it. Its own shape, how much of it is
made of dictionary words, paths around it and the words next to it become features, and a forest
trained on labelled findings removes the false positives: checksums, identifiers, file names.
All of it is DataFrame expressions and a Spark ML model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, functions as F

from strata.session import shared_root

#: At most this many labelled findings train the forest; of more, the same ones are picked every time.
MAX_TRAINING_ROWS = 50_000
NEIGHBOURS = 3

#: A string starts after any other sign, so also after the ``=`` of an assignment; one or two ``=`` may end it.
_STRING = r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/.-]{12,}(?:={1,2}(?![A-Za-z0-9_+/=.-]))?"
_WITH_DIGIT = r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*[0-9])[A-Za-z0-9_+/.-]{12}"

#: Parts of names and file names that people write, as opposed to random strings.
DICTIONARY = ("test|example|sample|demo|user|name|file|data|date|report|image|index|main|page|session|handler|service|"
              "client|server|config|default|value|type|mail|host|http|www|com|org|net|version|release|build|final|draft|"
              "copy|backup|chapter|section|table|figure|model|item|order|invoice|number|class|function|module|package")

_CREDENTIAL_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|auth|credential|bearer|private"
#: A credential word, the rest of its name, and the signs up to what it names.
_NAMING = rf"(?:{_CREDENTIAL_WORDS})[\w.-]*\W+(?:is\W+)?"
_NAMED = _NAMING + "[A-Za-z0-9_+/.-]{12}"
_REFERENCE_WORDS = r"(?i)commit|sha-?\d|md5|checksum|digest|hash|etag|uuid|revision|build|object|isbn|order|invoice|card|phone"


def find_candidates(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per candidate: the ``keep`` columns, ``word`` (its place among the text's words), ``candidate``,
    and the text just ``before`` and ``after`` it. Null and empty texts have none."""
    neighbours = lambda words, first, n: F.array_join(F.slice(words, first, n), " ")
    left = lambda words, i: neighbours(words, F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.least(i, F.lit(NEIGHBOURS)))
    has_candidate = lambda words, w, i: w.rlike(_STRING) & (
        w.rlike(_WITH_DIGIT) | F.concat_ws(" ", left(words, i), w).rlike(_NAMED))
    around = lambda words: F.filter(
        F.transform(words, lambda w, i: F.when(has_candidate(words, w, i), F.struct(
            i.alias("word"), w.alias("text"), left(words, i).alias("left"),
            neighbours(words, i + 2, F.lit(NEIGHBOURS)).alias("right")))),
        lambda found: found.isNotNull())
    # The word list is bound once for the whole text instead of being split anew for every word.
    found = F.flatten(F.transform(F.array(F.split(text_col, r"\s+")), around))
    words = docs.where(F.col(text_col).rlike(_WITH_DIGIT) | F.col(text_col).rlike(_NAMED)).select(
        *keep, F.explode(found).alias("w"))
    before = lambda s: F.concat_ws(" ", "w.left", F.substr("w.text", F.lit(1), F.position(s, "w.text") - 1))
    strings = F.filter(F.regexp_extract_all("w.text", F.lit(_STRING), F.lit(0)),
                       lambda s: s.rlike("[0-9]") | before(s).rlike(_NAMING + "$"))
    tokens = words.select(*keep, "w", F.posexplode(strings).alias("nth", "candidate"))
    at = F.position("candidate", "w.text")
    return tokens.select(
        *keep, "w.word", "nth", "candidate", before(F.col("candidate")).alias("before"),
        F.concat_ws(" ", F.substr("w.text", at + F.length("candidate")), "w.right").alias("after"))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def _features() -> dict[str, Column]:
    letters = F.lower("candidate")
    matches = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return {
        "length": F.length("candidate").cast("double"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "signs": _share("[^A-Za-z0-9]"),
        "transitions": _share("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "is_hex": matches("candidate", "^[0-9a-f]+$|^[0-9A-F]+$"),
        "dictionary": 1 - F.length(F.regexp_replace(letters, DICTIONARY, "")) / F.length("candidate"),
        "in_path": F.greatest(matches("candidate", r"/.*/|\.[a-z]{2,4}$"), matches("before", r"[/\\@]$")),
        "credential_word": matches("before", _CREDENTIAL_WORDS),
        "reference_word": matches("before", _REFERENCE_WORDS),
        "assigned": matches("before", r"""[=:]\s*["']?$"""),
        "quoted": matches("before", r"""["']$"""),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.withColumns({f"_{name}": column for name, column in _features().items()})


def training_rows(findings: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` different findings, the same ones however the rows are partitioned.

    A threshold on their hashes lets about that many through, so the final sort reads no more, whatever the table's size.
    """
    finding = ["candidate", "before", "after"]
    share = min(1.0, max_rows / max(findings.count(), 1))
    few = findings.where(F.pmod(F.xxhash64(*finding), F.lit(1 << 40)) < int(share * (1 << 40)))
    return few.dropDuplicates([*finding, "is_secret"]).orderBy(F.xxhash64(*finding), *finding, "is_secret").limit(max_rows)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """Fit the forest on ``candidate, before, after, is_secret``; rows with a null candidate or label are left out.

    A finding that repeats counts once."""
    usable = labelled.where("candidate != '' AND is_secret IS NOT NULL")
    shared_root(labelled.sparkSession)
    rows = training_rows(usable, max_rows).checkpoint()
    examples = _with_features(rows).withColumn("label", F.col("is_secret").cast("double"))
    gather = VectorAssembler(inputCols=[f"_{name}" for name in _features()], outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_prediction", numTrees=40, maxDepth=8, seed=17)
    return Pipeline(stages=[gather, forest]).fit(examples)


def score(model: PipelineModel, findings: DataFrame) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to candidates."""
    scored = model.transform(_with_features(findings)).withColumn("probability", vector_to_array("_probability")[1])
    return scored.select(*findings.columns, "probability", (F.col("probability") >= 0.5).alias("is_secret"))
