"""Finding credentials in documents, with a random forest that removes false alarms.

Patterns find candidates generously: long mixed strings, and whatever is
assigned to a name such as ``password``. A random forest then decides on each
candidate by its length, the character pairs it is made of, how much of it is
dictionary words, whether it stands in a path or address, and the words
around it. Everything is Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costscope.llm.tables import read

# Names that credentials are assigned to.
CREDENTIAL_NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth"
# What may follow such a name, as in AWS_ACCESS_KEY_ID and DB_PASSWORD_PROD.
SUFFIX = r"(?:[_-][A-Za-z0-9]{1,20}){0,3}"
# A long run of characters used in keys, with at least one digit.
LONG_STRING = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
ASSIGNED = rf"""(?i)(?:{CREDENTIAL_NAMES}){SUFFIX}["']?\s{{0,3}}[:=]\s{{0,3}}["']?([^\s"'<>,;]{{5,}}[^\s"'<>,;.!?)])"""
# The password in user:password@host. The match begins with the user, so a run of characters is read once.
LOGIN = r"""(?<![\w.%+:-])[\w.%+-]*+:([^\s/@"'<>]{6,}+)@(?=[A-Za-z0-9\[])"""
# Openings that providers give to their keys.
OPENINGS = "AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|AIza|eyJ"
KNOWN_OPENINGS = f"^(?:{OPENINGS})"
# A key with such an opening, with or without a digit.
KNOWN_KEY = rf"(?<![A-Za-z0-9+/_.-])(?:{OPENINGS})[A-Za-z0-9+/_.-]{{11,}}[A-Za-z0-9+/_-]={{0,2}}"
# The most common letter pairs of European languages.
COMMON_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|ro|ic"
# Words that names, paths and placeholders are made of.
DICTIONARY = ("access|admin|backup|base|build|change|class|client|code|config|count|data|date|default|demo|dist|"
              "document|dummy|error|example|field|file|final|form|from|group|here|html|image|index|insert|item|lib|"
              "list|local|lookup|main|model|module|name|node|number|order|package|page|part|password|path|placeholder|"
              "python|report|request|secret|server|service|session|setting|source|string|system|table|temp|test|text|"
              "time|token|type|update|user|value|version|view|your")
# Words ahead of an e-mail address, which looks like user:password@host.
MAIL_WORDS = r"(?i)(?:mail(?:to)?|contact|author|from|to|cc)\W*$"
# Words beside strings that are random but public.
PUBLIC_WORDS = r"(?i)\b(?:commit|sha\d*|md5|checksum|digest|hash|revision|uuid|guid|etag|build|id|issue|order|isbn|doi)\b"

FEATURES = ["length", "digits", "capitals", "switches", "common_pairs", "distinct", "dictionary", "slashes", "in_path",
            "credential_word", "public_word", "known_opening", "hex_only",
            "login", "mail_word"]


def _places(text: Column, value: Column) -> Column:
    """Blocks of ``at, before``: every occurrence of ``value`` in ``text``, from one pass over the text between them.

    An array is copied whenever something is added to it, so places are
    gathered in blocks of 200, for texts that repeat a value very often.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    def state(at: Column, before: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), before.alias("before"), found.alias("found"))

    def place(so_far: Column, piece: Column) -> Column:
        at = so_far["at"] + F.length(piece)
        before = F.right(F.concat(so_far["before"], piece), F.lit(40))
        here = F.array(F.struct(at.alias("at"), before.alias("before")))
        return state(at + F.length(value), F.right(F.concat(before, value), F.lit(40)), F.concat(so_far["found"], here))

    def block(so_far: Column, pieces: Column) -> Column:
        none = F.array().cast("array<struct<at: int, before: string>>")
        return F.transform(F.array(F.aggregate(pieces, state(so_far["at"], so_far["before"], none), place)),
                           lambda b: state(b["at"], b["before"], F.concat(so_far["found"], F.array(b["found"]))))[0]

    def blocks(between: Column) -> Column:
        count = F.size(between) - 1
        return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1)), F.lit(200)),
                           lambda i: F.slice(between, i, F.least(F.lit(200), count - i + 1)))

    start = state(F.lit(1), F.lit(""), F.array().cast("array<array<struct<at: int, before: string>>>"))
    # The array of one element names the pieces, so that the text is split once and not for each block.
    return F.transform(F.array(F.split(text, quoted)),
                       lambda between: F.aggregate(blocks(between), start, block, lambda end: end["found"]))[0]


def candidates(documents: DataFrame) -> DataFrame:
    """``value, at, before`` of each occurrence of a candidate in a row, beside the row's other columns but ``text``.

    ``at`` is the place of the occurrence, counted from 1, and ``before`` the
    40 characters ahead of it. Null and empty texts have no candidates.
    """
    found = F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit(LONG_STRING), F.lit(0)),
                                      F.regexp_extract_all("text", F.lit(KNOWN_KEY), F.lit(0)),
                                      F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1)),
                                      F.regexp_extract_all("text", F.lit(LOGIN), F.lit(1))))
    rest = [c for c in documents.columns if c not in ("text", "value", "at", "before")]
    placed = documents.select(*rest, "text", F.explode(found).alias("value"))
    return placed.select(*rest, "value", F.inline(F.flatten(_places(F.col("text"), F.col("value")))))


def _count(value: str, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)).cast("double")


def with_features(found: DataFrame) -> DataFrame:
    """``found`` with the columns named in ``FEATURES``."""
    size = F.length("value").cast("double")
    features = {
        "length": size,
        "digits": _count("value", "[0-9]") / size,
        "capitals": _count("value", "[A-Z]") / size,
        "switches": _count("value", "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])") / size,
        "common_pairs": _count("value", f"(?i)(?={COMMON_PAIRS})") / size,
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace("value", f"(?i){DICTIONARY}", "")) / size,
        "slashes": _count("value", "[/.]") / size,
        "in_path": F.col("before").rlike(r"(?:://\S*|/)$").cast("double"),
        "credential_word": F.col("before").rlike(rf"(?i)(?:{CREDENTIAL_NAMES}|bearer){SUFFIX}\W*$").cast("double"),
        "public_word": F.col("before").rlike(PUBLIC_WORDS).cast("double"),
        "known_opening": F.col("value").rlike(KNOWN_OPENINGS).cast("double"),
        "hex_only": F.col("value").rlike("^[0-9a-f-]+$").cast("double"),
        "login": F.col("before").rlike(r"[\w.%+/-]:$").cast("double"),
        "mail_word": F.col("before").rlike(MAIL_WORDS).cast("double"),
    }
    return found.withColumns(features)


# Labelled findings. {hex}, {mixed}, {capital} and {letters} (capitals without digits) are random strings of 64
# characters at most, {n} is a number and {word} one of WORDS.
# All keys are invented for training.
CREDENTIALS = [
    "password={hex:18}", "password: {mixed:12}", 'token = "{hex:40}"', "api_key={mixed:32}", "AKIA{capital:16}",
    "with key AKIA{capital:16} to", "aws_secret_access_key = {mixed:40}", "Authorization: Bearer {mixed:43}",
    "ghp_{mixed:36}", "secret={mixed:24}", "the pwd={mixed:10} was", "sk_live_{mixed:24}", "glpat-{mixed:20}",
    "auth: {hex:32}", "AKIA{letters:16}", "with key AKIA{letters:16} to", "AWS_ACCESS_KEY_ID=AKIA{letters:16}",
    "AWS_ACCESS_KEY_ID=AKIA{capital:16}", "ghp_{letters:36}", "API_KEY_PROD={mixed:32}", "DB_PASSWORD_PROD={mixed:12}",
    "postgres://app:{word}20{n}@db", "mysql://root:{mixed:10}@db.example.org/main", "redis://:{hex:18}@cache",
    "amqp://{word}:{word}{n}@queue", "connect to app:{mixed:12}@db",
]
HARMLESS = [
    "commit {hex:40}", "sha256 {hex:64}", "checksum md5 {hex:32}", "revision {hex:20} of", "uuid {hex:8}-{hex:4}-{hex:12}",
    "token = your_token_here_{n}", "password=changeme_example{n}", "secret=placeholder{n}", "api_key=insert_your_key_{n}",
    "see https://example.org/page/{hex:16}/index{n}.html", "/usr/lib/python{n}/dist-packages/module_{n}",
    "image_2024_final_version_{n}", "token=session.get_token_value{n}", "password: test_user_password{n}",
    "on 2024-06-17-10.22.{n}", "call 555-0100-{n}-2000-11", "thereationhandentions{n}and", "order {n}{n}{n}{n}{n}{n}{n}",
    "auth = config.lookup_default({n})", "src/main/config/service_settings_{n}.json", "=======================1",
    "token_count = {n}{n}{n}{n}", "password_file=/etc/app/{word}_{n}.conf", "auth_method = {word}_lookup_{n}",
    "secret_name: {word}-service-{n}", "Email:{word}{n}@example.org", "mailto:{word}.{word}@example.org",
    "contact:{word}19{n}@example.org", "https://user:password@example.org/{n}", "sk-learn-{word}-documentation-page",
]
WORDS = ["Winter", "summer", "Dragon", "monkey", "Falcon", "orange", "Berlin", "tiger", "Martin", "sunshine", "Jordan", "silver"]


def labelled_findings(spark: SparkSession, copies: int = 120) -> DataFrame:
    """``text, label``: each pattern of ``CREDENTIALS`` (1) and ``HARMLESS`` (0), filled in ``copies`` times."""
    parts = []
    for label, patterns in ((1.0, CREDENTIALS), (0.0, HARMLESS)):
        for k, pattern in enumerate(patterns):
            parts.append((label, k, pattern))
    rows = spark.createDataFrame(parts, "label double, k int, text string") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))) \
        .withColumn("seed", F.concat_ws("-", "label", "k", "copy"))
    digest = F.unhex(F.sha2("seed", 256))
    mixed = F.regexp_replace(F.concat(F.base64(digest), F.base64(F.unhex(F.sha2(F.reverse("seed"), 256)))), "[+/=\\s]", "")
    sources = {"hex": F.concat(F.sha2("seed", 256), F.md5("seed")), "mixed": mixed,
               "capital": F.upper(F.regexp_replace(mixed, "[0189]", "")),
               "letters": F.upper(F.regexp_replace(mixed, "[0-9]", ""))}
    text = F.col("text")
    for kind, source in sources.items():
        for size in (4, 8, 10, 12, 16, 18, 20, 24, 32, 36, 40, 43, 64):
            text = F.replace(text, F.lit(f"{{{kind}:{size}}}"), F.substring(source, 1 + size % 7, size))
    text = F.replace(text, F.lit("{n}"), (10 + F.pmod(F.xxhash64("seed"), F.lit(90))).cast("string"))
    word = F.get(F.array(*map(F.lit, WORDS)), F.pmod(F.xxhash64("seed", "k"), F.lit(len(WORDS))).cast("int"))
    text = F.replace(text, F.lit("{word}"), word)
    return rows.select(F.concat(F.lit("and the "), text, F.lit(" for this")).alias("text"), "label")


def train(spark: SparkSession, findings: DataFrame | None = None) -> PipelineModel:
    """Fit the forest on labelled findings: texts that hold a candidate, and whether it is a credential."""
    rows = with_features(candidates(findings if findings is not None else labelled_findings(spark)))
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=7, featuresCol="features", labelCol="label",
                                    featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def find_secrets(documents: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, value, at, score`` of each place of a document where a credential stands.

    A string that the forest takes for a credential at one place is one at
    every place of the document; ``score`` is the highest of them.
    """
    scored = model.transform(with_features(candidates(documents.select("doc_id", "text"))))
    highest = F.max(vector_to_array("probability")[1]).over(Window.partitionBy("doc_id", "value"))
    return scored.select("doc_id", "value", "at", highest.alias("score")).where(F.col("score") >= threshold)


def redacted(documents: DataFrame, model: PipelineModel, mark: str = "[removed]") -> DataFrame:
    """``documents`` with every occurrence of a credential replaced by ``mark`` and ``n_chars`` brought up to date.

    All rows stay. Rows that share a ``doc_id`` lose the credentials of all of
    them; rows without one are told apart by their text.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    values = find_secrets(documents.withColumn("doc_id", key), model).groupBy(F.col("doc_id").alias("_document_key")).agg(
        F.collect_set("value").alias("_secrets"))
    # Longest first, so that a value inside another one does not leave the rest of it behind.
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(longest_first, F.col("text"), lambda t, v: F.replace(t, v, F.lit(mark)))
    changed = F.col("_secrets").isNotNull()
    joined = documents.join(values, key == F.col("_document_key"), "left").withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return joined.select(*documents.columns)


def secret_findings(spark, folder: str) -> DataFrame:
    """Credentials in the corpus: where they are, and a digest in place of the value."""
    found = find_secrets(read(spark, folder, "documents"), train(spark))
    return found.select("doc_id", F.col("at").alias("start"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "score")
