"""Leaked credentials in documents, with a random forest against false alarms.

A pattern finds every run of sixteen or more key characters, and values of any
length that are assigned to a name with a key word in it, such as a password.
A forest then judges each candidate by its length, its mix of characters, how
often the kind of character changes, how much of it common syllables cover,
where the document comes from and which words stand before it. It is trained on
labelled findings. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equals signs at the end are padding, unless a value follows: then they assign it, and the value is a candidate of its own.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"

KEYS = r"(?i:key|token|secret|passw|passphrase|pwd|credential|auth|bearer|private)"
SCHEME = r"(?i:bearer|basic)\s"
# The first look-behind is cheap and spares most words the second one.
ASSIGNED = (
    rf"(?<=[=:>][\s\"'`]{{0,4}}|{SCHEME})"
    rf"(?<={KEYS}[\w.-]{{0,30}}[\"'\]]{{0,2}}\s{{0,3}}[=:]>?=?\s{{0,3}}(?:{SCHEME})?[\"'`]?)"
)
# Neither the sign itself, nor a scheme, nor a name with a value of its own.
VALUE_START = rf"(?![=:>]|{SCHEME}|[\w.-]{{0,30}}{KEYS}[\w.-]{{0,30}}[=:])"
# Values with a long run in them are left to the first pattern.
QUOTED = r"(?<=[\"'`])(?![^\s\"'`]*[A-Za-z0-9+/_-]{16})[^\s\"'`]+"
BARE = r"(?<![\"'`])(?![^\s\"'`<>&;,]*[A-Za-z0-9+/_-]{16})[^\s\"'`<>&;,]*[^\s\"'`<>&;,.)]"
CANDIDATE = rf"{LONG_RUN}|{ASSIGNED}{VALUE_START}(?:{QUOTED}|{BARE})"

# Characters before a candidate that may say what it is.
CONTEXT = 40

SYLLABLES = "(?i)able|ance|and|con|der|ein|ent|est|for|ing|ion|ment|of|our|per|pre|pro|que|ter|the|tion|und|ver|with"
KEY_WORDS = KEYS
HASH_WORDS = r"(?i)(?:sha\d*|md5|checksum|digest|commit|revision|etag|uuid|isbn|order|invoice|phone|card|account)"
SAMPLE_PATH = r"(?i)(?:test|example|sample|fixture|docs?/)"

FEATURES = ["length", "digits", "uppers", "changes", "syllables", "marks", "sample_path", "key_word", "hash_word", "assigned"]


def finding_features(context: Column, secret: Column, path: Column) -> list[Column]:
    """The forest's inputs for a candidate, the text before it and its document's path."""
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / F.length(secret)
    says = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    changes = r"[0-9](?=[A-Za-z])|[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])"
    covered = 1 - F.length(F.regexp_replace(secret, SYLLABLES, "")) / F.length(secret)
    values = [
        F.length(secret).cast("double"), share("[0-9]"), share("[A-Z]"), share(changes), covered, share("[-_/.]"),
        says(path, SAMPLE_PATH), says(context, KEY_WORDS), says(context, HASH_WORDS), says(context, r"[=:]>?\s*[\"'`]?$"),
    ]
    return [v.alias(n) for v, n in zip(values, FEATURES, strict=True)]


def starter_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled findings to begin with, until reviewed ones exist: ``context``, ``secret``, ``path``, ``label``.

    All keys are made up from hashes of row numbers.
    """
    text = F.sha2(F.col("id").cast("string"), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(text)), "[+/=]", "")
    some = lambda *values: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id"), F.lit(len(values))) + 1).cast("int"))
    letters = F.translate(F.upper(text), "0123456789", "QWRTZKLMVX")
    number = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(10_000)).cast("string")
    size = (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(41)) + 20).cast("int")
    kinds = [
        # context, value, label
        (some('token = "', "api_key: ", "secret=", "password: '", "Authorization: Bearer "), F.substr(text, F.lit(1), size), 1),
        (some("access token = ", 'client_secret: "', "private key ", "auth="), F.substr(mixed, F.lit(1), size), 1),
        (some('token = "', "signing key: ", "SECRET_TOKEN="), F.substr(text, F.lit(9), F.lit(40)), 1),
        (some("commit ", "sha256: ", "md5 checksum ", "etag=", "revision "), F.substr(text, F.lit(1), size), 0),
        (some("order ", "card ", "invoice no. ", "the account ", "phone "), F.rpad(F.abs(F.xxhash64("id")).cast("string"), 16, "7"), 0),
        (some("see the ", "and with ", "in "), F.concat(F.lit("internationalisation-of-the-"), F.col("id").cast("string")), 0),
        (some("access_key_id = ", "ACCESS_KEY_ID=", 'key: "', "the key id "), F.concat(some("AKIA", "ASIA", ""), F.substr(letters, F.lit(1), F.lit(16))), 1),
        (some('password = "', "pwd=", "passwd: ", "DB_PASSWORD=", "password: '"), F.concat(some("hunter", "Summer", "dragon", "letmein", "Pa$$word", "qwerty", "blue-"), number), 1),
        (some('password = "', "pwd=", "secret: ", "API_TOKEN="), F.substr(mixed, F.lit(1), F.pmod(size, F.lit(10)) + 6), 1),
        (some("key: ", "password = ", "token: ", "secret=", 'auth: "'), some("required", "None", "true", "string", "your", "the", "being", "process", "config.value", "get_password()", "1"), 0),
        (
            some("see the ", "export ", "https://www.example.", "in ", "set "),
            some("misunderstandings", "SERVICE_SECRET_ACCESS_KEY", "com/articles/politics/europe", "getting-started/installation", "default_session_configuration", "responsibilities", "----------------"),
            0,
        ),
        (some("the key: ", "token = ", 'secret_name: "', "auth="), some("authentication-service", "config/production/database", "default_session_configuration", "internationalisation", "PLACEHOLDER_FOR_THE_TOKEN"), 0),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds)))
    pick = lambda k: F.coalesce(*(F.when(kind == n, row[k] if k < 2 else F.lit(float(row[2]))) for n, row in enumerate(kinds)))
    path = some("src0", "web", "forum", "config/prod", "wiki")
    return spark.range(rows).select(pick(0).alias("context"), pick(1).alias("secret"), path.alias("path"), pick(2).alias("label"))


def find_credentials(documents: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``position``, ``secret``, ``score`` and ``is_secret``.

    ``position`` numbers a document's candidates from 1, in text order; ``score``
    is the share of trees that call it a credential. ``findings`` are labelled
    rows as from ``starter_findings``. Null texts have no candidates, and a null
    path counts as an ordinary one.
    """
    known = findings.select("label", *finding_features(F.col("context"), F.col("secret"), F.col("path")))
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=5).fit(inputs.transform(known))
    between, matches = F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    # The candidate before belongs to the context: a long name may stand right before its value.
    before = F.zip_with(F.concat(F.array(F.lit("")), matches), between, lambda m, b: F.right(F.concat(m, b), F.lit(CONTEXT)))
    pairs = F.zip_with(matches, F.slice(before, 1, F.size(matches)), lambda m, b: F.struct(m.alias("secret"), b.alias("context")))
    texts = documents.select("doc_id", F.col(path).alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
    found = texts.select("doc_id", "path", F.posexplode(pairs).alias("position", "found")).select("doc_id", "path", "position", "found.*")
    judged = forest.transform(
        inputs.transform(found.select("doc_id", "position", "secret", *finding_features(F.col("context"), F.col("secret"), F.col("path"))))
    )
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", (F.col("position") + 1).alias("position"), "secret", score.alias("score"), (score > 0.5).alias("is_secret"))
