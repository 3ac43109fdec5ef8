"""Secrets in documents, with false positives removed by a random forest.

Candidates are long runs of letters, digits and a few signs, and whatever is assigned to
a key named like a secret. Findings that are certain by their form (an issuer's prefix, a
quoted value given to a key named like a secret) train the forest against findings that
are certain to be none (plain words, UUIDs, links, digests and commit ids). It then judges
every other candidate by length, character transitions, share of dictionary words, path
characters and neighbouring words; what is certain keeps its verdict.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm.trees import holds, tree_paths
from armazem.session import new_run_dir

#: Labelled findings that the forest is trained on, at most.
SAMPLE = 20_000
#: A word belongs to the dictionary if it makes up this share of all words, and occurs this often.
COMMON_SHARE, COMMON_TIMES = 1e-6, 3
VALUE = r"[A-Za-z0-9+/_\-]{16,}"
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]+)$"
KEY_NAME = r"(?i)(secret|token(?!i[sz])|passw|api_?key|credential)"
#: What digests and ids that are no secrets are called, up to one word before them.
PUBLIC_NAME = r"(?i)(sha-?\d*|md5|checksum|digest|hash|fingerprint|etag|commit|revision|blob|uuid|guid)\W*(\w+\W+)?$"
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
LINK = r"(?i)\b[a-z][a-z0-9+.]*://"
#: The end of a key named like a secret, its sign of assignment and an opening quote.
QUOTED = KEY_NAME + r"""[\w.\-]*["'\]]*\s*(=>|:=|[=:])\s*["']$"""
#: A key named like a secret, with its sign of assignment, and the value: in either quotes or up to a space.
ASSIGNED = (KEY_NAME.replace("(secret", "((?:secret", 1) + r"""[\w.\-]*+["'\]]*+\s*+(?:=>|:=|[=:])\s*+["']?)"""
            r"""(?:(?<=")((?:[^"\\\r\n]++|\\.)++)"|(?<=')((?:[^'\\\r\n]++|\\.)++)'|(?<!["'])([^\s"'](?:\S*[^\s,;."'])?))""")
#: Assigned values that are settings and no secrets.
SETTING = r"(?i)^(true|false|null|none|yes|no|[0-9.,]{1,6})$"
FEATURES = {
    "f_length": "length(value)",
    "f_digits": "regexp_count(value, '[0-9]') / length(value)",
    "f_transitions": "regexp_count(value, '[a-z](?=[0-9A-Z])|[A-Z](?=[0-9a-z])|[0-9](?=[A-Za-z])') / length(value)",
    "f_hex": "cast(value rlike '^[0-9a-fA-F-]+$' as int)",
    "f_dictionary": "coalesce(covered, 0) / length(value)",
    "f_path": "regexp_count(concat(before, value), '[/.]')",
    "f_named": f"cast(before rlike r'{KEY_NAME}' as int)",
    "f_public": f"cast(before rlike r'{PUBLIC_NAME}' as int)",
    "f_assigned": "cast(before rlike '[=:]\\\\W*$' as int)",
}


def assigned_values(docs: DataFrame) -> DataFrame:
    """Values assigned to keys named like a secret that are short or hold other signs.

    Columns are those of :func:`candidates`; ``place`` counts the assignments of the text
    and ``part`` is -1.
    """
    group = lambda i: F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(i))
    found = docs.where(F.col("text").rlike(ASSIGNED)).select(
        "doc_id", F.posexplode(F.arrays_zip(*[group(i).alias(name) for i, name in enumerate(("before", "double", "single", "bare"), 1)])).alias("place", "a"))
    return found.select("doc_id", "place", F.lit(-1).alias("part"), "a.before", F.concat("a.double", "a.single", "a.bare").alias("value")
                        ).where(~F.col("value").rlike(f"^{VALUE}$"))


def candidates(docs: DataFrame) -> DataFrame:
    """Every long value of each text and every one assigned to a key named like a secret,
    with what stands before it.

    Returns ``doc_id``, ``place`` (word number), ``part`` (number within the word),
    ``before`` (two words and the start of this one, or the value before in the same
    word and what parts them) and ``value``; see :func:`assigned_values` for values that are
    not long runs.
    """
    words = docs.where("text is not null").select("doc_id", F.split("text", r"[\x20\x09-\x0D]+").alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.length(F.get("words", i)) >= 16)
    long_words = words.select("doc_id", F.explode(F.transform(places, lambda i: F.struct(
        i.alias("place"), F.get("words", i).alias("word"),
        F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.lit("")).alias("earlier")))).alias("w"))
    values = long_words.select("doc_id", "w.*", F.split("w.word", VALUE).alias("between"),
                               F.posexplode(F.regexp_extract_all("w.word", F.lit(VALUE), F.lit(0))).alias("part", "value"),
                               F.regexp_extract_all("w.word", F.lit(VALUE), F.lit(0)).alias("values"))
    earlier = F.coalesce(F.get("values", F.col("part") - 1), "earlier")
    long_values = values.select("doc_id", "place", "part", F.concat(earlier, F.get("between", "part")).alias("before"), "value")
    return long_values.unionByName(assigned_values(docs))


def certain_label() -> Column:
    """1 for findings that are secrets by their form, 0 for those that are none, else null.

    None are plain words, settings, UUIDs, parts of links, and hexadecimal values that are
    called a digest or a commit. Secrets are values with an issuer's prefix, values in quotes
    given to a key named like a secret, and long values with digits after such a name.
    """
    before, value = F.col("before"), F.col("value")
    link = value.rlike("^" + LINK[6:]) | before.rlike(LINK + r"\S*$")
    public = value.rlike(UUID) | link | (value.rlike("^[0-9a-fA-F]{7,}$") & before.rlike(PUBLIC_NAME))
    long_run, digits = value.rlike(f"^{VALUE}$"), value.rlike("[0-9]")
    return (F.when(value.rlike(ISSUED), 1.0).when(public | value.rlike(SETTING), 0.0).when(before.rlike(QUOTED), 1.0)
            .when(long_run & digits & before.rlike(KEY_NAME), 1.0).when(long_run & ~digits, 0.0))


def dictionary_cover(docs: DataFrame, values: DataFrame) -> DataFrame:
    """For each distinct ``value``, how many of its letters are common words of the corpus.

    A value's words are its runs of letters, parted where a capital follows a small letter.
    Common words are chosen by their frequency over all documents and joined by word.
    """
    word = r"^\p{L}{2,}$"
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where(F.col("word").rlike(word))
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    total = counted.agg(F.sum("n").alias("total"))  # one row
    common = counted.join(F.broadcast(total), F.col("n") >= F.greatest(F.lit(COMMON_TIMES), F.col("total") * COMMON_SHARE)).select("word")
    pieces = values.select("value").distinct().select("value", F.explode(
        F.regexp_extract_all("value", F.lit(r"\p{Lu}*\p{Ll}+|\p{Lu}+"), F.lit(0))).alias("word")).withColumn("word", F.lower("word"))
    return pieces.join(common, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))


def find_secrets(docs: DataFrame, label: Column | None = None) -> DataFrame:
    """Candidates with the forest's ``score`` and whether they are a ``secret``.

    Returns ``doc_id``, ``place`` and ``part`` (see :func:`candidates`), the first four
    characters as ``hint``, a ``digest`` of the value, ``score`` and ``secret``. ``label``
    marks findings already judged (an expression over ``before`` and ``value``); by
    default :func:`certain_label`. Null and empty texts have no candidates. Findings with a
    label keep it as their verdict. Without findings of both labels the forest removes
    nothing: every score is 1.
    """
    folder = new_run_dir(docs.sparkSession, "secrets")
    found = candidates(docs).withColumn("label", certain_label() if label is None else label)
    found.write.parquet(f"{folder}/candidates")
    found = docs.sparkSession.read.parquet(f"{folder}/candidates")
    found.join(dictionary_cover(docs, found), "value", "left").select(
        "doc_id", "place", "part", "value", "label", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    ).write.parquet(f"{folder}/features")
    found = docs.sparkSession.read.parquet(f"{folder}/features")
    chosen = found.where("label is not null")
    # half of the sample for each label, chosen by a hash of the value
    known = [chosen.where(F.col("label") == x).orderBy(F.xxhash64("value"), "doc_id", "place", "part").limit(SAMPLE // 2) for x in (0.0, 1.0)]
    examples, score = known[0].unionByName(known[1]), F.lit(1.0)
    if examples.agg(F.count_distinct("label")).first()[0] == 2:
        names = list(FEATURES)
        forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=15, maxDepth=4, seed=7)
        model = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(examples))
        trees = tree_paths(model.toDebugString)
        score = F.lit(0.0)
        for tree in trees:
            for path, value in tree:
                score = score + F.when(holds(path, names), F.lit(value / len(trees))).otherwise(F.lit(0.0))
    return found.select("doc_id", "place", "part", F.left("value", F.lit(4)).alias("hint"), F.sha2("value", 256).alias("digest"),
                        F.coalesce("label", score).alias("score")).withColumn("secret", F.col("score") >= 0.5)
