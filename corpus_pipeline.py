"""From raw documents to packed training sequences, stage by stage.

Texts without a recognisable language go, one document of each group of near
copies stays, documents that hold benchmark items go, personal data is
replaced by its kind, and what is left is packed into sequences. Every stage
is written to the shared folder and read back, so a lost executor costs no
more than its share of the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.decontamination import find_leaks
from tablecraft.llm.language import UNDETERMINED, fit_languages, identify_languages
from tablecraft.llm.neardup import near_duplicates
from tablecraft.llm.packing import pack_texts
from tablecraft.llm.personal import find_personal_data, redacted
from tablecraft.llm.sieve import sieve
from tablecraft.workspace import run_folder, table_path


def _carried(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` as ``carried``, a record of all its columns, beside ``text`` and ``row_key``; and how to get the columns back.

    The key is made of id and text, so rows with repeated or missing ids are judged by their own text.
    """
    places = {name: f"c{at}" for at, name in enumerate(docs.columns)}
    record = F.struct(*(docs[name].alias(place) for name, place in places.items()))
    row_key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text"))
    return docs.select(record.alias("carried"), docs["text"], row_key.alias("row_key")), [F.col(f"carried.{place}").alias(name) for name, place in places.items()]


def _without(keyed: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose ``row_key`` is not in ``unwanted``; only those that may be in it are looked up, all others stay where they are."""
    may_go = sieve(unwanted.select(F.xxhash64("row_key").alias("key_hash")))(F.xxhash64("row_key"))
    return keyed.where(~may_go).union(keyed.where(may_go).join(unwanted, "row_key", "left_anti").select(keyed.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letters go, null and empty texts included.

    Repeated rows are judged alike, and an empty table stays empty. Only keys
    come back from the tasks that judge the texts; what else a document holds
    never passes through Python. Texts without a language are few, so only
    documents that may be among them are looked up.
    """
    model = fit_languages(docs)
    if not model.languages:
        # Nothing to learn from: no row has a language label.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed, columns = _carried(docs)
    folder = run_folder(spark, "languages")
    found = identify_languages(keyed.select("row_key", "text"), model, key="row_key", spans=False)
    found.where(F.col("lang_pred") == UNDETERMINED).select("row_key").distinct().write.parquet(f"{folder}/unknown")
    return _without(keyed, spark.read.parquet(f"{folder}/unknown")).select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id; exact repeats of a row count as copies.

    What to drop is worked out on ids and hashes. Only the texts of documents
    that may have to go, or that have a repeated row, are then looked up; all
    others stay where they are.
    """
    keyed, columns = _carried(docs)
    folder = run_folder(spark, "copies")
    near_duplicates(keyed.select("row_key", "text"), key="row_key", threshold=0.8).select("row_key", "component_id").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    hashed = groups.select("row_key", (F.col("row_key") != F.col("component_id")).alias("is_copy"), F.xxhash64("row_key").alias("key_hash"))
    # Rows that share id and text are the same document delivered twice.
    in_question = hashed.groupBy("key_hash").agg(F.max("is_copy").alias("is_copy"), F.count("*").alias("n")).where("is_copy OR n > 1")
    may_go = sieve(in_question.select("key_hash"))(F.xxhash64("row_key"))
    doubtful = keyed.where(may_go).drop("text").join(hashed.where("is_copy").select("row_key").distinct(), "row_key", "left_anti").dropDuplicates(["row_key"])
    return keyed.where(~may_go).select(columns).union(doubtful.select(columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none, repeated rows are judged alike.

    Leaks are few, so only documents that may be among them are looked up.
    """
    keyed, columns = _carried(docs)
    folder = run_folder(spark, "leaks")
    find_leaks(keyed.select("row_key", "text"), spark.read.parquet(table_path(sf_dir, "benchmark")), key="row_key").select("row_key").distinct().write.parquet(f"{folder}/found")
    return _without(keyed, spark.read.parquet(f"{folder}/found")).select(columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` follows the new text.

    Null and empty texts and repeated rows stay as they are.
    """
    carried, columns = _carried(docs)
    found = find_personal_data(carried, ["carried"])
    text, n_chars = (F.col(f"carried.c{docs.columns.index(name)}") for name in ("text", "n_chars"))
    clean = found.withColumn("clean", redacted(text, F.col("spans")))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.size("spans") > 0, F.length("clean")).otherwise(n_chars).cast(docs.schema["n_chars"].dataType)}
    return clean.select([changed[name].alias(name) if name in changed else column for name, column in zip(docs.columns, columns, strict=True)])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their place in sequences of 2,048 tokens; an empty or null text is its end token alone."""
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
