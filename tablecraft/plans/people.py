"""People-register jobs: de-duplication of case and hyphen variants, and answer fingerprints."""

from __future__ import annotations

import secrets
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecraft.functions.fingerprint import fingerprint, value_text
from tablecraft.functions.keyed import keyed_uniform
from tablecraft.functions.synthetic import US_STATES, badge_code, delivered_again, one_of, pronounceable, share, whole_between
from tablecraft.functions.text import format_currency, lower_case, remove_chars, title_case
from tablecraft.functions.timefmt import format_epoch_seconds
from tablecraft.operators.joins import join_positional
from tablecraft.operators.ordering import global_row_number
from tablecraft.operators.repeats import number_copies
from tablecraft.sources.files import quote_ident, write_n_files
from tablecraft.workspace import run_folder, table_path

COLUMNS = ["firstName", "middleName", "lastName", "gender", "birthDate", "salary", "ssn"]
NAME_COLUMNS = ["firstName", "middleName", "lastName"]


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "people_raw")).select(*COLUMNS)


def person_key(df: DataFrame) -> list:
    """Columns that identify a person: names ignoring case, ssn ignoring hyphens, the rest as is."""
    return [
        *[lower_case(c).alias(f"__k_{c}") for c in NAME_COLUMNS],
        remove_chars("ssn", "-").alias("__k_ssn"),
        F.col("gender").alias("__k_gender"),
        F.col("birthDate").alias("__k_birthDate"),
        F.col("salary").alias("__k_salary"),
    ]


def dedup_normalized(people: DataFrame) -> DataFrame:
    """One unchanged original row per person.

    Grouping keys are separate columns (never concatenated, so 'Ann Abel'
    and 'Anna Bel' stay apart) and null equals null. The survivor is the
    smallest original row, so the result does not depend on partitioning;
    each task pre-aggregates before the shuffle, so a person repeated many
    times costs one row per task.
    """
    keyed = people.select(*person_key(people), F.struct(*COLUMNS).alias("__row"))
    keys = [c for c in keyed.columns if c.startswith("__k_")]
    return keyed.groupBy(*keys).agg(F.min("__row").alias("__row")).select("__row.*")


def people_dedup_normalized(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """One row per person, original formatting kept, written as exactly ``files`` Parquet files."""
    path = run_folder(spark, "people_dedup") + "/table"
    write_n_files(dedup_normalized(read_people(spark, data_dir)), path, files)
    return spark.read.parquet(path).select(*COLUMNS)


def canonicalize(people: DataFrame) -> DataFrame:
    """Names in title case (a word starts after any non-letter), ssn as digits only."""
    return people.select(
        *[title_case(c).alias(c) for c in NAME_COLUMNS],
        "gender",
        "birthDate",
        "salary",
        remove_chars("ssn", "-").alias("ssn"),
    )


def people_dedup_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite names and ids to their canonical form, then keep one row per distinct person."""
    return canonicalize(read_people(spark, data_dir)).distinct()


def answer_fingerprint(spark: SparkSession, data_dir: str, values: tuple[str, ...] = ("8", "100000")) -> DataFrame:
    """Fingerprints of the given values and of every salary in the register.

    One row per input value: its text (``null`` for null) and the absolute
    Murmur3 hash of that text, so answers can be published and checked
    without revealing them.
    """
    given = spark.createDataFrame([(v,) for v in values], "value string")
    salaries = read_people(spark, data_dir).select(F.col("salary").cast("string").alias("value"))
    texts = given.unionByName(salaries).select(value_text("value").alias("value_text"))
    return texts.select("value_text", fingerprint("value_text").alias("fingerprint"))


@F.pandas_udf(StringType())
def lower_name_key(first: pd.Series, middle: pd.Series, last: pd.Series) -> pd.Series:
    """Lower-cased names joined by a separator that cannot occur in names, null kept as a marker."""
    parts = [s.str.lower().fillna("\u0000") for s in (first, middle, last)]
    return parts[0] + "\u0001" + parts[1] + "\u0001" + parts[2]


def people_dedup_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person like ``people_dedup_normalized``, with the name key from a vectorized UDF.

    The three name columns go to Python together in Arrow batches; the
    separator keeps 'Ann'+'Abel' apart from 'Anna'+'Bel'. Built-in
    functions do the same work faster; this form fits name rules that need
    Python.
    """
    people = read_people(spark, data_dir)
    keyed = people.select(
        lower_name_key("firstName", "middleName", "lastName").alias("__names"),
        remove_chars("ssn", "-").alias("__ssn"),
        "gender",
        "birthDate",
        "salary",
        F.struct(*COLUMNS).alias("__row"),
    )
    return keyed.groupBy("__names", "__ssn", "gender", "birthDate", "salary").agg(F.min("__row").alias("__row")).select(
        "__row.*"
    )


# Employment start times of the synthetic twin: 2010-01-01 to 2024-01-01 (UTC epoch seconds).
_HIRE_START, _HIRE_END = 1262304000, 1704067200


def people_synthetic_twin(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A shareable twin of the register: real gender, birth year and salary band, synthetic identities.

    The real attributes are numbered in a keyed shuffled order, and the
    identity is made up from that number alone, so it cannot be traced back
    to the person whose attributes it carries. A fifth of the mottos is null.
    """
    people = read_people(spark, data_dir)
    whole_row = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in COLUMNS])
    attributes = people.select(
        "gender",
        F.substring("birthDate", 1, 4).cast("int").alias("birth_year"),
        (F.round(F.col("salary") / F.lit(1000)) * F.lit(1000)).cast("bigint").alias("salary_band"),
        keyed_uniform(whole_row, seed).alias("__draw"),
        F.xxhash64(*COLUMNS).alias("__tie"),
    )
    shuffled = global_row_number(attributes, [F.col("__draw"), F.col("__tie")], "employee_id")

    def drawn(purpose: str) -> Column:
        return share("employee_id", purpose, seed)

    hired_at = whole_between(drawn("hired"), _HIRE_START, _HIRE_END - 1)
    return shuffled.select(
        "employee_id",
        F.initcap(F.array_join(pronounceable("employee_id", "name", seed, 2), " ")).alias("full_name"),
        badge_code("employee_id", "badge", seed, 9, 20).alias("employee_code"),
        "gender",
        "birth_year",
        "salary_band",
        one_of(drawn("state"), US_STATES).alias("state"),
        whole_between(drawn("rating"), 0, 100).cast("int").alias("zero_to_100"),
        (F.floor(drawn("probability") * F.lit(1e6)) / F.lit(1e6)).alias("prob"),
        (drawn("ok") < F.lit(0.8)).alias("is_ok"),
        format_currency(whole_between(drawn("bonus"), 10_000, 500_000) / F.lit(100)).alias("bonus"),
        hired_at.alias("hired_at"),
        format_epoch_seconds(hired_at, "yyyy-MM-dd").alias("hired_on"),
        F.when(drawn("motto given") >= F.lit(0.2), F.array_join(pronounceable("employee_id", "motto", seed, 5), " ")).alias("motto"),
        pronounceable("employee_id", "tags", seed, 3).alias("tags"),
    )


def people_twin_deliveries(spark: SparkSession, data_dir: str, seed: int = 42, repeated: float = 0.1) -> DataFrame:
    """The synthetic twin as a feed that delivers about a tenth of its rows twice, to try de-duplication on."""
    return delivered_again(people_synthetic_twin(spark, data_dir, seed), "employee_id", seed, repeated)


CODE_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
CODE_LENGTH = 12


def access_codes(spark: SparkSession, n: int) -> DataFrame:
    """At least ``n`` random codes of letters and digits, all different, each with its ``number``.

    They are read off digests of the number and a secret that is drawn anew
    and kept nowhere, so a lost task makes the same codes again, but nobody
    else can. Equal codes are dropped; some spare ones make up for them.
    """
    secret = secrets.token_hex(32)
    digest = F.sha2(F.concat(F.lit(secret), F.col("id").cast("string")), 256)
    # Five hexadecimal digits for each character make all of them equally likely, to a few in 100,000.
    draws = [F.conv(F.substring(digest, 5 * at + 1, 5), 16, 10).cast("int") % len(CODE_CHARACTERS) for at in range(CODE_LENGTH)]
    code = F.concat(*(F.substring(F.lit(CODE_CHARACTERS), draw + 1, F.lit(1)) for draw in draws))
    return spark.range(n + n // 1000 + 10).groupBy(code.alias("access_code")).agg(F.min("id").alias("number"))


def survey_letters(people: DataFrame) -> DataFrame:
    """A letter for each row of ``people``: its columns, the full name as ``addressee`` and a random ``access_code``."""
    names = [F.nullif(F.trim(name), F.lit("")) for name in ("firstName", "middleName", "lastName")]
    addressed = people.withColumn("addressee", F.concat_ws(" ", *names))
    codes = access_codes(people.sparkSession, people.count())
    return join_positional(addressed, codes, [F.xxhash64(*people.columns)], [F.col("number")]).select(*addressed.columns, "access_code")


def people_survey_letters(spark: SparkSession, data_dir: str, database: str = "surveys") -> DataFrame:
    """One survey letter per person of the register, saved as a managed table of its own in ``database``."""
    table = f"{quote_ident(database)}.{quote_ident('letters_' + uuid.uuid4().hex)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    survey_letters(people_dedup_canonical(spark, data_dir)).write.saveAsTable(table, format="parquet")
    return spark.table(table)


def add_known_repeats(rows: DataFrame, proportion: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row once with ``is_copy`` false, and again with ``is_copy`` true for those that a seeded draw picks.

    The draw hashes a row's values and its number among equal rows, so it
    needs no key and does not depend on the order or layout of the rows.
    """
    numbered = number_copies(rows, "copy_no")
    values = F.to_json(F.struct(*rows.columns, "copy_no"), {"ignoreNullFields": "false"})
    again = F.when(keyed_uniform(values, seed) < F.lit(proportion), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return numbered.select(*rows.columns, F.explode(again).alias("is_copy"))


def people_known_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with about a fifth of its rows repeated, after checking that de-duplication leaves as many people as before."""
    people = read_people(spark, data_dir)
    path = run_folder(spark, "known_repeats") + "/people"
    add_known_repeats(people).write.parquet(path)
    enlarged = spark.read.parquet(path)
    with_repeats, alone = (dedup_normalized(rows.select(*COLUMNS)).count() for rows in (enlarged, people))
    if with_repeats != alone:
        raise ValueError(f"de-duplication leaves {with_repeats} people with repeats, but {alone} without")
    return enlarged


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PEOPLE_DEDUP_NORMALIZED_SQL = """
SELECT firstName, middleName, lastName, gender, birthDate, salary, ssn FROM people_raw
QUALIFY row_number() OVER (
  PARTITION BY lower(firstName), lower(middleName), lower(lastName), replace(ssn, '-', ''),
               gender, birthDate, salary
  ORDER BY firstName NULLS FIRST, middleName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST,
           birthDate NULLS FIRST, salary NULLS FIRST, ssn NULLS FIRST) = 1
"""

_TITLE = (
    "array_to_string(list_transform(regexp_extract_all(lower({c}), '(\\p{{L}}+|[^\\p{{L}}]+)'), "
    "lambda x: upper(x[1]) || x[2:]), '')"
)

PEOPLE_DEDUP_CANONICAL_SQL = f"""
SELECT DISTINCT {_TITLE.format(c='firstName')} AS firstName,
       {_TITLE.format(c='middleName')} AS middleName,
       {_TITLE.format(c='lastName')} AS lastName,
       gender, birthDate, salary, replace(ssn, '-', '') AS ssn
FROM people_raw
"""
