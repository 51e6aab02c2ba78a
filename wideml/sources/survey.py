"""Survey responses: read, drop repeated rows, validate against the codebook.

A response row is valid when every item (the answers and the covariant
distress score) is present and lies inside its codebook range or equals the
item's unknown code, and every diagnosis target is 0 or 1. Rows repeated in
full count once. Invalid rows go to a quarantine table naming the first
failing column in codebook order.

The codebook is a fixed table of one row per column; it is read to the driver
once and turned into literal column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "respondent_id"

# Answer columns of the survey, in codebook position order.
ANSWERS = [
    "age_years", "sex", "ethnic_group", "born_abroad", "marital", "education",
    "employment", "income_band", "household_size", "urbanicity", "region_code",
    "health_self", "alcohol_12m", "drinks_per_week", "binge_days", "tobacco_use",
    "cannabis_12m", "stimulant_life", "sedative_life", "gambling_score",
    "childhood_adversity", "parent_drinking", "parent_low_mood", "trauma_count",
    "separations", "job_loss_12m", "legal_trouble", "debt_stress",
    "social_support", "sleep_problems", "pain_interference", "hospital_nights",
    "worry_days", "fear_situations",
]

# The covariant summed distress scale, left out of the reduced feature set.
COVARIATE = "distress_score"

# The 14 diagnosis targets, in codebook position order.
TARGETS = [
    "conductonly", "antisocdx2", "avoidpdx2", "deppddx2", "obcomdx2", "paradx2",
    "schizdx2", "histdx2", "dep", "pan", "agora", "socphob", "specphob", "anx",
]

ITEMS = [*ANSWERS, COVARIATE]
COLUMNS = [*ITEMS, *TARGETS]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("interviewed_on", T.DateType()),
        *[T.StructField(c, T.IntegerType()) for c in COLUMNS],
    ]
)

TYPED_COLUMNS = [KEY, "interviewed_on", *COLUMNS]
QUARANTINE_COLUMNS = [KEY, "reason", "bad_column", "bad_value"]


def full_features(target: str) -> list[str]:
    """All items (distress score included) and the other targets, in order."""
    return [c for c in COLUMNS if c != target]


def reduced_features(target: str) -> list[str]:
    """The answers and the other targets, in order; no distress score."""
    return [c for c in COLUMNS if c != target and c != COVARIATE]


@dataclass(frozen=True)
class CodebookEntry:
    item: str
    position: int
    kind: str
    min_code: int
    max_code: int
    unknown_code: int | None


def read_survey_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read raw survey responses with their declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_codebook(spark: SparkSession, path: str) -> list[CodebookEntry]:
    """The codebook, in position order (a fixed table of one row per column)."""
    rows = (
        spark.read.parquet(path)
        .select("item", "position", "kind", "min_code", "max_code", "unknown_code")
        .orderBy("position")
        .collect()
    )
    if len(rows) > 10_000:
        raise ValueError("codebook is unexpectedly large")
    return [CodebookEntry(*r) for r in rows]


def _in_code_range(entry: CodebookEntry):
    c = F.col(entry.item)
    ok = c.between(entry.min_code, entry.max_code)
    if entry.unknown_code is not None:
        ok = ok | (c == F.lit(entry.unknown_code))
    return ok


def _cell_ok(entry: CodebookEntry):
    c = F.col(entry.item)
    return c.isin(0, 1) if entry.kind == "target" else _in_code_range(entry)


def validated_survey(responses: DataFrame, codebook: list[CodebookEntry]) -> DataFrame:
    """Distinct rows with a flat validity flag ``is_valid`` added."""
    valid = None
    for e in codebook:
        ok = F.col(e.item).isNotNull() & _cell_ok(e)
        valid = ok if valid is None else valid & ok
    return responses.distinct().withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def typed_survey(responses: DataFrame, codebook: list[CodebookEntry]) -> DataFrame:
    """Valid distinct rows, all columns unchanged."""
    return validated_survey(responses, codebook).filter(F.col("is_valid")).select(*TYPED_COLUMNS)


def quarantined_survey(responses: DataFrame, codebook: list[CodebookEntry]) -> DataFrame:
    """Invalid distinct rows with the first failing column in codebook order."""
    first_bad = bad_value = reason = None
    for e in codebook:
        c = F.col(e.item)
        missing = c.isNull()
        bad = missing | ~_cell_ok(e)
        why = F.when(missing, F.lit("missing")).otherwise(F.lit("out_of_range"))
        if first_bad is None:
            first_bad, bad_value, reason = (
                F.when(bad, F.lit(e.item)), F.when(bad, c), F.when(bad, why))
        else:
            first_bad = first_bad.when(bad, F.lit(e.item))
            bad_value = bad_value.when(bad, c)
            reason = reason.when(bad, why)
    return validated_survey(responses, codebook).filter(~F.col("is_valid")).select(
        KEY,
        reason.alias("reason"),
        first_bad.alias("bad_column"),
        bad_value.cast("int").alias("bad_value"),
    )
