"""Silver layer: typed, labelled rows for candidates who completed the exam, deduplicated by registration and batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import SCHOOL_TYPES, VALID_ESSAY_STATUS
from scoregap.functions import labels
from scoregap.functions.hashing import fingerprint
from scoregap.functions.parsing import (
    all_numeric,
    equals_integer,
    parse_number,
    parse_integer,
)
from scoregap.functions.scores import overall_score, strict_mean
from scoregap.functions.text import quoted
from scoregap.operators.dedup import keep_first
from scoregap.operators.frames import aggregate, with_columns, project, require_columns
from scoregap.schema import (
    EXAM_COLUMNS,
    RAW_CODES,
    RAW_SCORES,
    REGISTRATION_KEY,
    SILVER_NAMES,
)
from scoregap.sources.tables import read_states, read_table

MEAN_SCORE = "nota_media"

# Validation predicates for raw rows. They can evaluate to null, which is treated as false.
HAS_ALL_SCORES = all_numeric(RAW_SCORES)
HAS_VALID_STATUS = equals_integer("tp_status_redacao", VALID_ESSAY_STATUS)
IS_VALID = f"({HAS_VALID_STATUS} AND {HAS_ALL_SCORES})"

# The rejection reason for a raw row, or null if the row is valid.
REJECT_REASON_EXPR = (
    f"CASE WHEN {HAS_ALL_SCORES} IS NOT TRUE THEN 'missing_score'"
    f" WHEN {HAS_VALID_STATUS} IS NOT TRUE THEN 'invalid_status' END"
)


def _with_types(raw_df: DataFrame, parsed: Mapping[str, str]) -> DataFrame:
    exprs = {name: parse_integer(name) for name in RAW_CODES} | dict(parsed)
    columns = {
        SILVER_NAMES.get(name.lower(), name): exprs.get(name.lower(), quoted(name))
        for name in raw_df.columns
    }
    return project(raw_df, **columns)


def parse(raw_df: DataFrame) -> DataFrame:
    """Rename and cast the exam columns to the Silver schema. All rows and all other columns are kept."""
    require_columns(raw_df, EXAM_COLUMNS)
    return _with_types(raw_df, {name: parse_number(name) for name in RAW_SCORES})


def parse_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Parse the rows with five scores and a valid essay status. Duplicates are kept; scores are not range-checked."""
    require_columns(raw_df, EXAM_COLUMNS)
    # The filter validates the strings, so a plain cast is enough, and it only runs for the scores a query reads.
    score_casts = {name: f"try_cast({name} AS DOUBLE)" for name in RAW_SCORES}
    return _with_types(
        raw_df.filter(IS_VALID),
        score_casts | {"tp_status_redacao": f"{VALID_ESSAY_STATUS}L"},
    )


def label(
    parsed: DataFrame,
    states: DataFrame | None = None,
    school_types: Mapping[int, str] = SCHOOL_TYPES,
) -> DataFrame:
    """Add income band, income range, school type and region.

    Regions come from `states`, a lookup table with one row per `uf`, or from the built-in mapping if it is omitted.
    """
    labelled_df = with_columns(
        parsed,
        faixa_renda=labels.income_band("renda_codigo"),
        renda_descricao=labels.income_range("renda_codigo"),
        tipo_escola=labels.school_type("tipo_escola_codigo", school_types),
    )
    if states is None:
        return with_columns(labelled_df, regiao=labels.region("uf"))
    return labelled_df.join(states.select("uf", "regiao"), "uf", "left")


def clean(
    raw_df: DataFrame,
    states: DataFrame | None = None,
    school_types: Mapping[int, str] = SCHOOL_TYPES,
    order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build Silver: keep the first valid row per registration by `order`, then add labels. Null ids compare equal.

    Requires one shuffle. Invalid rows are dropped before it and labels are added after it.
    """
    return label(
        keep_first(parse_valid_rows(raw_df), REGISTRATION_KEY, order),
        states,
        school_types,
    )


def with_mean_score(silver_df: DataFrame) -> DataFrame:
    """Add `nota_media`, the unrounded mean of the five scores."""
    return with_columns(silver_df, **{MEAN_SCORE: strict_mean()})


def align_to_stored_schema(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add the mean score column to new Silver rows if the stored table has it."""
    return with_mean_score(new_df) if MEAN_SCORE in stored_df.columns else new_df


@dataclass(frozen=True)
class LabelEnricher:
    """Enriches cleaned rows with Silver labels. `states` and `school_types` override the built-in mappings."""

    states: DataFrame | None = None
    school_types: Mapping[int, str] | None = None
    mean_score: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        """Add labels to parsed rows, plus the mean score if `mean_score` is set."""
        labelled_df = label(df, self.states, self.school_types or SCHOOL_TYPES)
        return with_mean_score(labelled_df) if self.mean_score else labelled_df

    def digest(self) -> str:
        """Return a configuration fingerprint that differs whenever two enrichers could produce different output."""
        states_hash = (
            self.states
            and aggregate(self.states, [], digest=fingerprint(["uf", "regiao"]))
            .first()
            .digest
        )
        return repr(
            (
                states_hash,
                sorted((self.school_types or SCHOOL_TYPES).items()),
                self.mean_score,
            )
        )


def with_overall_score(silver_df: DataFrame) -> DataFrame:
    """Add `overall_score`, the mean of the five scores, summed exactly so that ties compare equal."""
    return with_columns(silver_df, overall_score=overall_score())


def filter_known_exam_year(silver_df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null exam year, as used by the yearly metrics."""
    return silver_df.filter("ano IS NOT NULL")


def cleaned_candidates(
    spark: SparkSession, data_dir: str, use_states_table: bool = False
) -> DataFrame:
    """Build Silver from the `candidates` table in `data_dir` without writing it to storage."""
    states = read_states(spark, data_dir) if use_states_table else None
    return clean(read_table(spark, data_dir, "candidates"), states)
