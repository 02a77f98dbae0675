"""Enrich Silver with the school census, which identifies school networks in more detail than the exam's own code."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions import windows
from scoregap.functions.exact import mean, sum_totals, to_total
from scoregap.layers.silver import cleaned_candidates, with_overall_score
from scoregap.operators.asof import join_as_of
from scoregap.operators.frames import aggregate, with_columns
from scoregap.sources.tables import read_table

CENSUS_COLUMNS = (
    "census_id",
    "nu_ano_censo",
    "tp_dependencia",
    "tp_localizacao",
    "in_internet",
    "qt_matriculas",
)

# Census code for private schools; 1 to 3 are federal, state and municipal.
PRIVATE_NETWORK = 4


def with_census_record(df: DataFrame, census: DataFrame) -> DataFrame:
    """Join each row to its school's latest census record as of the exam year. Ties go to the highest `census_id`."""
    census_records = census.select("co_escola", *CENSUS_COLUMNS)
    return join_as_of(
        df,
        census_records,
        "co_escola",
        "ano",
        "nu_ano_censo",
        prefer=["census_id DESC"],
    )


def compute_network_gaps(silver: DataFrame, census: DataFrame) -> DataFrame:
    """Compute the mean overall score and the gap to private schools per year, school network and location."""
    # Pre-aggregate to one row per school and year so that large schools don't skew the join.
    schools = aggregate(
        with_overall_score(silver.filter("ano IS NOT NULL AND co_escola IS NOT NULL")),
        ["ano", "co_escola"],
        rows="count(*)",
        total=sum_totals(to_total("overall_score")),
    )
    networks = aggregate(
        with_census_record(schools, census).filter("census_id IS NOT NULL"),
        ["ano", "tp_dependencia", "tp_localizacao"],
        row_count="sum(rows)",
        school_count="count(*)",
        mean_score=mean(sum_totals("total"), "sum(rows)"),
    )
    private_rows = f"if(tp_dependencia = {PRIVATE_NETWORK}, row_count, NULL)"
    private_sum = windows.group_sum(f"{private_rows} * mean_score", ["ano"])
    return with_columns(
        networks,
        gap_to_private=f"{private_sum} / {windows.group_sum(private_rows, ['ano'])} - mean_score",
    )


def census_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned candidate with the census record in effect in their exam year."""
    candidates = cleaned_candidates(spark, data_dir).select(
        "row_id", "ano", "co_escola"
    )
    return with_census_record(candidates, read_table(spark, data_dir, "school_census"))


def census_network_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare federal, state, municipal and private schools by urban or rural location."""
    return compute_network_gaps(
        cleaned_candidates(spark, data_dir),
        read_table(spark, data_dir, "school_census"),
    )
