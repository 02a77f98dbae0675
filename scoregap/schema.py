"""Column names and types for each layer. Names are in Portuguese to match the published data."""

from scoregap.functions.exact import TOTAL_TYPE

# Maps the eleven exam columns from their source names to their Silver names.
SILVER_NAMES = {
    "nu_inscricao": "numero_inscricao",
    "nu_ano": "ano",
    "sg_uf_prova": "uf",
    "tp_escola": "tipo_escola_codigo",
    "q006": "renda_codigo",
    "nu_nota_cn": "nota_ciencias_natureza",
    "nu_nota_ch": "nota_ciencias_humanas",
    "nu_nota_lc": "nota_linguagens",
    "nu_nota_mt": "nota_matematica",
    "nu_nota_redacao": "nota_redacao",
    "tp_status_redacao": "status_redacao_codigo",
}

EXAM_COLUMNS = tuple(SILVER_NAMES)
RAW_SCORES = tuple(name for name in EXAM_COLUMNS if name.startswith("nu_nota_"))
RAW_CODES = ("nu_ano", "tp_escola", "tp_status_redacao")

SCORES = tuple(SILVER_NAMES[name] for name in RAW_SCORES)
MATHS_SCORE = "nota_matematica"
ESSAY_SCORE = "nota_redacao"

# Silver's unique key. `batch_year` is the year of the source batch; `ano` is the exam year recorded in the row.
REGISTRATION_KEY = ("batch_year", "numero_inscricao")

LABEL_COLUMNS = ("faixa_renda", "renda_descricao", "tipo_escola", "regiao")
AUDIT_COLUMNS = ("_source", "_ingested_at", "_file_hash")

# Metadata columns set by the upstream producer, so they keep their types in Bronze.
DELIVERY_TYPES = {
    "row_id": "bigint",
    "batch_year": "bigint",
    "released_at": "timestamp_ntz",
}

# Known optional columns in table and CSV sources.
TABLE_EXTRA_COLUMNS = ("co_municipio_prova", "co_escola", "tx_observacao")
CSV_EXTRA_COLUMNS = (
    "co_municipio_prova",
    "no_municipio_prova",
    "co_escola",
    "tx_observacao",
)


def text_types(*names: str) -> dict[str, str]:
    """Map each column name to the `string` type."""
    return dict.fromkeys(names, "string")


RAW_TYPES = DELIVERY_TYPES | text_types(*EXAM_COLUMNS, *TABLE_EXTRA_COLUMNS)
PARSED_TYPES = {
    silver_name: (
        "double"
        if raw_name in RAW_SCORES
        else "bigint" if raw_name in RAW_CODES else "string"
    )
    for raw_name, silver_name in SILVER_NAMES.items()
}

# Minimum schemas for every stored batch year, regardless of source.
BRONZE_TYPES = {"batch_year": "bigint"} | text_types(*EXAM_COLUMNS, *AUDIT_COLUMNS)
SILVER_TYPES = {"batch_year": "bigint"} | PARSED_TYPES | text_types(*LABEL_COLUMNS)

# Silver schema when built from a table source.
FULL_SILVER_TYPES = (
    DELIVERY_TYPES | PARSED_TYPES | text_types(*TABLE_EXTRA_COLUMNS, *LABEL_COLUMNS)
)

# Grouping keys and measures of the additive Silver aggregates.
TOTALS_GROUP_KEYS = ("batch_year", "ano", "uf", "regiao", "tipo_escola", "faixa_renda")
TOTALS_TYPES = (
    {name: SILVER_TYPES[name] for name in TOTALS_GROUP_KEYS}
    | {"row_count": "bigint", "id_count": "bigint"}
    | dict.fromkeys(SCORES, TOTAL_TYPE)
)
