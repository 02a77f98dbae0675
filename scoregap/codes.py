"""Reference codes for the exam data. Matching is exact, including case and whitespace."""

NOT_STATED = "Não informado"
PUBLIC = "Pública"
PRIVATE = "Privada"
LOW_INCOME = "Baixa renda"
HIGH_INCOME = "Alta renda"

# Income bands from lowest to highest, mapped to their single-letter questionnaire codes.
INCOME_BANDS = {
    LOW_INCOME: "ABC",
    "Média-baixa renda": "DEFG",
    "Média renda": "HIJK",
    "Média-alta renda": "LMN",
    HIGH_INCOME: "OPQ",
}
INCOME_LETTERS = tuple("".join(INCOME_BANDS.values()))

# Monthly family income range for each income code, as worded in the questionnaire.
INCOME_RANGES = {
    "A": "Nenhuma renda",
    "B": "Até R$ 1.320,00",
    "C": "De R$ 1.320,01 até R$ 1.980,00",
    "D": "De R$ 1.980,01 até R$ 2.640,00",
    "E": "De R$ 2.640,01 até R$ 3.300,00",
    "F": "De R$ 3.300,01 até R$ 3.960,00",
    "G": "De R$ 3.960,01 até R$ 5.280,00",
    "H": "De R$ 5.280,01 até R$ 6.600,00",
    "I": "De R$ 6.600,01 até R$ 7.920,00",
    "J": "De R$ 7.920,01 até R$ 9.240,00",
    "K": "De R$ 9.240,01 até R$ 10.560,00",
    "L": "De R$ 10.560,01 até R$ 11.880,00",
    "M": "De R$ 11.880,01 até R$ 13.200,00",
    "N": "De R$ 13.200,01 até R$ 15.840,00",
    "O": "De R$ 15.840,01 até R$ 19.800,00",
    "P": "De R$ 19.800,01 até R$ 26.400,00",
    "Q": "Mais de R$ 26.400,00",
}

# Published school type codes, and the legacy mapping in which code 1 meant federal public schools.
SCHOOL_TYPES = {1: NOT_STATED, 2: PUBLIC, 3: PRIVATE}
LEGACY_SCHOOL_TYPES = {1: PUBLIC, 2: PUBLIC, 3: PRIVATE}

# Brazil's five regions and their states.
REGIONS = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
STATES = tuple(sorted(state for states in REGIONS.values() for state in states))

# Chart series labels for the school and income gaps.
SCHOOL_SERIES = "Gap Escola"
INCOME_SERIES = "Gap Renda"

VALID_ESSAY_STATUS = 1
MIN_SCORE = 0
MAX_SCORE = 1000

REGISTRATION_DIGITS = 16
MUNICIPALITY_DIGITS = 7
SCHOOL_DIGITS = 8
