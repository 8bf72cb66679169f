"""Rules that derive an incident's label and categories from its free-text fields.

Parameters named ``lower_text`` expect lowercase input, so callers only need to lowercase each column once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract, str_to_map, when

from incident_lake.functions.numbers import integer_divide
from incident_lake.functions.text import match_keyword_group, is_missing_marker, strip

UNKNOWN = "Desconhecido"
NO_VICTIMS = "Sem Vítimas"

# Keywords for each severity class. The first match takes precedence, so "ilesos" (unharmed) is classed as injured.
SEVERITY_KEYWORDS = {
    "Com Vítimas Fatais": ("fatal", "mort"),
    "Com Vítimas Feridas": ("ferid", "les"),
    NO_VICTIMS: ("sem", "nenhum"),
}

# Keywords for each cause category, in order of precedence.
CAUSE_KEYWORDS = {
    "Velocidade/Ultrapassagem": ("velocidade", "ultrapass", "distância", "distancia"),
    "Fadiga/Sono": ("dormir", "sono", "fadiga"),
    "Álcool/Drogas": ("álcool", "alcool", "drog", "embriag"),
    "Condição da Pista": ("chuva", "molha", "escorreg", "pista"),
    "Defeito Mecânico": ("defeito", "falha", "pneu", "mecânica", "mecanica"),
    "Obstáculo na Via": ("animal", "pedestre", "objeto"),
    "Desrespeito às Normas": (
        "não guardar",
        "nao guardar",
        "preferência",
        "preferencia",
        "sinal",
    ),
    "Inexperiência": ("inexperiência", "inexperiencia", "habilidade"),
    "Distração": ("celular", "distração", "distraçao", "atenção", "atencao"),
}

# Keywords for each road layout category, in order of precedence.
LAYOUT_KEYWORDS = {
    "Reta": ("reta",),
    "Curva": ("curva",),
    "Interseção": ("interse", "cruz"),
    "Rotatória": ("rot",),
    "Ponte/Viaduto": ("ponte", "viadu"),
}

# State codes for each of Brazil's five regions.
REGION_STATES = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

# Six-hour time-of-day buckets starting at midnight, and accepted spellings of weekend day names.
DAY_PARTS = ("Madrugada", "Manhã", "Tarde", "Noite")
WEEKEND_DAYS = ("sábado", "sabado", "domingo")

_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _yes_no(condition: Column) -> Column:
    return when(condition, "Sim").otherwise("Não")


def has_severity(classification: Column) -> Column:
    """Return whether the severity classification is populated. The result is never null."""
    return (
        classification.isNotNull()
        & ~is_missing_marker(classification)
        & ~strip(classification).isin("", "NA")
    )


def classify_severity(lower_text: Column) -> Column:
    """Map the text to one of four severity classes."""
    return match_keyword_group(lower_text, SEVERITY_KEYWORDS, "Outro")


def victims_label(severity: Column) -> Column:
    """Return the binary label: 0 for incidents without victims, 1 for every other severity class."""
    return (severity != NO_VICTIMS).cast("int")


def parse_hour(time_text: Column) -> Column:
    """Extract the hour from an ``H:M:S`` string. Return null unless the entire string is a valid time."""
    return regexp_extract(time_text, _TIME_PATTERN, 1).try_cast("int")


def classify_day_part(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket."""
    return coalesce(
        get(lit(list(DAY_PARTS)), integer_divide(hour, 6).cast("int")), lit(UNKNOWN)
    )


def is_dangerous_hour(hour: Column) -> Column:
    """Return a yes/no label for whether the hour is from 23:00 up to, but not including, 06:00."""
    return _yes_no(~hour.between(6, 22))


def weekend_flag(lower_text: Column) -> Column:
    """Return a yes/no label for whether the day name is Saturday or Sunday."""
    return _yes_no(lower_text.isin(*WEEKEND_DAYS))


def map_state_to_region(state: Column) -> Column:
    """Look up the region for a state code, using an exact match."""
    pairs = ",".join(
        f"{code}:{region}" for region, codes in REGION_STATES.items() for code in codes
    )
    return coalesce(str_to_map(lit(pairs))[state], lit("Desconhecida"))


def classify_cause(lower_text: Column) -> Column:
    """Map the text to one of ten cause categories."""
    return match_keyword_group(lower_text, CAUSE_KEYWORDS, "Outras")


def classify_road_layout(lower_text: Column) -> Column:
    """Map the text to one of seven road layouts. Text matching both straight and curved is classed as mixed."""
    is_mixed = lower_text.contains("reta") & lower_text.contains("curva")
    return when(is_mixed, "Misto").otherwise(
        match_keyword_group(lower_text, LAYOUT_KEYWORDS, "Outro")
    )


def fill_missing_category(text: Column) -> Column:
    """Replace nulls and missing-value markers with ``UNKNOWN``, leaving other values unchanged."""
    return when(~is_missing_marker(text), text).otherwise(UNKNOWN)
