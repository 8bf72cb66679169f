"""The results of the incident queries in DuckDB SQL. The rules are spelled out anew, so that they check the code."""

from incident_lake.operators.features import CATEGORICAL_COLUMNS
from incident_lake.sources.tables import INCIDENT_TEXT_COLUMNS

MISSING_MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def trim_sql(text: str) -> str:
    """SQL that trims all Unicode white space from an expression."""
    space = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def level(column: str) -> str:
    """SQL for a column's value with missing ones named."""
    return f"CASE WHEN {column} NOT IN {MISSING_MARKERS_SQL} THEN {column} ELSE 'Desconhecido' END"


_PASSTHROUGH_COLUMNS = (
    "dia_semana",
    "uf",
    "tipo_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "uso_solo",
)

INCIDENT_PREVIEW = "SELECT * FROM incidents ORDER BY source_row LIMIT 10"

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(*) FILTER ({name} IN {MISSING_MARKERS_SQL}) AS marker_rows,
        count(*) FILTER ({name} NOT IN {MISSING_MARKERS_SQL}) AS present_rows,
        count(DISTINCT {name}) FILTER ({name} NOT IN {MISSING_MARKERS_SQL}) AS distinct_values
    FROM incidents
    """ for name in INCIDENT_TEXT_COLUMNS)

SEVERITY_LABELS = f"""
SELECT source_row,
    CASE WHEN regexp_matches(lower(classificacao_acidente), 'fatal|mort') THEN 'Com Vítimas Fatais'
        WHEN regexp_matches(lower(classificacao_acidente), 'ferid|les') THEN 'Com Vítimas Feridas'
        WHEN regexp_matches(lower(classificacao_acidente), 'sem|nenhum') THEN 'Sem Vítimas'
        ELSE 'Outro' END AS severity,
    (severity <> 'Sem Vítimas')::INT AS label
FROM incidents
WHERE classificacao_acidente NOT IN {MISSING_MARKERS_SQL} AND {trim_sql("classificacao_acidente")} NOT IN ('', 'NA')
"""

TIME_FEATURES = """
SELECT source_row,
    CASE WHEN regexp_full_match(horario, '[0-9]{1,2}(:[0-9]{1,2}){2}') AND t[1] < 24 AND t[2] < 60 AND t[3] < 60
        THEN t[1] END AS hora,
    coalesce(['Madrugada', 'Manhã', 'Tarde', 'Noite'][hora // 6 + 1], 'Desconhecido') AS faixa_horaria,
    CASE WHEN hora <= 5 OR hora = 23 THEN 'Sim' ELSE 'Não' END AS horario_perigoso,
    CASE WHEN lower(dia_semana) IN ('sábado', 'sabado', 'domingo') THEN 'Sim' ELSE 'Não' END AS fim_de_semana
FROM (SELECT *, try_cast(string_split(horario, ':') AS INT[]) AS t FROM incidents)
"""

REGION_AND_LAYOUT = """
SELECT source_row,
    CASE WHEN uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
        WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
        WHEN uf IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
        WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
        WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul'
        ELSE 'Desconhecida' END AS regiao,
    CASE WHEN t LIKE '%reta%' AND t LIKE '%curva%' THEN 'Misto'
        WHEN t LIKE '%reta%' THEN 'Reta'
        WHEN t LIKE '%curva%' THEN 'Curva'
        WHEN regexp_matches(t, 'interse|cruz') THEN 'Interseção'
        WHEN t LIKE '%rot%' THEN 'Rotatória'
        WHEN regexp_matches(t, 'ponte|viadu') THEN 'Ponte/Viaduto'
        ELSE 'Outro' END AS tracado_simplificado
FROM (SELECT *, lower(tracado_via) AS t FROM incidents)
"""

CAUSE_GROUPS = """
SELECT source_row,
    CASE WHEN regexp_matches(t, 'velocidade|ultrapass|distância|distancia') THEN 'Velocidade/Ultrapassagem'
        WHEN regexp_matches(t, 'dormir|sono|fadiga') THEN 'Fadiga/Sono'
        WHEN regexp_matches(t, 'álcool|alcool|drog|embriag') THEN 'Álcool/Drogas'
        WHEN regexp_matches(t, 'chuva|molha|escorreg|pista') THEN 'Condição da Pista'
        WHEN regexp_matches(t, 'defeito|falha|pneu|mecânica|mecanica') THEN 'Defeito Mecânico'
        WHEN regexp_matches(t, 'animal|pedestre|objeto') THEN 'Obstáculo na Via'
        WHEN regexp_matches(t, 'não guardar|nao guardar|preferência|preferencia|sinal') THEN 'Desrespeito às Normas'
        WHEN regexp_matches(t, 'inexperiência|inexperiencia|habilidade') THEN 'Inexperiência'
        WHEN regexp_matches(t, 'celular|distração|distraçao|atenção|atencao') THEN 'Distração'
        ELSE 'Outras' END AS causa_agrupada
FROM (SELECT *, lower(causa_acidente) AS t FROM incidents)
"""

RECORD_CATEGORIES = f"""
SELECT source_row, id, {", ".join(f"{level(name)} AS {name}" if name in _PASSTHROUGH_COLUMNS else name for name in CATEGORICAL_COLUMNS)}
FROM incidents
JOIN ({TIME_FEATURES}) USING (source_row)
JOIN ({REGION_AND_LAYOUT}) USING (source_row)
JOIN ({CAUSE_GROUPS}) USING (source_row)
"""

INCIDENT_FEATURES = f"""
SELECT source_row, id, label, {", ".join(CATEGORICAL_COLUMNS)}
FROM ({RECORD_CATEGORIES}) JOIN ({SEVERITY_LABELS}) USING (source_row)
"""

CLASS_DISTRIBUTION = f"""
SELECT label, count(*) AS row_count, floor(10000 * count(*) / sum(count(*)) OVER () + 0.5) / 100 AS percentage
FROM ({SEVERITY_LABELS}) GROUP BY label
"""

SEVERITY_BY_REGION_AND_DAY_PART = f"""
SELECT regiao, faixa_horaria, count(*) AS row_count, count(*) FILTER (label = 1) AS victim_rows,
    count(*) FILTER (fim_de_semana = 'Sim') AS weekend_rows, victim_rows / row_count AS victim_share,
    first(causa_agrupada ORDER BY frequency DESC, causa_agrupada) AS top_cause
FROM (
    SELECT *, count(*) OVER (PARTITION BY regiao, faixa_horaria, causa_agrupada) AS frequency FROM ({INCIDENT_FEATURES})
)
GROUP BY regiao, faixa_horaria
"""

CATEGORY_GINI = f"""
SELECT *, sum(gini * row_count) OVER by_category / sum(row_count) OVER by_category AS weighted_gini
FROM (
    SELECT category, level, count(*) AS row_count, count(*) FILTER (label = 1) AS victim_rows,
        2 * avg(label) * avg(1 - label) AS gini
    FROM ({INCIDENT_FEATURES}) UNPIVOT (level FOR category IN ({", ".join(CATEGORICAL_COLUMNS)}))
    GROUP BY category, level
)
WINDOW by_category AS (PARTITION BY category)
"""

FEATURE_MANIFEST = f"""
SELECT (row_number() OVER (ORDER BY place, level) - 1)::INT AS feature_index, feature_name, category, level, row_count
FROM (
    SELECT list_position({list(CATEGORICAL_COLUMNS)}, category) AS place, category || '_' || level AS feature_name,
        category, level, row_count
    FROM ({CATEGORY_GINI})
    UNION ALL VALUES (15, 'prop_via_principal', NULL, NULL, NULL), (16, 'prop_vegetacao', NULL, NULL, NULL)
)
"""
