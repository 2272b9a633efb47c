"""Reference SQL (DuckDB dialect) for the named jobs whose results are fully
determined by their inputs.

Each statement reads the landing tables as views under their own names and
restates a job's rules independently of the Spark code, so the test suite can
compare both.  Model, approximate, stream-only and file-writing jobs without a
fixed result have no entry.
"""

from __future__ import annotations

from haulwise.functions.months import MONTH_WORDS
from haulwise.sources.workbook_cells import ROLE_PATTERNS as _ROLE_PATTERNS

# Python's str.isspace() characters, as an RE2 class.
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
TIME = r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?"
SLASH = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + TIME
DASH = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + TIME
DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    """SQL: trim Unicode white space."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def canon(x: str) -> str:
    """SQL: canonical vehicle key."""
    s = trim(f"upper(strip_accents({x}))")
    tok = f"regexp_extract_all({s}, '[A-Z0-9]+')"
    longest = f"list_reduce({tok}, lambda a, b: CASE WHEN length(b) > length(a) THEN b ELSE a END)"
    return (
        f"(CASE WHEN {x} IS NULL THEN '' WHEN len({tok}) = 0 THEN regexp_replace({s}, '{WS}|[_-]', '', 'g') "
        f"WHEN length({longest}) >= 3 THEN {longest} ELSE array_to_string({tok}, '') END)"
    )


def klass(x: str) -> str:
    """SQL: normalised order class."""
    return trim(f"upper({x})")


def _ts(t: str, parts: list[int]) -> str:
    n = f"regexp_extract_all({t}, '[0-9]+')"
    y, m, d = (f"CAST({n}[{i}] AS INTEGER)" for i in parts)
    hh, mi, ss = (f"coalesce(CAST({n}[{i}] AS INTEGER), 0)" for i in (4, 5, 6))
    ff = f"rpad(coalesce({n}[7], '0'), 6, '0')"
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d.%s', {y}, {m}, {d}, {hh}, {mi}, {ss}, {ff})"
    return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f')"


def parse_date(x: str, slash: bool = True) -> str:
    """SQL: day-first (and ISO) date text to a timestamp."""
    t = trim(x)
    out = f"CASE WHEN regexp_full_match({t}, '{DASH}') THEN {_ts(t, [1, 2, 3])}"
    if slash:
        out += f" WHEN regexp_full_match({t}, '{SLASH}') THEN {_ts(t, [3, 2, 1])}"
    return out + " END"


def num(x: str) -> str:
    """SQL: plain decimal text to a double."""
    t = trim(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') AND NOT isinf({v}) THEN {v} END)"


def month_word(x: str) -> str:
    """SQL: month number of a month word."""
    whens = " ".join(f"WHEN '{w}' THEN {float(n)}" for w, n in MONTH_WORDS.items())
    return f"(CASE lower({trim(x)}) {whens} END)"


def month_name(x: str) -> str:
    """SQL: month word or plain number."""
    return f"coalesce({month_word(x)}, {num(x)})"


def split_month(x: str) -> tuple[str, str]:
    """SQL: (month, year) expressions of a month-period text."""
    t = trim(x)
    full = parse_date(x, slash=False)
    worded = f"'^(.+?){WS}+([0-9]{{4}})$'"
    word = month_word(f"regexp_extract({t}, {worded}, 1)")
    month = (
        f"CASE WHEN {full} IS NOT NULL THEN CAST(month({full}) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}[.][0-9]{{3,4}}') THEN CAST(split_part({t}, '.', 1) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(split_part({t}, '/', 1) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN CAST(split_part({t}, '-', 2) AS DOUBLE) "
        f"WHEN regexp_matches({t}, {worded}) AND {word} IS NOT NULL THEN {word} "
        f"ELSE {month_name(x)} END"
    )
    year = (
        f"CASE WHEN {full} IS NOT NULL THEN CAST(year({full}) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}[.][0-9]{{3,4}}') THEN CAST(split_part({t}, '.', 2) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(split_part({t}, '/', 2) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN CAST(split_part({t}, '-', 1) AS DOUBLE) "
        f"WHEN regexp_matches({t}, {worded}) AND {word} IS NOT NULL THEN CAST(regexp_extract({t}, {worded}, 2) AS DOUBLE) "
        f"END"
    )
    return month, year


def fix_year(v: str) -> str:
    """SQL: repaired year."""
    return (
        f"(CASE WHEN {v} BETWEEN 2000 AND 2100 THEN CAST(trunc({v}) AS INTEGER) "
        f"WHEN {v} >= 100 AND {v} < 1000 AND trunc({v} * 10) BETWEEN 2000 AND 2100 THEN CAST(trunc({v} * 10) AS INTEGER) END)"
    )


def valid_month(m: str) -> str:
    """SQL: month in 1-12 as an integer."""
    return f"(CASE WHEN {m} >= 1 AND {m} <= 12 THEN CAST(trunc({m}) AS INTEGER) END)"


def days(start: str, end: str) -> str:
    """SQL: floored days between two timestamps."""
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS DOUBLE)"


# ------------------------------------------------------------ shared CTEs

CONFORMED_WEIGHINGS = f"""cw AS (
  SELECT p.*, {canon('tractomula')} AS equipo, {parse_date('fecha_de_movimiento')} AS fecha,
         {num('peso_neto_t')} AS toneladas
  FROM pesajes p)"""

CONFORMED_ORDERS = f"""co0 AS (
  SELECT o.*, {canon('equipo')} AS equipo_k, {parse_date('fecha_inicio')} AS ini, {parse_date('fecha_fin')} AS fin,
         {klass('clase_de_orden')} AS clase
  FROM ordenes o),
co AS (
  SELECT equipo_k AS equipo, CAST(year(ini) AS DOUBLE) AS year, CAST(month(ini) AS DOUBLE) AS month, clase,
         {days('ini', 'fin')} AS dias_om
  FROM co0)"""

HAULING_MONTHLY = """hm AS (
  SELECT equipo, CAST(year(fecha) AS DOUBLE) AS year, CAST(month(fecha) AS DOUBLE) AS month,
         coalesce(sum(toneladas), 0.0) AS toneladas_total, count(*) AS dias_registros
  FROM cw GROUP BY ALL)"""


def orders_monthly(src: str = "co") -> str:
    """SQL: monthly order aggregate over a conformed-orders CTE."""
    return f"""om AS (
  SELECT equipo, year, month, count(*) AS om_total, count(*) FILTER (WHERE clase = 'PMM1') AS om_pmm1,
         count(*) FILTER (WHERE clase = 'PMM2') AS om_pmm2, avg(dias_om) AS dias_om_prom
  FROM {src} GROUP BY ALL)"""


FACT_FROM_MONTHLY = """j AS (
  SELECT coalesce(hm.equipo, om.equipo) AS equipo, coalesce(hm.year, om.year) AS year,
         coalesce(hm.month, om.month) AS month, coalesce(hm.toneladas_total, 0.0) AS toneladas_total,
         hm.dias_registros, coalesce(om.om_total, 0) AS om_total, coalesce(om.om_pmm1, 0) AS om_pmm1,
         coalesce(om.om_pmm2, 0) AS om_pmm2, om.dias_om_prom
  FROM hm FULL OUTER JOIN om
    ON hm.equipo = om.equipo AND hm.year IS NOT DISTINCT FROM om.year AND hm.month IS NOT DISTINCT FROM om.month),
fact AS (
  SELECT CAST(dense_rank() OVER (ORDER BY equipo) AS BIGINT) AS equipo_id, equipo, year, month, toneladas_total,
         CAST(dias_registros AS BIGINT) AS dias_registros, CAST(om_total AS BIGINT) AS om_total,
         CAST(om_pmm1 AS BIGINT) AS om_pmm1, CAST(om_pmm2 AS BIGINT) AS om_pmm2,
         CAST(dias_om_prom AS DOUBLE) AS dias_om_prom
  FROM j)"""

FACT = f"WITH {CONFORMED_WEIGHINGS},\n{CONFORMED_ORDERS},\n{HAULING_MONTHLY},\n{orders_monthly()},\n{FACT_FROM_MONTHLY}"

CLEAN = f"""{FACT},
clean AS (
  SELECT equipo_id, equipo, {fix_year('year')} AS year, {valid_month('month')} AS month, toneladas_total,
         dias_registros, om_total, om_pmm1, om_pmm2, dias_om_prom
  FROM fact),
fc AS (
  SELECT *, make_date(year, month, 1) AS periodo FROM clean
  WHERE year IS NOT NULL AND month IS NOT NULL AND toneladas_total > 0 AND {trim('equipo')} <> '')"""

FEATURES = f"""{CLEAN},
ml AS (
  SELECT *, CAST(om_pmm1 > 0 AS INTEGER) AS y_pmm1,
    {", ".join(
        f"coalesce(CAST(lag({c}) OVER w AS DOUBLE), 0.0) AS {c}_lag1"
        for c in ["toneladas_total", "om_total", "om_pmm1", "om_pmm2", "dias_om_prom"])}
  FROM fc WINDOW w AS (PARTITION BY equipo ORDER BY periodo, year, month))"""

CUTOFF = f"""{FEATURES},
periods AS (SELECT DISTINCT periodo FROM ml),
ranked AS (SELECT periodo, row_number() OVER (ORDER BY periodo) - 1 AS pos, count(*) OVER () AS n FROM periods),
cut AS (SELECT periodo AS cutoff FROM ranked WHERE n >= 10 AND pos = CAST(floor(0.9 * n) AS BIGINT)),
train AS (SELECT ml.* FROM ml, cut WHERE ml.periodo < cut.cutoff)"""

FEATURE_NAMES = [
    "toneladas_total_lag1",
    "om_total_lag1",
    "om_pmm1_lag1",
    "om_pmm2_lag1",
    "dias_om_prom_lag1",
    "toneladas_total",
]

# ------------------------------------------------------------ statements

CANONICAL_EQUIPMENT_KEY_SQL = f"""
WITH r AS (SELECT tractomula AS raw FROM pesajes UNION SELECT equipo FROM ordenes
           UNION SELECT equipo FROM ordenes_periodo UNION SELECT equipo FROM ordenes_mes_ano)
SELECT raw, {canon('raw')} AS equipo FROM r"""

NORMALIZE_ORDER_CLASS_SQL = f"""
WITH r AS (SELECT clase_de_orden AS raw FROM ordenes UNION SELECT clase FROM ordenes_periodo
           UNION SELECT clase FROM ordenes_mes_ano)
SELECT raw, {klass('raw')} AS clase FROM r"""

PARSE_DAYFIRST_DATES_SQL = f"""
WITH r AS (SELECT fecha_de_movimiento AS raw FROM pesajes UNION SELECT fecha_inicio FROM ordenes
           UNION SELECT fecha_fin FROM ordenes),
p AS (SELECT raw, {parse_date('raw')} AS ts FROM r)
SELECT raw, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month FROM p"""

PARSE_MONTH_NAME_SQL = f"""
WITH r AS (SELECT DISTINCT mes AS raw FROM ordenes_mes_ano)
SELECT raw, CAST({month_name('raw')} AS DOUBLE) AS month FROM r"""

_SPLIT_M, _SPLIT_Y = split_month("raw")
SPLIT_MONTH_YEAR_SQL = f"""
WITH r AS (SELECT month AS raw FROM ordenes_periodo UNION SELECT mes FROM ordenes_mes_ano)
SELECT raw, CAST({_SPLIT_M} AS DOUBLE) AS month, CAST({_SPLIT_Y} AS DOUBLE) AS year FROM r"""

COERCE_NUMERIC_SQL = f"""
WITH r AS (SELECT peso_neto_t AS raw FROM pesajes UNION SELECT duracion FROM ordenes_periodo
           UNION SELECT dias FROM ordenes_mes_ano UNION SELECT ano FROM ordenes_mes_ano)
SELECT raw, {num('raw')} AS value FROM r"""

ORDER_DURATION_DAYS_SQL = f"""
WITH r AS (SELECT DISTINCT fecha_inicio, fecha_fin FROM ordenes)
SELECT fecha_inicio, fecha_fin, {days(parse_date('fecha_inicio'), parse_date('fecha_fin'))} AS dias_om FROM r"""

REPAIR_YEAR_SQL = f"""
WITH r AS (SELECT DISTINCT ano AS raw FROM ordenes_mes_ano)
SELECT raw, {fix_year(num('raw'))} AS year FROM r"""

VALIDATE_MONTH_SQL = f"""
WITH r AS (SELECT DISTINCT mes AS raw FROM ordenes_mes_ano)
SELECT raw, {valid_month(_SPLIT_M)} AS month FROM r"""

_BP_M, _ = split_month("mes")
BUILD_PERIOD_SQL = f"""
WITH r AS (SELECT DISTINCT mes, ano FROM ordenes_mes_ano),
v AS (SELECT mes, ano, {valid_month(_BP_M)} AS m, {fix_year(num('ano'))} AS y FROM r)
SELECT mes, ano, CASE WHEN m IS NOT NULL AND y IS NOT NULL THEN make_date(y, m, 1) END AS periodo FROM v"""

STRIP_ACCENTS_SQL = """
SELECT DISTINCT valor, strip_accents(valor) AS stripped FROM celdas WHERE tipo IN ('s', 'inlineStr')"""


def header_sql(x: str) -> str:
    """SQL: normalised column name of a header text."""
    return f"regexp_replace(regexp_replace(lower({trim(f'strip_accents({x})')}), '{WS}+', '_', 'g'), '[^a-z0-9_]', '', 'g')"


NORMALIZE_HEADERS_SQL = f"""
WITH r AS (SELECT DISTINCT valor AS header_raw FROM celdas WHERE fila = 1)
SELECT header_raw, {header_sql('header_raw')} AS header FROM r"""

AGG_HAULING_MONTHLY_SQL = f"WITH {CONFORMED_WEIGHINGS},\n{HAULING_MONTHLY}\nSELECT * FROM hm"

AGG_ORDERS_MONTHLY_SQL = f"""WITH {CONFORMED_ORDERS},\n{orders_monthly()}
SELECT equipo, year, month, CAST(om_total AS BIGINT) AS om_total, CAST(om_pmm1 AS BIGINT) AS om_pmm1,
       CAST(om_pmm2 AS BIGINT) AS om_pmm2, dias_om_prom FROM om"""

MONTHLY_FACT_SQL = f"{FACT}\nSELECT * FROM fact"

MONTHLY_FACT_CLEAN_SQL = f"{CLEAN}\nSELECT * FROM fc"

EQUIPMENT_DIMENSION_SQL = f"{CLEAN}\nSELECT DISTINCT equipo, equipo_id FROM fc"

MAINTENANCE_DETAIL_SQL = f"{CLEAN}\nSELECT equipo, year, month, clase, dias_om FROM co WHERE equipo IN (SELECT equipo FROM fc)"

QUALITY_COUNTS_SQL = f"""{CLEAN}
SELECT count(*) FILTER (WHERE om_total > 0) AS rows_with_orders,
       count(*) FILTER (WHERE toneladas_total > 0) AS rows_with_tonnage FROM fc"""

ORDER_ONLY_MONTHS_SQL = f"""{CLEAN}
SELECT equipo, year, month, om_total, om_pmm1, dias_registros IS NOT NULL AS has_weighings
FROM clean
WHERE year IS NOT NULL AND month IS NOT NULL AND om_total > 0 AND toneladas_total <= 0 AND {trim('equipo')} <> ''"""

HAULING_ONLY_MONTHS_SQL = f"""{CLEAN}
SELECT year, count(*) AS n_months, count(*) FILTER (WHERE om_total = 0) AS n_without_orders,
       coalesce(sum(toneladas_total) FILTER (WHERE om_total = 0), 0.0) AS tonnage_without_orders
FROM fc GROUP BY year"""

_P_M, _P_Y = split_month("month")
_MA_M, _ = split_month("mes")
ALL_LAYOUTS = f"""{CONFORMED_ORDERS},
allo AS (
  SELECT 'ordenes' AS source, equipo, year, month, clase, dias_om FROM co
  UNION ALL
  SELECT 'ordenes_periodo', {canon('equipo')}, CAST({_P_Y} AS DOUBLE), CAST({_P_M} AS DOUBLE), {klass('clase')},
         {num('duracion')} FROM ordenes_periodo
  UNION ALL
  SELECT 'ordenes_mes_ano', {canon('equipo')}, {num('ano')}, CAST({_MA_M} AS DOUBLE), {klass('clase')},
         {num('dias')} FROM ordenes_mes_ano)"""

CONFORMED_ORDERS_ALL_LAYOUTS_SQL = f"WITH {ALL_LAYOUTS}\nSELECT * FROM allo"

MONTHLY_FACT_ALL_LAYOUTS_SQL = (
    f"WITH {CONFORMED_WEIGHINGS},\n{ALL_LAYOUTS},\n{HAULING_MONTHLY},\n{orders_monthly('allo')},\n"
    f"{FACT_FROM_MONTHLY}\nSELECT * FROM fact"
)

ML_FEATURE_TABLE_SQL = f"{FEATURES}\nSELECT * FROM ml"

TEMPORAL_SPLIT_SQL = f"""{FEATURES},
periods AS (SELECT DISTINCT periodo FROM ml),
ranked AS (SELECT periodo, row_number() OVER (ORDER BY periodo) - 1 AS pos, count(*) OVER () AS n FROM periods),
cut AS (SELECT periodo AS cutoff FROM ranked WHERE n >= 10 AND pos = CAST(floor(0.9 * n) AS BIGINT))
SELECT equipo, periodo, CASE WHEN periodo < cutoff THEN 'train' ELSE 'test' END AS split, cutoff FROM ml, cut"""

BALANCED_CLASS_WEIGHTS_SQL = f"""{CUTOFF},
c AS (SELECT y_pmm1 AS label, count(*) AS n FROM train GROUP BY 1)
SELECT label, n, CAST((SELECT sum(n) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * n) AS weight FROM c"""

SCALE_FEATURES_SQL = f"""{CUTOFF},
s AS (SELECT {", ".join(f"stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) AS {c}" for c in FEATURE_NAMES)} FROM train),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS position, {c} AS std FROM s" for i, c in enumerate(FEATURE_NAMES))})
SELECT feature, CAST(position AS INTEGER) AS position, std, CASE WHEN std > 0 THEN std ELSE 1.0 END AS scale FROM u"""

_W = f"WITH {CONFORMED_WEIGHINGS}"
_O = f"WITH {CONFORMED_ORDERS}"

FLEET_MONTHLY_TONNAGE_SQL = f"""{_W}
SELECT CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month,
       coalesce(sum(toneladas), 0.0) AS toneladas, count(*) AS loads,
       count(DISTINCT equipo) FILTER (WHERE equipo <> '') AS vehicles
FROM cw WHERE fecha IS NOT NULL GROUP BY 1, 2"""

ORDER_BEHAVIOUR_ROLLUP_SQL = f"""{_O}
SELECT CASE grouping(year, month, equipo) WHEN 0 THEN 'equipo' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, equipo, count(*) AS om_total,
       count(*) FILTER (WHERE clase = 'PMM1') AS om_pmm1, count(*) FILTER (WHERE clase = 'PMM2') AS om_pmm2
FROM co GROUP BY ROLLUP (year, month, equipo)"""

TOP_VEHICLES_CORRECTIVE_SQL = f"""{_O},
t AS (SELECT CAST(year AS INTEGER) AS year, equipo, count(*) AS om_pmm1 FROM co
      WHERE year IS NOT NULL AND equipo <> '' AND clase = 'PMM1' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY om_pmm1 DESC, equipo) AS rank FROM t)
SELECT year, CAST(rank AS INTEGER) AS rank, equipo, om_pmm1 FROM r WHERE rank <= 10"""

TOP_VEHICLES_BY_TONNAGE_SQL = f"""{_W},
t AS (SELECT CAST(year(fecha) AS INTEGER) AS year, equipo, sum(toneladas) AS toneladas FROM cw
      WHERE fecha IS NOT NULL AND equipo <> '' AND toneladas IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY toneladas DESC, equipo) AS rank FROM t)
SELECT year, CAST(rank AS INTEGER) AS rank, equipo, toneladas FROM r WHERE rank <= 10"""

ORDER_DURATION_STATS_SQL = f"""{_O}
SELECT CAST(year AS INTEGER) AS year, clase, count(*) AS n_orders, count(dias_om) AS n_closed,
       avg(dias_om) AS mean_days, quantile_disc(dias_om, 0.5) AS median_days,
       count(*) FILTER (WHERE dias_om < 0) AS n_negative
FROM co GROUP BY 1, 2"""

ORDER_CLASS_PIVOT_SQL = f"""{_O}
SELECT equipo, CAST(year AS INTEGER) AS year,
       count(*) FILTER (WHERE clase = 'PMM1') AS pmm1, count(*) FILTER (WHERE clase = 'PMM2') AS pmm2,
       count(*) FILTER (WHERE clase = 'PMM3') AS pmm3, count(*) FILTER (WHERE clase = 'PMM4') AS pmm4,
       count(*) FILTER (WHERE clase IS NOT NULL AND clase NOT IN ('PMM1', 'PMM2', 'PMM3', 'PMM4')) AS other,
       count(*) FILTER (WHERE clase IS NULL) AS missing
FROM co GROUP BY 1, 2"""

VEHICLE_KEY_VARIANTS_SQL = f"""
WITH r AS (SELECT tractomula AS raw, 'hauling' AS side FROM pesajes
           UNION ALL SELECT equipo, 'orders' FROM ordenes
           UNION ALL SELECT equipo, 'orders' FROM ordenes_periodo
           UNION ALL SELECT equipo, 'orders' FROM ordenes_mes_ano),
k AS (SELECT raw, side, {canon('raw')} AS equipo FROM r)
SELECT equipo, count(*) AS n_rows, count(DISTINCT raw) AS n_variants,
       list_sort(list(DISTINCT raw) FILTER (WHERE raw IS NOT NULL)) AS variants,
       bool_or(side = 'hauling') AS in_hauling, bool_or(side = 'orders') AS in_orders
FROM k GROUP BY equipo"""

UNMATCHED_VEHICLE_KEYS_SQL = f"""
WITH h AS (SELECT {canon('tractomula')} AS equipo, count(*) AS n FROM pesajes GROUP BY 1),
o AS (SELECT {canon('equipo')} AS equipo, count(*) AS n FROM ordenes GROUP BY 1)
SELECT coalesce(h.equipo, o.equipo) AS equipo, CASE WHEN o.equipo IS NULL THEN 'hauling_only' ELSE 'orders_only' END AS side,
       coalesce(h.n, o.n) AS n_rows
FROM h FULL OUTER JOIN o ON h.equipo = o.equipo
WHERE (h.equipo IS NULL OR o.equipo IS NULL) AND coalesce(h.equipo, o.equipo) <> ''"""

DUPLICATE_WEIGHINGS_REPORT_SQL = """
WITH t AS (SELECT __origen_file__, tiquete, count(*) AS n FROM pesajes GROUP BY ALL),
shared AS (SELECT tiquete FROM t GROUP BY tiquete HAVING count(*) > 1),
d AS (SELECT __origen_file__, count(*) AS d FROM (SELECT DISTINCT * FROM pesajes) GROUP BY 1)
SELECT t.__origen_file__, sum(n)::BIGINT AS n_rows, count(*) AS n_tickets, sum(n)::BIGINT - any_value(d.d) AS n_exact_repeats,
       count(*) FILTER (WHERE t.tiquete IN (SELECT tiquete FROM shared)) AS n_tickets_elsewhere
FROM t JOIN d ON t.__origen_file__ = d.__origen_file__ GROUP BY t.__origen_file__"""

LATE_ARRIVAL_PROFILE_SQL = f"""{_W},
x AS (SELECT fecha, date_diff('microsecond', fecha, cargado_en) / 86400000000.0 AS d FROM cw WHERE fecha IS NOT NULL)
SELECT CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE d > 7) AS n_late_7d, count(*) FILTER (WHERE d > 30) AS n_late_30d,
       CAST(floor(max(d)) AS BIGINT) AS max_delay_days
FROM x GROUP BY 1, 2"""

DEDUPE_WEIGHINGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY tiquete ORDER BY cargado_en, __origen_file__) AS rn,
                  count(*) OVER (PARTITION BY tiquete) AS n_copies FROM pesajes)
SELECT tiquete, tractomula, fecha_de_movimiento, peso_neto_t, observaciones, __origen_hoja__, __origen_file__,
       cargado_en, n_copies FROM r WHERE rn = 1"""

ORDERS_CURRENT_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY orden ORDER BY cargado_en DESC, (fecha_fin IS NOT NULL) DESC,
                  __origen_file__ DESC NULLS LAST, fecha_fin DESC NULLS LAST, fecha_inicio DESC NULLS LAST,
                  equipo DESC NULLS LAST, clase_de_orden DESC NULLS LAST, descripcion DESC NULLS LAST) AS rn
           FROM ordenes)
SELECT orden, equipo, clase_de_orden, fecha_inicio, fecha_fin, descripcion, __origen_hoja__, __origen_file__, cargado_en
FROM r WHERE rn = 1"""

PMM1_RATE_SQL = f"""WITH {CONFORMED_ORDERS},
{orders_monthly()},
r AS (SELECT equipo, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, om_total, om_pmm1
FROM om WHERE equipo <> '' AND year IS NOT NULL AND month IS NOT NULL)
SELECT a.equipo, a.year, a.month, a.om_total, a.om_pmm1, a.om_pmm1 / a.om_total AS pmm1_rate,
  (SELECT sum(b.om_pmm1) / sum(b.om_total) FROM r b WHERE b.equipo = a.equipo
   AND (a.year - b.year) * 12 + a.month - b.month BETWEEN 0 AND 11) AS pmm1_rate_12m
FROM r a"""

_CORRECTED = num(f"replace(regexp_replace({trim('peso_neto_t')}, '{WS}*[tT]$', ''), ',', '.')")
TICKETS = f"""tickets AS (SELECT tiquete, {canon('tractomula')} AS equipo, {parse_date('fecha_de_movimiento')} AS fecha,
  coalesce({num('peso_neto_t')}, 0) AS reported, coalesce({_CORRECTED}, 0) AS v,
  CASE WHEN v >= 1000 THEN v / 1000 ELSE v END AS corrected,
  row_number() OVER (PARTITION BY tiquete ORDER BY cargado_en, __origen_file__, __origen_hoja__) AS copy FROM pesajes)"""

TONNAGE_RECONCILIATION_SQL = f"""WITH {TICKETS}
SELECT CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month, count(*) AS n_rows,
  count(*) FILTER (copy > 1) AS n_repeats, count(*) FILTER (copy = 1 AND reported <> corrected) AS n_reread,
  sum(reported) AS reported_t, coalesce(sum(reported) FILTER (copy = 1), 0) AS unique_t,
  coalesce(sum(corrected) FILTER (copy = 1), 0) AS corrected_t
FROM tickets GROUP BY 1, 2"""

REPAIRS = f"""current_orders AS ({ORDERS_CURRENT_STATE_SQL}),
repairs AS (SELECT {canon('equipo')} AS equipo, {parse_date('fecha_inicio')} AS inicio, {parse_date('fecha_fin')} AS fin,
  coalesce({klass('clase_de_orden')} = 'PMM1', false) AS corrective FROM current_orders)"""

DAILY_FLEET_DOWNTIME_SQL = f"""WITH {TICKETS}, {REPAIRS},
covered AS (SELECT equipo, corrective, CAST(unnest(generate_series(CAST(inicio AS DATE),
  greatest(CAST(inicio AS DATE), coalesce(CAST(fin AS DATE), CAST(inicio AS DATE))), INTERVAL 1 DAY)) AS DATE) AS dia
  FROM repairs WHERE equipo <> '' AND inicio IS NOT NULL),
r AS (SELECT dia, equipo, bool_or(corrective) AS corrective FROM covered GROUP BY 1, 2),
h AS (SELECT DISTINCT CAST({parse_date('fecha_de_movimiento')} AS DATE) AS dia, {canon('tractomula')} AS equipo FROM pesajes)
SELECT dia, count(r.equipo) AS vehicles_in_repair, count(*) FILTER (r.corrective) AS vehicles_corrective,
  count(h.equipo) AS vehicles_hauling, count(*) FILTER (r.equipo = h.equipo) AS vehicles_both
FROM r FULL JOIN (SELECT * FROM h WHERE equipo <> '' AND dia IS NOT NULL) h USING (dia, equipo) GROUP BY dia"""

TONNAGE_BETWEEN_FAILURES_SQL = f"""WITH {TICKETS}, {REPAIRS},
f AS (SELECT DISTINCT equipo, inicio FROM repairs WHERE corrective AND equipo <> '' AND inicio IS NOT NULL),
l AS (SELECT equipo, fecha, corrected FROM tickets WHERE copy = 1 AND equipo <> '' AND fecha IS NOT NULL),
starts AS (SELECT equipo, inicio FROM f UNION ALL SELECT DISTINCT equipo, NULL FROM (SELECT equipo FROM f UNION ALL SELECT equipo FROM l)),
i AS (SELECT equipo, inicio AS since, lead(inicio) OVER (PARTITION BY equipo ORDER BY inicio NULLS FIRST) AS until FROM starts)
SELECT i.equipo, since AS previous_failure, until AS failure, count(fecha) AS loads, coalesce(sum(corrected), 0) AS toneladas
FROM i LEFT JOIN l ON l.equipo = i.equipo AND (since IS NULL OR fecha >= since) AND (until IS NULL OR fecha < until)
GROUP BY ALL"""

HAULING_PARSE_QUARANTINE_SQL = f"""{_W},
q AS (SELECT *, list_filter([CASE WHEN equipo = '' THEN 'vehicle' END, CASE WHEN fecha IS NULL THEN 'date' END,
                             CASE WHEN toneladas IS NULL THEN 'weight' END], lambda x: x IS NOT NULL) AS reasons FROM cw)
SELECT tiquete, tractomula, fecha_de_movimiento, peso_neto_t, __origen_file__, cargado_en, reasons FROM q
WHERE len(reasons) > 0"""

HAULING_INCREMENTAL_INGEST_SQL = f"""{_W},
r AS (SELECT *, row_number() OVER (PARTITION BY tiquete ORDER BY cargado_en, __origen_file__) AS rn FROM cw)
SELECT tiquete, equipo, fecha, CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month,
       toneladas, cargado_en, __origen_file__ FROM r WHERE rn = 1"""

_HEADERS = f"""
bad AS (SELECT DISTINCT archivo, hoja FROM hojas WHERE estado = 'corrupta'),
rc AS (SELECT c.* FROM celdas c ANTI JOIN bad b ON c.archivo = b.archivo AND c.hoja = b.hoja),
named AS (SELECT archivo, hoja, columna, {header_sql('valor')} AS name FROM rc WHERE fila = 1),
cols AS (SELECT DISTINCT archivo, hoja, columna FROM rc),
allc AS (SELECT c.archivo, c.hoja, c.columna, coalesce(n.name, 'unnamed_' || CAST(c.columna - 1 AS VARCHAR)) AS name
         FROM cols c LEFT JOIN named n ON c.archivo = n.archivo AND c.hoja = n.hoja AND c.columna = n.columna),
hdr AS (SELECT archivo, hoja, columna,
               CASE WHEN rn = 1 THEN name ELSE name || '_' || CAST(rn AS VARCHAR) END AS header
        FROM (SELECT *, row_number() OVER (PARTITION BY archivo, hoja, name ORDER BY columna) AS rn FROM allc))"""

WORKBOOK_INGEST_SQL = f"""WITH {_HEADERS}
SELECT r.archivo, r.hoja, r.fila, r.columna, h.header, r.valor
FROM rc r LEFT JOIN hdr h ON r.archivo = h.archivo AND r.hoja = h.hoja AND r.columna = h.columna
WHERE r.fila > 1"""

SHEET_SCAN_WARNINGS_SQL = """
SELECT h.archivo, h.hoja, h.posicion, CAST((SELECT count(*) FROM celdas c WHERE c.archivo = h.archivo AND c.hoja = h.hoja) AS BIGINT) AS n_cells
FROM hojas h WHERE h.estado = 'corrupta'"""



def _role_rows() -> str:
    rows = [f"('{r}', {i}, '{p}')" for r, pats in _ROLE_PATTERNS.items() for i, p in enumerate(pats)]
    return ", ".join(rows)


RESOLVE_COLUMNS_SQL = f"""WITH {_HEADERS},
sheets AS (SELECT DISTINCT archivo, hoja FROM rc WHERE fila = 1),
h2 AS (SELECT hdr.* FROM hdr SEMI JOIN sheets s ON hdr.archivo = s.archivo AND hdr.hoja = s.hoja),
pats(role, prio, pat) AS (VALUES {_role_rows()}),
hits AS (SELECT h2.archivo, h2.hoja, p.role, h2.header, p.prio, h2.columna FROM h2 JOIN pats p ON contains(h2.header, p.pat)
         UNION ALL
         SELECT archivo, hoja, 'order_date', header, 0, columna FROM h2 WHERE contains(header, 'fecha') OR suffix(header, '_date')),
best AS (SELECT archivo, hoja, role, arg_min(header, (prio, columna)) AS header FROM hits GROUP BY ALL),
roles(role) AS (VALUES ('hauling_vehicle'), ('hauling_date'), ('hauling_weight'), ('order_vehicle'), ('order_date'),
                ('order_month'), ('order_year'), ('order_class'), ('order_start'), ('order_end'), ('order_duration'))
SELECT s.archivo, s.hoja, r.role, coalesce(b.header, '') AS header
FROM sheets s CROSS JOIN roles r LEFT JOIN best b ON b.archivo = s.archivo AND b.hoja = s.hoja AND b.role = r.role"""

PUBLISH_TABLES_SQL = f"""{FEATURES}
SELECT 'dim_equipos' AS table_name, (SELECT count(DISTINCT equipo) FROM fc) AS n_rows
UNION ALL SELECT 'fct_mes_equipo', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fct_mes_equipo_clean', (SELECT count(*) FROM fc)
UNION ALL SELECT 'mantenimiento_detalle', (SELECT count(*) FROM co WHERE equipo IN (SELECT equipo FROM fc))
UNION ALL SELECT 'ml_equipo_mes_clean', (SELECT count(*) FROM ml)
UNION ALL SELECT 'ml_equipo_mes', (SELECT count(*) FROM ml)"""

PUBLISH_MANIFEST_SQL = f"SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, n_rows > 0 AS written FROM ({PUBLISH_TABLES_SQL})"

REFERENCE_SQL: dict[str, str] = {
    "canonical_equipment_key": CANONICAL_EQUIPMENT_KEY_SQL,
    "normalize_order_class": NORMALIZE_ORDER_CLASS_SQL,
    "parse_dayfirst_dates": PARSE_DAYFIRST_DATES_SQL,
    "parse_month_name": PARSE_MONTH_NAME_SQL,
    "split_month_year": SPLIT_MONTH_YEAR_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "order_duration_days": ORDER_DURATION_DAYS_SQL,
    "repair_year": REPAIR_YEAR_SQL,
    "validate_month": VALIDATE_MONTH_SQL,
    "build_period": BUILD_PERIOD_SQL,
    "strip_accents": STRIP_ACCENTS_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "agg_hauling_monthly": AGG_HAULING_MONTHLY_SQL,
    "agg_orders_monthly": AGG_ORDERS_MONTHLY_SQL,
    "monthly_fact": MONTHLY_FACT_SQL,
    "monthly_fact_clean": MONTHLY_FACT_CLEAN_SQL,
    "equipment_dimension": EQUIPMENT_DIMENSION_SQL,
    "maintenance_detail": MAINTENANCE_DETAIL_SQL,
    "quality_counts": QUALITY_COUNTS_SQL,
    "order_only_months": ORDER_ONLY_MONTHS_SQL,
    "hauling_only_months": HAULING_ONLY_MONTHS_SQL,
    "conformed_orders_all_layouts": CONFORMED_ORDERS_ALL_LAYOUTS_SQL,
    "monthly_fact_all_layouts": MONTHLY_FACT_ALL_LAYOUTS_SQL,
    "ml_feature_table": ML_FEATURE_TABLE_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "fleet_monthly_tonnage": FLEET_MONTHLY_TONNAGE_SQL,
    "order_behaviour_rollup": ORDER_BEHAVIOUR_ROLLUP_SQL,
    "top_vehicles_corrective": TOP_VEHICLES_CORRECTIVE_SQL,
    "top_vehicles_by_tonnage": TOP_VEHICLES_BY_TONNAGE_SQL,
    "order_duration_stats": ORDER_DURATION_STATS_SQL,
    "order_class_pivot": ORDER_CLASS_PIVOT_SQL,
    "vehicle_key_variants": VEHICLE_KEY_VARIANTS_SQL,
    "unmatched_vehicle_keys": UNMATCHED_VEHICLE_KEYS_SQL,
    "duplicate_weighings_report": DUPLICATE_WEIGHINGS_REPORT_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "pmm1_rate": PMM1_RATE_SQL,
    "tonnage_reconciliation": TONNAGE_RECONCILIATION_SQL,
    "daily_fleet_downtime": DAILY_FLEET_DOWNTIME_SQL,
    "tonnage_between_failures": TONNAGE_BETWEEN_FAILURES_SQL,
    "dedupe_weighings": DEDUPE_WEIGHINGS_SQL,
    "orders_current_state": ORDERS_CURRENT_STATE_SQL,
    "orders_stream_merge": ORDERS_CURRENT_STATE_SQL,
    "hauling_parse_quarantine": HAULING_PARSE_QUARANTINE_SQL,
    "hauling_incremental_ingest": HAULING_INCREMENTAL_INGEST_SQL,
    "streaming_monthly_tonnage": AGG_HAULING_MONTHLY_SQL,
    "fact_incremental_refresh": MONTHLY_FACT_SQL,
    "workbook_ingest": WORKBOOK_INGEST_SQL,
    "sheet_scan_warnings": SHEET_SCAN_WARNINGS_SQL,
    "resolve_columns": RESOLVE_COLUMNS_SQL,
    "publish_tables": PUBLISH_MANIFEST_SQL,
    "fleet_maintenance_run": PUBLISH_MANIFEST_SQL,
}
