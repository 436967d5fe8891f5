"""Reference SQL for the warehouse jobs, in DuckDB's dialect.

Each constant states, independently of the Spark plans, what a job returns
when the raw tables are bound as views under their own names (``arrivals``,
``city_demographics``, ``country_labels`` ...). The test suite runs these
statements with DuckDB over the same Parquet files and compares the results
with the Spark jobs. Dialect differences are handled explicitly: DuckDB
rounds when casting a double to an integer, so numbers are truncated first;
its day of week counts Sunday as 0; its integer sums are wider types.
"""

from __future__ import annotations

from starmart.plans.model import ARRIVAL_COLUMNS, FACT_COLUMNS


def _int(x: str) -> str:
    """Double to int, truncating toward zero; NaN or out of range gives NULL."""
    return f"TRY_CAST(trunc({x}) AS INTEGER)"


def _sas(x: str) -> str:
    """SAS day number to a date."""
    return f"(DATE '1960-01-01' + TRY_CAST(trunc({x}) AS INTEGER))"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _whole(x: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({_strip(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_strip(x)} AS {t}) END"


def _num(x: str) -> str:
    return f"TRY_CAST({_strip(x)} AS DOUBLE)"


def _ymd(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def _mdy(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({x}, '%m%d%Y') AS DATE) END"


FACT_SELECT = f"""
SELECT {_int('i94yr')} AS year, {_int('i94mon')} AS month, {_int('i94res')} AS ctry_of_res_code,
       i94port AS port_code, {_int('i94mode')} AS mode_code, i94addr AS dest_state_code,
       {_int('i94bir')} AS age, {_int('i94visa')} AS visa_code, {_int('biryear')} AS dob,
       gender, airline, visatype AS visa_type, {_sas('arrdate')} AS arrvl_dt, {_sas('depdate')} AS depart_dt
FROM arrivals WHERE i94addr IS NOT NULL AND gender IS NOT NULL
"""

DIM_COUNTRY_SELECT = f"SELECT {_whole('country_code')} AS country_code, country_name FROM country_labels"
DIM_MODE_SELECT = f"SELECT {_whole('mode_code')} AS mode_code, mode_name FROM mode_labels"
DIM_VISA_SELECT = f"SELECT {_whole('visa_code')} AS visa_code, visa_name FROM visa_labels"
DIM_PORT_SELECT = "SELECT port_code, port_name FROM port_labels"
DIM_STATE_SELECT = "SELECT state_code, state_name FROM state_labels"

DIM_DEMOGRAPHICS_SELECT = f"""
SELECT state_code,
       CAST(avg({_num('median_age')}) AS FLOAT) AS medn_age,
       TRY_CAST(trunc(sum({_num('male_population')})) AS INTEGER) AS male_pop,
       TRY_CAST(trunc(sum({_num('female_population')})) AS INTEGER) AS female_pop,
       TRY_CAST(trunc(sum({_num('total_population')})) AS INTEGER) AS total_pop,
       TRY_CAST(trunc(sum({_num('number_of_veterans')})) AS INTEGER) AS vet_cnt,
       TRY_CAST(trunc(sum({_num('foreign_born')})) AS INTEGER) AS foreign_born,
       CAST(avg({_num('average_household_size')}) AS FLOAT) AS avg_hsehld_size
FROM city_demographics GROUP BY state_code
"""


def _calendar(d: str) -> str:
    return (f"CAST(year({d}) AS INTEGER) AS year, CAST(month({d}) AS INTEGER) AS month, "
            f"CAST(week({d}) AS INTEGER) AS week_of_year, CAST(dayofyear({d}) AS INTEGER) AS day_of_year, "
            f"CAST(day({d}) AS INTEGER) AS day_of_month, CAST(dayofweek({d}) + 1 AS INTEGER) AS day_of_week, "
            f"CAST(quarter({d}) AS INTEGER) AS quarter")


DIM_DATE_SELECT = f"SELECT arrvl_dt, {_calendar('arrvl_dt')} FROM (SELECT DISTINCT arrvl_dt FROM fact)"

_CTES = {
    "fact": FACT_SELECT,
    "dim_country": DIM_COUNTRY_SELECT,
    "dim_mode": DIM_MODE_SELECT,
    "dim_visa": DIM_VISA_SELECT,
    "dim_port": DIM_PORT_SELECT,
    "dim_state": DIM_STATE_SELECT,
    "dim_demographics": DIM_DEMOGRAPHICS_SELECT,
    "dim_date": DIM_DATE_SELECT,
}


def with_star(body: str) -> str:
    """Prefix a statement with the fact and dimensions as common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _CTES.items())
    text = body.lstrip()
    if text.upper().startswith("WITH "):
        # The statement's own common table expressions follow the shared ones.
        return f"WITH {ctes},\n{text[5:]}"
    return f"WITH {ctes}\n{body}"


_FACT_COLS = ", ".join(FACT_COLUMNS)
_ARRIVAL_COLS = ", ".join(ARRIVAL_COLUMNS)

BUILD_FACT_IMMIGRATION = with_star(f"SELECT {_FACT_COLS} FROM fact")
BUILD_DIM_DATE = with_star("SELECT * FROM dim_date")
BUILD_DIM_DEMOGRAPHICS = with_star("SELECT * FROM dim_demographics")
BUILD_DIM_COUNTRY = with_star("SELECT * FROM dim_country")
BUILD_DIM_PORT = with_star("SELECT * FROM dim_port")
BUILD_DIM_MODE = with_star("SELECT * FROM dim_mode")
BUILD_DIM_STATE = with_star("SELECT * FROM dim_state")
BUILD_DIM_VISA = with_star("SELECT * FROM dim_visa")

WAREHOUSE_ROW_COUNTS = with_star("""
SELECT 'fact_immigration' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_demographics', count(*) FROM dim_demographics
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_port', count(*) FROM dim_port
UNION ALL SELECT 'dim_mode', count(*) FROM dim_mode
UNION ALL SELECT 'dim_state', count(*) FROM dim_state
UNION ALL SELECT 'dim_visa', count(*) FROM dim_visa
""")

QUALITY_CHECK_RESULTS = with_star("""
WITH counts AS (
  SELECT 'fact_immigration' AS t, count(*) AS n, 'int' AS ty FROM fact
  UNION ALL SELECT 'dim_date', count(*), 'int' FROM dim_date
  UNION ALL SELECT 'dim_demographics', count(*), 'string' FROM dim_demographics
  UNION ALL SELECT 'dim_country', count(*), 'int' FROM dim_country
  UNION ALL SELECT 'dim_port', count(*), 'string' FROM dim_port
  UNION ALL SELECT 'dim_mode', count(*), 'int' FROM dim_mode
  UNION ALL SELECT 'dim_state', count(*), 'string' FROM dim_state
  UNION ALL SELECT 'dim_visa', count(*), 'int' FROM dim_visa)
SELECT t AS table_name, 'row_count' AS check_name, CAST(n AS VARCHAR) AS observed, n >= 1 AS passed FROM counts
UNION ALL
SELECT t, 'column_type', ty, true FROM counts
""")

COUNT_ARRIVAL_RECORDS = "SELECT count(*) AS row_count FROM arrivals"

PREVIEW_FACT_ROWS = with_star(
    f"SELECT {_FACT_COLS} FROM fact ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in FACT_COLUMNS) + " LIMIT 5"
)

MONTHLY_ARRIVALS_BY_COUNTRY = with_star("""
SELECT f.year, f.month, f.ctry_of_res_code, c.country_name, f.arrivals
FROM (SELECT year, month, ctry_of_res_code, count(*) AS arrivals FROM fact GROUP BY ALL) f
LEFT JOIN dim_country c ON f.ctry_of_res_code = c.country_code
""")

TOP_PORTS_BY_MONTH = with_star("""
SELECT r.year, r.month, CAST(r.rank AS INTEGER) AS rank, r.port_code, p.port_name, r.arrivals
FROM (
  SELECT year, month, port_code, arrivals,
         row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, port_code ASC) AS rank
  FROM (SELECT year, month, port_code, count(*) AS arrivals FROM fact WHERE port_code IS NOT NULL GROUP BY ALL)
) r LEFT JOIN port_labels p ON r.port_code = p.port_code
WHERE r.rank <= 10
""")

ARRIVALS_ROLLUP_VISA_MODE = with_star("""
SELECT 'visa_mode' AS level, visa_code, mode_code, count(*) AS arrivals FROM fact GROUP BY visa_code, mode_code
UNION ALL SELECT 'visa', visa_code, NULL, count(*) FROM fact GROUP BY visa_code
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM fact
""")

_STAYS = "SELECT *, (depart_dt - arrvl_dt) AS stay FROM fact " \
         "WHERE arrvl_dt IS NOT NULL AND depart_dt IS NOT NULL AND depart_dt >= arrvl_dt"

STAY_LENGTH_BY_COUNTRY = with_star(f"""
SELECT s.ctry_of_res_code, c.country_name, s.stays, s.avg_stay_days, s.max_stay_days
FROM (SELECT ctry_of_res_code, count(*) AS stays, avg(stay) AS avg_stay_days,
             CAST(max(stay) AS INTEGER) AS max_stay_days
      FROM ({_STAYS}) GROUP BY ctry_of_res_code) s
LEFT JOIN dim_country c ON s.ctry_of_res_code = c.country_code
""")

MISSING_DEPARTURE_SHARE_BY_VISA_TYPE = with_star("""
SELECT visa_type, count(*) AS arrivals, count(*) FILTER (WHERE depart_dt IS NULL) AS without_departure,
       (count(*) FILTER (WHERE depart_dt IS NULL)) / count(*) AS share
FROM fact GROUP BY visa_type
""")

AGE_BANDS_BY_GENDER = with_star("""
SELECT gender,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59'
            WHEN age >= 30 THEN '30-44' WHEN age >= 18 THEN '18-29' ELSE '0-17' END AS age_band,
       count(*) AS arrivals
FROM fact GROUP BY ALL
""")

ARRIVALS_PER_CAPITA_BY_STATE = with_star("""
SELECT f.dest_state_code, f.arrivals, d.total_pop, f.arrivals * 100000.0 / d.total_pop AS per_100k
FROM (SELECT dest_state_code, count(*) AS arrivals FROM fact GROUP BY ALL) f
JOIN dim_demographics d ON f.dest_state_code = d.state_code
WHERE d.total_pop > 0
""")

STATE_ARRIVALS_VS_POPULATION = with_star("""
SELECT f.dest_state_code, f.arrivals, d.total_pop, d.foreign_born
FROM (SELECT dest_state_code, count(*) AS arrivals FROM fact GROUP BY ALL) f
LEFT JOIN dim_demographics d ON f.dest_state_code = d.state_code
""")

WEEKDAY_ARRIVAL_PROFILE = with_star("""
SELECT CAST(dayofweek(arrvl_dt) + 1 AS INTEGER) AS day_of_week, CAST(sum(n) AS BIGINT) AS arrivals, count(*) AS days,
       sum(n) / count(*) AS avg_per_day
FROM (SELECT arrvl_dt, count(*) AS n FROM fact WHERE arrvl_dt IS NOT NULL GROUP BY ALL) GROUP BY 1
""")

DAILY_ARRIVALS_MOVING_AVERAGE = with_star("""
WITH d AS (SELECT arrvl_dt, count(*) AS arrivals FROM fact WHERE arrvl_dt IS NOT NULL GROUP BY ALL)
SELECT a.arrvl_dt, a.arrivals,
       (SELECT sum(b.arrivals) FROM d b WHERE b.arrvl_dt BETWEEN a.arrvl_dt - 6 AND a.arrvl_dt) / 7.0 AS avg_7d
FROM d a
""")

PORT_MONTH_OVER_MONTH_CHANGE = with_star("""
WITH c AS (SELECT port_code, year, month, count(*) AS arrivals, year * 12 + month - 1 AS ym
           FROM fact WHERE port_code IS NOT NULL GROUP BY port_code, year, month)
SELECT a.port_code, a.year, a.month, a.arrivals, coalesce(b.arrivals, 0) AS prev_arrivals,
       a.arrivals - coalesce(b.arrivals, 0) AS change,
       CASE WHEN coalesce(b.arrivals, 0) <> 0 THEN (a.arrivals - b.arrivals) / b.arrivals END AS pct_change
FROM c a LEFT JOIN c b ON a.port_code = b.port_code AND b.ym = a.ym - 1
""")

AIRLINE_SHARE_BY_PORT = with_star("""
SELECT port_code, airline, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share
FROM fact WHERE port_code IS NOT NULL AND airline IS NOT NULL GROUP BY port_code, airline
""")

PEAK_DAY_PER_PORT = with_star("""
WITH d AS (SELECT port_code, arrvl_dt, count(*) AS n FROM fact
           WHERE port_code IS NOT NULL AND arrvl_dt IS NOT NULL GROUP BY ALL)
SELECT port_code, arg_max(arrvl_dt, (n, -epoch(arrvl_dt))) AS peak_date, max(n) AS peak_arrivals,
       count(*) AS active_days
FROM d GROUP BY port_code
""")

PORT_STATE_FLOWS = with_star("""
SELECT port_code, dest_state_code, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share_of_port
FROM fact WHERE port_code IS NOT NULL GROUP BY port_code, dest_state_code
""")

STATE_ARRIVALS_BY_MODE_PIVOT = with_star("""
SELECT dest_state_code,
       count(*) FILTER (WHERE mode_code = 1) AS air, count(*) FILTER (WHERE mode_code = 2) AS sea,
       count(*) FILTER (WHERE mode_code = 3) AS land, count(*) FILTER (WHERE mode_code = 9) AS not_reported,
       count(*) FILTER (WHERE mode_code IS NULL OR mode_code NOT IN (1, 2, 3, 9)) AS other_mode,
       count(*) AS total
FROM fact GROUP BY dest_state_code
""")

MONTHLY_ARRIVALS_BY_PURPOSE_PIVOT = with_star("""
SELECT year, month,
       count(*) FILTER (WHERE visa_code = 1) AS business, count(*) FILTER (WHERE visa_code = 2) AS pleasure,
       count(*) FILTER (WHERE visa_code = 3) AS student,
       count(*) FILTER (WHERE visa_code IS NULL OR visa_code NOT IN (1, 2, 3)) AS other_purpose,
       count(*) AS total
FROM fact GROUP BY year, month
""")

LATE_DELIVERY_SUMMARY = f"""
SELECT year, month, count(*) AS records, count(lag) AS dated,
       count(*) FILTER (WHERE lag > 30) AS late_over_30, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT {_int('i94yr')} AS year, {_int('i94mon')} AS month,
             ({_ymd('dtadfile')} - {_sas('arrdate')}) AS lag FROM arrivals)
GROUP BY year, month
"""

AGE_BIRTH_YEAR_MISMATCH = with_star("""
SELECT CAST(year - dob - age AS INTEGER) AS difference, count(*) AS rows
FROM fact WHERE year IS NOT NULL AND dob IS NOT NULL AND age IS NOT NULL GROUP BY 1
""")

MONTHLY_NEW_VS_RETURNING_TRAVELLERS = f"""
WITH m AS (SELECT DISTINCT admnum, year(d) * 12 + month(d) - 1 AS ym
           FROM (SELECT admnum, {_sas('arrdate')} AS d FROM arrivals WHERE arrdate IS NOT NULL)),
     f AS (SELECT admnum, min(ym) AS first_ym FROM m GROUP BY admnum)
SELECT CAST(m.ym // 12 AS INTEGER) AS year, CAST(m.ym % 12 + 1 AS INTEGER) AS month,
       count(*) AS travellers, count(*) FILTER (WHERE m.ym > f.first_ym) AS returning,
       count(*) FILTER (WHERE m.ym = f.first_ym) AS new_travellers
FROM m JOIN f USING (admnum) GROUP BY m.ym
"""

_NULL_COUNT = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ARRIVAL_COLUMNS)
_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ARRIVAL_COLUMNS)

CURRENT_ARRIVAL_RECORDS_SELECT = f"""
SELECT {_ARRIVAL_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid
             ORDER BY {_ymd('dtadfile')} DESC NULLS LAST, ({_NULL_COUNT}) ASC, {_ROW_ORDER}) AS rn
  FROM arrivals) WHERE rn = 1
"""

MERGE_ARRIVAL_CORRECTIONS = CURRENT_ARRIVAL_RECORDS_SELECT

OVERSTAYS_BY_VISA_TYPE = f"""
SELECT visatype, count(*) AS records,
       count(*) FILTER (WHERE u IS NOT NULL AND depdate IS NOT NULL) AS checkable,
       count(*) FILTER (WHERE u IS NOT NULL AND depdate IS NOT NULL AND {_sas('depdate')} > u) AS overstays,
       CASE WHEN count(*) FILTER (WHERE u IS NOT NULL AND depdate IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE u IS NOT NULL AND depdate IS NOT NULL AND {_sas('depdate')} > u))
         / (count(*) FILTER (WHERE u IS NOT NULL AND depdate IS NOT NULL)) END AS share
FROM (SELECT *, {_mdy('dtaddto')} AS u FROM ({CURRENT_ARRIVAL_RECORDS_SELECT})) GROUP BY visatype
"""

REPEATED_ADMISSION_NUMBERS = f"""
SELECT admnum, count(DISTINCT cicid) AS records, min({_sas('arrdate')}) AS first_arrival,
       max({_sas('arrdate')}) AS last_arrival
FROM arrivals GROUP BY admnum HAVING count(DISTINCT cicid) >= 2
"""

EXACT_DUPLICATE_ARRIVAL_ROWS = f"""
SELECT cicid, admnum, dtadfile, count(*) AS copies FROM arrivals GROUP BY {_ARRIVAL_COLS} HAVING count(*) >= 2
"""

BUILD_DIM_CALENDAR_FULL = with_star(f"""
SELECT cal_date, {_calendar('cal_date')}, bool_or(a) AS is_arrival, bool_or(p) AS is_departure
FROM (SELECT arrvl_dt AS cal_date, true AS a, false AS p FROM fact WHERE arrvl_dt IS NOT NULL
      UNION ALL SELECT depart_dt, false, true FROM fact WHERE depart_dt IS NOT NULL)
GROUP BY cal_date
""")

CLASSIFY_COUNTRY_CODES = with_star(r"""
SELECT country_code, country_name,
  CASE WHEN regexp_replace(country_name, '^[ \t]+', '') LIKE 'INVALID%' THEN 'invalid'
       WHEN regexp_replace(country_name, '^[ \t]+', '') LIKE 'Collapsed%' THEN 'collapsed'
       WHEN regexp_replace(country_name, '^[ \t]+', '') LIKE 'No Country Code%' THEN 'unassigned'
       ELSE 'valid' END AS status
FROM dim_country
""")

CLASSIFY_PORT_CODES = r"""
SELECT port_code, port_name,
  CASE WHEN regexp_replace(port_name, '^[ \t]+', '') LIKE 'INVALID%' THEN 'invalid'
       WHEN regexp_replace(port_name, '^[ \t]+', '') LIKE 'Collapsed%' THEN 'collapsed'
       WHEN regexp_replace(port_name, '^[ \t]+', '') LIKE 'No PORT Code%' THEN 'unassigned'
       ELSE 'valid' END AS status
FROM port_labels
"""

CONFORM_STATE_CODES = with_star("""
SELECT year, month, ctry_of_res_code, port_code, mode_code,
       CASE WHEN dest_state_code IS NULL THEN NULL
            WHEN dest_state_code IN (SELECT state_code FROM state_labels) THEN dest_state_code ELSE '99' END
         AS dest_state_code,
       age, visa_code, dob, gender, airline, visa_type, arrvl_dt, depart_dt
FROM fact
""")

_CODE_PAIRS = """
codes AS (
  SELECT 'country' AS relationship, CAST(ctry_of_res_code AS VARCHAR) AS code,
         ctry_of_res_code IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL) AS hit FROM fact
  UNION ALL SELECT 'port', port_code, port_code IN (SELECT port_code FROM dim_port) FROM fact
  UNION ALL SELECT 'mode', CAST(mode_code AS VARCHAR),
         mode_code IN (SELECT mode_code FROM dim_mode WHERE mode_code IS NOT NULL) FROM fact
  UNION ALL SELECT 'state', dest_state_code, dest_state_code IN (SELECT state_code FROM dim_state) FROM fact
  UNION ALL SELECT 'visa', CAST(visa_code AS VARCHAR),
         visa_code IN (SELECT visa_code FROM dim_visa WHERE visa_code IS NOT NULL) FROM fact
  UNION ALL SELECT 'demographics', dest_state_code,
         dest_state_code IN (SELECT state_code FROM dim_demographics WHERE state_code IS NOT NULL) FROM fact)
"""

UNMATCHED_CODE_COUNTS = with_star(f"""
, {_CODE_PAIRS.strip()}
SELECT relationship, count(*) FILTER (WHERE code IS NULL) AS null_rows,
       count(*) FILTER (WHERE code IS NOT NULL AND NOT hit) AS unmatched_rows,
       count(DISTINCT code) FILTER (WHERE code IS NOT NULL AND NOT hit) AS unmatched_codes
FROM codes GROUP BY relationship
""").replace("\n, codes AS", ",\ncodes AS")

UNMATCHED_CODE_VALUES = with_star(f"""
, {_CODE_PAIRS.strip()}
SELECT relationship, code, count(*) AS fact_rows FROM codes WHERE code IS NOT NULL AND NOT hit
GROUP BY relationship, code
""").replace("\n, codes AS", ",\ncodes AS")

LABEL_SHARED_BY_CODES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {label} AS label, count(*) AS code_count, list_sort(list({code})) AS codes "
    f"FROM {t} GROUP BY {label} HAVING count(*) >= 2"
    for t, code, label in (
        ("country_labels", "country_code", "country_name"), ("port_labels", "port_code", "port_name"),
        ("state_labels", "state_code", "state_name"), ("mode_labels", "mode_code", "mode_name"),
        ("visa_labels", "visa_code", "visa_name"),
    )
)

JOIN_COUNTRY_NAMES = with_star(f"""
SELECT {', '.join('f.' + c for c in FACT_COLUMNS)}, c.country_name
FROM fact f LEFT JOIN dim_country c ON f.ctry_of_res_code = c.country_code
""")

DECODE_STAR = with_star(f"""
SELECT {', '.join('f.' + c for c in FACT_COLUMNS)}, c.country_name, p.port_name, m.mode_name, s.state_name,
       v.visa_name, d.week_of_year, d.day_of_year, d.day_of_week, d.quarter, g.medn_age, g.total_pop,
       g.foreign_born
FROM fact f
LEFT JOIN dim_country c ON f.ctry_of_res_code = c.country_code
LEFT JOIN dim_port p ON f.port_code = p.port_code
LEFT JOIN dim_mode m ON f.mode_code = m.mode_code
LEFT JOIN dim_state s ON f.dest_state_code = s.state_code
LEFT JOIN dim_visa v ON f.visa_code = v.visa_code
LEFT JOIN dim_date d ON f.arrvl_dt = d.arrvl_dt
LEFT JOIN dim_demographics g ON f.dest_state_code = g.state_code
""")

CORRELATE_ARRIVALS_WITH_DEMOGRAPHICS = with_star("\n".join([
    ", pairs AS (SELECT f.arrivals, d.* FROM (SELECT dest_state_code, count(*) AS arrivals FROM fact",
    "  WHERE dest_state_code IS NOT NULL GROUP BY ALL) f JOIN dim_demographics d ON f.dest_state_code = d.state_code)",
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, count({m}) AS states, "
        f"CASE WHEN count({m}) >= 2 AND stddev_samp(CASE WHEN {m} IS NOT NULL THEN arrivals END) > 0 "
        f"AND stddev_samp({m}) > 0 THEN covar_samp(arrivals, {m}) / "
        f"(stddev_samp(CASE WHEN {m} IS NOT NULL THEN arrivals END) * stddev_samp({m})) END AS r FROM pairs"
        for m in ("medn_age", "male_pop", "female_pop", "total_pop", "vet_cnt", "foreign_born", "avg_hsehld_size")
    ),
])).replace("\n, pairs AS", ",\npairs AS")

RECONCILE_FACT_COUNTS = with_star("""
SELECT s.source_rows, f.stored_rows, s.rejected_rows, s.source_rows - f.stored_rows - s.rejected_rows AS difference,
       s.source_rows - f.stored_rows - s.rejected_rows = 0 AS passed
FROM (SELECT count(*) AS source_rows,
             count(*) FILTER (WHERE i94addr IS NULL OR gender IS NULL) AS rejected_rows FROM arrivals) s,
     (SELECT count(*) AS stored_rows FROM fact) f
""")

QUARANTINE_REJECTED_ARRIVALS = f"""
SELECT {_ARRIVAL_COLS},
       CASE WHEN i94addr IS NULL AND gender IS NULL THEN 'missing_state_and_gender'
            WHEN i94addr IS NULL THEN 'missing_state' ELSE 'missing_gender' END AS reject_reason
FROM arrivals WHERE i94addr IS NULL OR gender IS NULL
"""

VALIDATE_ARRIVAL_RECORDS = f"""
SELECT cicid, dtadfile, rule FROM (
  SELECT cicid, dtadfile, unnest([
    CASE WHEN i94addr IS NULL THEN 'missing_state' END,
    CASE WHEN gender IS NULL THEN 'missing_gender' END,
    CASE WHEN arrdate IS NULL THEN 'missing_arrival_date' END,
    CASE WHEN i94addr IS NOT NULL AND i94addr NOT IN (SELECT state_code FROM state_labels)
         THEN 'state_not_listed' END,
    CASE WHEN i94mode IS NULL OR i94mode NOT IN
         (SELECT CAST({_whole('mode_code')} AS DOUBLE) FROM mode_labels WHERE {_whole('mode_code')} IS NOT NULL)
         THEN 'mode_not_listed' END,
    CASE WHEN arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate < arrdate
         THEN 'departure_before_arrival' END]) AS rule
  FROM arrivals) WHERE rule IS NOT NULL
"""

PROFILE_ARRIVAL_NULLS = "\nUNION ALL\n".join(
    [f"SELECT 'arrivals' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
     f"count(*) AS row_count FROM arrivals" for c in ARRIVAL_COLUMNS]
    + [with_star(f"SELECT 'fact_immigration', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FROM fact")
       .replace("WITH ", "(WITH ", 1) + ")" for c in FACT_COLUMNS]
)

VALUE_FREQUENCIES = with_star("""
SELECT 'gender' AS column_name, gender AS value, count(*) AS row_count FROM fact GROUP BY gender
UNION ALL SELECT 'mode_code', CAST(mode_code AS VARCHAR), count(*) FROM fact GROUP BY mode_code
UNION ALL SELECT 'visa_code', CAST(visa_code AS VARCHAR), count(*) FROM fact GROUP BY visa_code
""")

DAILY_PORT_DASHBOARD = with_star("""
SELECT d.arrvl_dt, d.port_code, p.port_name, d.arrivals,
       CAST(sum(d.arrivals) OVER (PARTITION BY d.port_code, date_trunc('month', d.arrvl_dt) ORDER BY d.arrvl_dt
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS month_to_date
FROM (SELECT arrvl_dt, port_code, count(*) AS arrivals FROM fact
      WHERE port_code IS NOT NULL AND arrvl_dt IS NOT NULL GROUP BY ALL) d
LEFT JOIN port_labels p ON d.port_code = p.port_code
""")

PORT_DAILY_COUNTS = with_star("""
SELECT port_code, arrvl_dt, count(*) AS arrivals FROM fact
WHERE port_code IS NOT NULL AND arrvl_dt IS NOT NULL GROUP BY ALL
""")

DELIVERY_QUALITY = f"""
SELECT dtadfile, count(*) AS records, count(*) FILTER (WHERE i94addr IS NULL OR gender IS NULL) AS rejected,
       count(*) FILTER (WHERE ({_ymd('dtadfile')} - {_sas('arrdate')}) > 30) AS late_over_30
FROM arrivals GROUP BY dtadfile
"""

DUPLICATE_KEY_REPORT = with_star("""
SELECT 'dim_date' AS table_name, strftime(arrvl_dt, '%Y-%m-%d') AS key_value, count(*) AS occurrences
  FROM dim_date GROUP BY arrvl_dt HAVING count(*) > 1
UNION ALL SELECT 'dim_demographics', state_code, count(*) FROM dim_demographics GROUP BY state_code HAVING count(*) > 1
UNION ALL SELECT 'dim_country', CAST(country_code AS VARCHAR), count(*) FROM dim_country
  GROUP BY country_code HAVING count(*) > 1
UNION ALL SELECT 'dim_port', port_code, count(*) FROM dim_port GROUP BY port_code HAVING count(*) > 1
UNION ALL SELECT 'dim_mode', CAST(mode_code AS VARCHAR), count(*) FROM dim_mode GROUP BY mode_code HAVING count(*) > 1
UNION ALL SELECT 'dim_state', state_code, count(*) FROM dim_state GROUP BY state_code HAVING count(*) > 1
UNION ALL SELECT 'dim_visa', CAST(visa_code AS VARCHAR), count(*) FROM dim_visa GROUP BY visa_code HAVING count(*) > 1
UNION ALL SELECT 'city_demographics',
  CASE WHEN city IS NULL AND state_code IS NULL AND race IS NULL THEN NULL
       ELSE concat_ws('|', coalesce(city, ''), coalesce(state_code, ''), coalesce(race, '')) END,
  count(*) FROM city_demographics GROUP BY city, state_code, race HAVING count(*) > 1
""")

_CITY_FIELDS = (
    ("median_age", "median_age", "DOUBLE"), ("male_population", "male_pop", "BIGINT"),
    ("female_population", "female_pop", "BIGINT"), ("total_population", "total_pop", "BIGINT"),
    ("number_of_veterans", "veterans", "BIGINT"), ("foreign_born", "foreign_born", "BIGINT"),
    ("average_household_size", "household_size", "DOUBLE"), ("count", "group_count", "BIGINT"),
)


def _city_value(src: str, kind: str) -> str:
    return _num(src) if kind == "DOUBLE" else _whole(src, "BIGINT")


LOAD_CITY_DEMOGRAPHICS_TYPED = (
    "SELECT city, state, state_code, race, "
    + ", ".join(f"{_city_value(s, k)} AS {o}" for s, o, k in _CITY_FIELDS)
    + ", list_filter(["
    + ", ".join(
        f"CASE WHEN {s} IS NOT NULL AND length({_strip(s)}) > 0 AND ({_city_value(s, k)}) IS NULL "
        f"THEN '{o}' END" for s, o, k in _CITY_FIELDS)
    + "], lambda x: x IS NOT NULL) AS bad_fields FROM city_demographics"
)


def _listed_form(code: str, table: str, listed: str, fallback: str) -> str:
    """The listed code equal to ``code``, or the only one equal but for case and padding."""
    alike = f"FROM {table} l WHERE lower({_strip('l.' + listed)}) = lower({_strip(code)})"
    return (f"CASE WHEN {code} IS NULL OR {code} IN (SELECT {listed} FROM {table} WHERE {listed} IS NOT NULL) "
            f"THEN {code} WHEN (SELECT count(DISTINCT l.{listed}) {alike}) = 1 "
            f"THEN (SELECT min(l.{listed}) {alike}) ELSE {fallback} END")


BUILD_CLEAN_FACT = f"""
WITH f AS ({FACT_SELECT.replace('SELECT ', 'SELECT cicid, ', 1).replace(
    'FROM arrivals', f'FROM ({CURRENT_ARRIVAL_RECORDS_SELECT})')})
SELECT cicid, year, month, ctry_of_res_code,
       {_listed_form('f.port_code', 'port_labels', 'port_code', 'f.port_code')} AS port_code, mode_code,
       {_listed_form('f.dest_state_code', 'state_labels', 'state_code', "'99'")} AS dest_state_code,
       CASE WHEN age >= 0 THEN age END AS age, visa_code, dob, gender, airline, visa_type, arrvl_dt,
       CASE WHEN depart_dt < arrvl_dt THEN NULL ELSE depart_dt END AS depart_dt
FROM f
"""

_COMPARED = [c for c in ARRIVAL_COLUMNS if c != "dtadfile"]
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)

BUILD_ARRIVAL_HISTORY = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY cicid, valid_from ORDER BY ({_NULL_COUNT}) ASC, {_ROW_ORDER}) AS rn
  FROM (SELECT *, {_ymd('dtadfile')} AS valid_from FROM arrivals))
SELECT {_ARRIVAL_COLS}, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current,
       CASE WHEN lag(1) OVER w IS NULL THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END
         AS changed_columns
FROM v WHERE rn = 1 WINDOW w AS (PARTITION BY cicid ORDER BY valid_from NULLS FIRST)
"""

_STAYS = f"""
SELECT cicid, admnum, i94addr AS dest_state_code, {_sas('arrdate')} AS a, {_sas('depdate')} AS d
FROM ({CURRENT_ARRIVAL_RECORDS_SELECT}) WHERE {_sas('arrdate')} IS NOT NULL
"""

TRAVELLERS_PRESENT_BY_DAY = f"""
WITH s AS ({_STAYS}),
     p AS (SELECT dest_state_code, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS day
           FROM s WHERE d >= a),
     n AS (SELECT dest_state_code, day, count(*) AS present FROM p GROUP BY ALL)
SELECT dest_state_code, day, present,
       (SELECT count(*) FROM s WHERE s.dest_state_code IS NOT DISTINCT FROM n.dest_state_code
          AND s.d IS NULL AND s.a <= n.day) AS without_departure
FROM n
"""

BUILD_TRAVELLER_TRIPS = f"""
SELECT admnum, CAST(row_number() OVER w AS INTEGER) AS trip_number, cicid, a AS arrival_date, d AS departure_date,
       a - max(d) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_since_last_stay
FROM (SELECT cicid, admnum, a, CASE WHEN d >= a THEN d END AS d FROM ({_STAYS}))
WINDOW w AS (PARTITION BY admnum ORDER BY a, cicid)
"""


STAY_SURVIVAL_BY_VISA_TYPE = f"""
WITH seen AS (SELECT max({_ymd('dtadfile')}) AS last_day FROM arrivals),
     s AS (SELECT visatype, {_sas('depdate')} IS NOT NULL AS gone,
                  coalesce({_sas('depdate')}, last_day) - {_sas('arrdate')} AS stay
           FROM ({CURRENT_ARRIVAL_RECORDS_SELECT}), seen),
     d AS (SELECT visatype, stay, count(*) FILTER (gone) AS departures,
                  sum(count(*)) OVER (PARTITION BY visatype ORDER BY stay DESC) AS at_risk
           FROM s WHERE stay >= 0 GROUP BY visatype, stay)
SELECT visatype, CAST(stay AS INTEGER) AS stay_days, CAST(at_risk AS BIGINT) AS at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY visatype ORDER BY stay) AS share_staying
FROM d WHERE departures > 0
"""


def _anonymous_groups() -> str:
    """One query per level over the records that no finer level published."""
    columns = ["year", "month", "ctry_of_res_code", "dest_state_code", "gender", "age_from"]
    kept, parts, ctes = list(columns), [], []
    for level, left_out in enumerate([None, "age_from", "gender", "dest_state_code", "ctry_of_res_code"], 1):
        kept = [c for c in kept if c != left_out]
        keys = ", ".join(kept)
        same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in kept)
        ctes.append(f"g{level} AS (SELECT {keys}, count(DISTINCT admnum) AS travellers, count(*) AS arrivals "
                    f"FROM r{level} GROUP BY {keys} HAVING count(DISTINCT admnum) >= 10)")
        ctes.append(f"r{level + 1} AS (SELECT * FROM r{level} r WHERE NOT EXISTS (SELECT 1 FROM g{level} g WHERE {same}))")
        row = ", ".join(c if c in kept else f"NULL AS {c}" for c in columns)
        parts.append(f"SELECT {level} AS level, {row}, travellers, arrivals FROM g{level}")
    age = _int("i94bir")
    first = (f"r1 AS (SELECT {_int('i94yr')} AS year, {_int('i94mon')} AS month, {_int('i94res')} AS ctry_of_res_code, "
             f"i94addr AS dest_state_code, gender, CASE WHEN {age} >= 0 THEN {age} // 10 * 10 END AS age_from, admnum "
             f"FROM ({CURRENT_ARRIVAL_RECORDS_SELECT}) WHERE i94addr IS NOT NULL AND gender IS NOT NULL)")
    return "WITH " + ",\n".join([first, *ctes]) + "\n" + "\nUNION ALL\n".join(parts)


PUBLISH_ANONYMOUS_FACT = _anonymous_groups()

CODING_CHANGES_BY_MONTH = f"""
WITH a AS (SELECT *, dense_rank() OVER (ORDER BY {_int('i94yr')}, {_int('i94mon')}) AS file FROM arrivals),
     files AS (SELECT file, {_int('any_value(i94yr)')} AS year, {_int('any_value(i94mon)')} AS month, count(*) AS rows
               FROM a GROUP BY file),
     counts AS ({' UNION ALL '.join(
         f"SELECT '{c}' AS column_name, file, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM a GROUP BY ALL"
         for c in ('i94cit', 'i94res', 'i94port', 'i94mode', 'i94addr', 'i94visa', 'visapost', 'occup', 'entdepa',
                   'entdepd', 'entdepu', 'matflag', 'gender', 'airline', 'visatype'))}),
     shares AS (SELECT column_name, file, value, n / rows AS share FROM counts JOIN files USING (file)),
     both_files AS (SELECT column_name, file, value, share AS new, 0 AS old FROM shares
                    UNION ALL SELECT column_name, file + 1, value, 0, share FROM shares),
     pairs AS (SELECT column_name, file, value, sum(new) AS new, sum(old) AS old FROM both_files GROUP BY ALL)
SELECT column_name, year, month, sum(abs(new - old)) / 2 AS distance,
       count(*) FILTER (value IS NOT NULL AND old = 0) AS new_values,
       count(*) FILTER (value IS NOT NULL AND new = 0) AS lost_values
FROM pairs JOIN files USING (file) WHERE file > 1 GROUP BY column_name, year, month
"""

PUBLISH_CHECKED_DELIVERIES = f"""
WITH a AS (SELECT *, CAST(date_trunc('month', {_ymd('dtadfile')}) AS DATE) AS delivery_month FROM arrivals),
     d AS (SELECT delivery_month, count(*) AS records, count(*) FILTER (i94addr IS NULL OR gender IS NULL) AS rejected,
                  8 * count(*) FILTER (i94addr IS NULL OR gender IS NULL) <= count(*) AS accepted,
                  row_number() OVER (ORDER BY delivery_month NULLS FIRST) AS turn
           FROM a GROUP BY delivery_month),
     taken AS (SELECT a.*, d.turn FROM a JOIN d ON a.delivery_month IS NOT DISTINCT FROM d.delivery_month WHERE accepted),
     v AS (SELECT d.turn AS upto, t.i94addr, t.gender,
                  row_number() OVER (PARTITION BY d.turn, cicid ORDER BY {_ymd('dtadfile')} DESC NULLS LAST,
                                     ({_NULL_COUNT}) ASC, {_ROW_ORDER}) AS rn
           FROM d JOIN taken t ON t.turn <= d.turn)
SELECT delivery_month, records, rejected, accepted,
       (SELECT count(*) FROM v WHERE upto = turn AND rn = 1 AND i94addr IS NOT NULL AND gender IS NOT NULL) AS published_rows
FROM d
"""

# Label catalogs: value blocks read with comments removed, plus lists given
# only inside a comment as 'digits = text' lines.
_QUOTED = r"'(?:[^']|'')*'"
_BLOCK = r"(?i)\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:" + _QUOTED + r"|[^';])*);"
_ENTRY = r"([0-9]+|" + _QUOTED + r")\s*=\s*(" + _QUOTED + r")"


def _sql_text(pattern: str) -> str:
    """A regular expression as a SQL string literal."""
    return "'" + pattern.replace("'", "''") + "'"


def _unquote(x: str) -> str:
    """Strip outer quotes and read a doubled quote as one."""
    one, two = "''''", "''''''"
    return (f"replace(CASE WHEN length({x}) >= 2 AND starts_with({x}, {one}) AND ends_with({x}, {one}) "
            f"THEN {x}[2:length({x}) - 1] ELSE {x} END, {two}, {one})")


_COMMENT_LINE = r"(?m)^[ \t]*([0-9]+)[ \t]*=[ \t]*(.*?)[ \t]*$"

EXTRACT_CODE_LABELS = f"""
WITH docs AS (SELECT doc_id, text, regexp_replace(text, '(?s)/\\*.*?\\*/', ' ', 'g') AS t FROM label_catalogs),
blocks AS (SELECT doc_id, unnest(regexp_extract_all(t, {_sql_text(_BLOCK)}, 1)) AS name,
                  unnest(regexp_extract_all(t, {_sql_text(_BLOCK)}, 2)) AS body FROM docs),
from_blocks AS (SELECT doc_id, name, unnest(regexp_extract_all(body, {_sql_text(_ENTRY)}, 1)) AS c,
                       unnest(regexp_extract_all(body, {_sql_text(_ENTRY)}, 2)) AS l FROM blocks),
comments AS (SELECT doc_id, unnest(regexp_extract_all(text, '(?s)/\\*.*?\\*/', 0)) AS cm FROM docs),
from_comments AS (
  SELECT doc_id, regexp_extract(cm, '(?s)^/\\*\\s*(\\$?[A-Za-z_][A-Za-z0-9_]*)', 1) AS name,
         unnest(regexp_extract_all(cm, {_sql_text(_COMMENT_LINE)}, 1)) AS c,
         unnest(regexp_extract_all(cm, {_sql_text(_COMMENT_LINE)}, 2)) AS l
  FROM comments),
raw AS (SELECT * FROM from_blocks UNION ALL SELECT * FROM from_comments WHERE name <> '' AND c IS NOT NULL)
SELECT doc_id, lower(regexp_replace(name, '^\\$', '')) AS list_name,
       {_strip(_unquote('c'))} AS code,
       regexp_replace({_unquote('l')}, '^[ \\t]+|[ \\t]+$', '', 'g') AS label
FROM raw
"""

DATED_ENTRIES = f"""
entries AS ({EXTRACT_CODE_LABELS}),
dated AS (SELECT e.*, c.issued FROM entries e JOIN label_catalogs c USING (doc_id))
"""

CURRENT_CODE_LABELS = f"""
WITH {DATED_ENTRIES.strip()},
best AS (SELECT list_name, code, max({{'issued': issued, 'label': label}}) AS v FROM dated GROUP BY list_name, code),
list_latest AS (SELECT list_name, max(issued) AS li FROM dated GROUP BY list_name)
SELECT b.list_name, b.code, b.v.label AS label, b.v.issued AS issued, b.v.issued < l.li AS retired
FROM best b JOIN list_latest l USING (list_name)
"""

LABEL_CHANGES_BETWEEN_ISSUES = f"""
WITH {DATED_ENTRIES.strip()},
issues AS (SELECT DISTINCT list_name, issued FROM dated),
pairs AS (SELECT list_name, issued, lag(issued) OVER (PARTITION BY list_name ORDER BY issued) AS prev FROM issues),
labels AS (SELECT list_name, issued, code, max(label) AS label FROM dated GROUP BY ALL),
newer AS (SELECT p.list_name, p.issued, l.code, l.label FROM pairs p
          JOIN labels l ON l.list_name = p.list_name AND l.issued = p.issued WHERE p.prev IS NOT NULL),
older AS (SELECT p.list_name, p.issued, l.code, l.label FROM pairs p
          JOIN labels l ON l.list_name = p.list_name AND l.issued = p.prev WHERE p.prev IS NOT NULL)
SELECT list_name, code, issued, change, old_label, new_label FROM (
  SELECT coalesce(n.list_name, o.list_name) AS list_name, coalesce(n.code, o.code) AS code,
         coalesce(n.issued, o.issued) AS issued,
         CASE WHEN o.label IS NULL THEN 'added' WHEN n.label IS NULL THEN 'removed'
              WHEN o.label <> n.label THEN 'relabelled' END AS change,
         o.label AS old_label, n.label AS new_label
  FROM newer n FULL JOIN older o ON n.list_name = o.list_name AND n.issued = o.issued AND n.code = o.code)
WHERE change IS NOT NULL
"""


VISA_CLASS_PURPOSE_CONSISTENCY = """
SELECT visatype, count(*) AS records,
       CAST(max(expected) AS INTEGER) AS expected_purpose,
       list_sort(list(DISTINCT purpose) FILTER (WHERE purpose IS NOT NULL)) AS purposes,
       count(*) FILTER (WHERE expected IS NOT NULL AND purpose IS DISTINCT FROM expected) AS mismatched
FROM (SELECT visatype, TRY_CAST(trunc(i94visa) AS INTEGER) AS purpose,
             CASE left(visatype, 1) WHEN 'K' THEN 1 WHEN 'P' THEN 2 WHEN 'S' THEN 3 END AS expected
      FROM arrivals)
GROUP BY visatype
"""


# The stored warehouse's data dictionary: table, column and Spark type, in
# each table's defined column order.
WAREHOUSE_COLUMN_TYPES = (
    ("fact_immigration", (
        ("year", "int"), ("month", "int"), ("ctry_of_res_code", "int"), ("port_code", "string"),
        ("mode_code", "int"), ("dest_state_code", "string"), ("age", "int"), ("visa_code", "int"),
        ("dob", "int"), ("gender", "string"), ("airline", "string"), ("visa_type", "string"),
        ("arrvl_dt", "date"), ("depart_dt", "date"))),
    ("dim_date", (
        ("arrvl_dt", "date"), ("year", "int"), ("month", "int"), ("week_of_year", "int"),
        ("day_of_year", "int"), ("day_of_month", "int"), ("day_of_week", "int"), ("quarter", "int"))),
    ("dim_demographics", (
        ("state_code", "string"), ("medn_age", "float"), ("male_pop", "int"), ("female_pop", "int"),
        ("total_pop", "int"), ("vet_cnt", "int"), ("foreign_born", "int"), ("avg_hsehld_size", "float"))),
    ("dim_country", (("country_code", "int"), ("country_name", "string"))),
    ("dim_port", (("port_code", "string"), ("port_name", "string"))),
    ("dim_mode", (("mode_code", "int"), ("mode_name", "string"))),
    ("dim_state", (("state_code", "string"), ("state_name", "string"))),
    ("dim_visa", (("visa_code", "int"), ("visa_name", "string"))),
)

DESCRIBE_WAREHOUSE_SCHEMA = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', {i + 1}, '{c}', '{ty}', true)" for t, cols in WAREHOUSE_COLUMN_TYPES for i, (c, ty) in enumerate(cols)
) + ") AS d(table_name, position, column_name, data_type, nullable)"


MISSING_ARRIVAL_DAYS = with_star("""
, days AS (SELECT DISTINCT arrvl_dt FROM fact WHERE arrvl_dt IS NOT NULL),
span AS (SELECT CAST(unnest(generate_series(min(arrvl_dt), max(arrvl_dt), INTERVAL 1 DAY)) AS DATE) AS d FROM days)
SELECT d AS missing_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM span WHERE d NOT IN (SELECT arrvl_dt FROM days)
""").replace("\n, days AS", ",\ndays AS")


PORT_SKEW_REPORT = with_star("""
, pairs AS (
  SELECT year, month, 'port' AS dimension, port_code AS value FROM fact
  UNION ALL SELECT year, month, 'airline', airline FROM fact
  UNION ALL SELECT year, month, 'state', dest_state_code FROM fact),
counts AS (SELECT year, month, dimension, value, count(*) AS rows FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, CAST(sum(rows) OVER (PARTITION BY year, month, dimension) AS BIGINT) AS month_rows,
         row_number() OVER (PARTITION BY year, month, dimension ORDER BY rows DESC, value ASC NULLS FIRST) AS rk
  FROM counts)
SELECT year, month, dimension, value AS top_value, rows AS top_rows, month_rows,
       rows / month_rows AS top_share
FROM ranked WHERE rk = 1
""").replace("\n, pairs AS", ",\npairs AS")


STAY_OUTLIERS_BY_VISA_TYPE = f"""
SELECT visatype, count(*) AS records,
       count(*) FILTER (WHERE a IS NOT NULL AND d IS NOT NULL) AS dated,
       count(*) FILTER (WHERE a IS NOT NULL AND d IS NOT NULL AND d < a) AS departed_before_arrival,
       count(*) FILTER (WHERE d IS NOT NULL AND u IS NOT NULL) AS checkable,
       count(*) FILTER (WHERE d IS NOT NULL AND u IS NOT NULL AND d - u > 365) AS over_a_year_late
FROM (SELECT visatype, {_sas('arrdate')} AS a, {_sas('depdate')} AS d, {_mdy('dtaddto')} AS u FROM arrivals)
GROUP BY visatype
"""


# Job name -> reference statement, for every job whose result SQL can state.
REFERENCE_SQL = {
    "publish_checked_deliveries": PUBLISH_CHECKED_DELIVERIES,
    "stay_survival_by_visa_type": STAY_SURVIVAL_BY_VISA_TYPE,
    "publish_anonymous_fact": PUBLISH_ANONYMOUS_FACT,
    "coding_changes_by_month": CODING_CHANGES_BY_MONTH,
    "build_fact_immigration": BUILD_FACT_IMMIGRATION,
    "build_dim_date": BUILD_DIM_DATE,
    "build_dim_demographics": BUILD_DIM_DEMOGRAPHICS,
    "build_dim_country": BUILD_DIM_COUNTRY,
    "build_dim_port": BUILD_DIM_PORT,
    "build_dim_mode": BUILD_DIM_MODE,
    "build_dim_state": BUILD_DIM_STATE,
    "build_dim_visa": BUILD_DIM_VISA,
    "build_warehouse": WAREHOUSE_ROW_COUNTS,
    "resume_warehouse_build": WAREHOUSE_ROW_COUNTS,
    "run_quality_checks": QUALITY_CHECK_RESULTS,
    "count_arrival_records": COUNT_ARRIVAL_RECORDS,
    "preview_fact_rows": PREVIEW_FACT_ROWS,
    "monthly_arrivals_by_country": MONTHLY_ARRIVALS_BY_COUNTRY,
    "top_ports_by_month": TOP_PORTS_BY_MONTH,
    "arrivals_rollup_visa_mode": ARRIVALS_ROLLUP_VISA_MODE,
    "stay_length_by_country": STAY_LENGTH_BY_COUNTRY,
    "missing_departure_share_by_visa_type": MISSING_DEPARTURE_SHARE_BY_VISA_TYPE,
    "age_bands_by_gender": AGE_BANDS_BY_GENDER,
    "arrivals_per_capita_by_state": ARRIVALS_PER_CAPITA_BY_STATE,
    "state_arrivals_vs_population": STATE_ARRIVALS_VS_POPULATION,
    "weekday_arrival_profile": WEEKDAY_ARRIVAL_PROFILE,
    "daily_arrivals_moving_average": DAILY_ARRIVALS_MOVING_AVERAGE,
    "port_month_over_month_change": PORT_MONTH_OVER_MONTH_CHANGE,
    "airline_share_by_port": AIRLINE_SHARE_BY_PORT,
    "peak_day_per_port": PEAK_DAY_PER_PORT,
    "port_state_flows": PORT_STATE_FLOWS,
    "state_arrivals_by_mode_pivot": STATE_ARRIVALS_BY_MODE_PIVOT,
    "monthly_arrivals_by_purpose_pivot": MONTHLY_ARRIVALS_BY_PURPOSE_PIVOT,
    "late_delivery_summary": LATE_DELIVERY_SUMMARY,
    "age_birth_year_mismatch": AGE_BIRTH_YEAR_MISMATCH,
    "monthly_new_vs_returning_travellers": MONTHLY_NEW_VS_RETURNING_TRAVELLERS,
    "merge_arrival_corrections": MERGE_ARRIVAL_CORRECTIONS,
    "overstays_by_visa_type": OVERSTAYS_BY_VISA_TYPE,
    "repeated_admission_numbers": REPEATED_ADMISSION_NUMBERS,
    "exact_duplicate_arrival_rows": EXACT_DUPLICATE_ARRIVAL_ROWS,
    "build_dim_calendar_full": BUILD_DIM_CALENDAR_FULL,
    "classify_country_codes": CLASSIFY_COUNTRY_CODES,
    "classify_port_codes": CLASSIFY_PORT_CODES,
    "conform_state_codes": CONFORM_STATE_CODES,
    "unmatched_code_counts": UNMATCHED_CODE_COUNTS,
    "unmatched_code_values": UNMATCHED_CODE_VALUES,
    "label_shared_by_codes": LABEL_SHARED_BY_CODES,
    "join_country_names": JOIN_COUNTRY_NAMES,
    "decode_star": DECODE_STAR,
    "correlate_arrivals_with_demographics": CORRELATE_ARRIVALS_WITH_DEMOGRAPHICS,
    "reconcile_fact_counts": RECONCILE_FACT_COUNTS,
    "quarantine_rejected_arrivals": QUARANTINE_REJECTED_ARRIVALS,
    "validate_arrival_records": VALIDATE_ARRIVAL_RECORDS,
    "profile_arrival_nulls": PROFILE_ARRIVAL_NULLS,
    "value_frequencies": VALUE_FREQUENCIES,
    "daily_port_dashboard": DAILY_PORT_DASHBOARD,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "load_city_demographics_typed": LOAD_CITY_DEMOGRAPHICS_TYPED,
    "compact_fact_partitions": BUILD_FACT_IMMIGRATION,
    "refresh_arrival_months": BUILD_FACT_IMMIGRATION,
    "stream_fact_ingest": BUILD_FACT_IMMIGRATION,
    "stream_port_daily_counts": PORT_DAILY_COUNTS,
    "stream_delivery_quality_monitor": DELIVERY_QUALITY,
    "stream_current_records_upsert": MERGE_ARRIVAL_CORRECTIONS,
    "extract_code_labels": EXTRACT_CODE_LABELS,
    "current_code_labels": CURRENT_CODE_LABELS,
    "label_changes_between_issues": LABEL_CHANGES_BETWEEN_ISSUES,
    "visa_class_purpose_consistency": VISA_CLASS_PURPOSE_CONSISTENCY,
    "describe_warehouse_schema": DESCRIBE_WAREHOUSE_SCHEMA,
    "missing_arrival_days": MISSING_ARRIVAL_DAYS,
    "port_skew_report": PORT_SKEW_REPORT,
    "stay_outliers_by_visa_type": STAY_OUTLIERS_BY_VISA_TYPE,
    "build_clean_fact": BUILD_CLEAN_FACT,
    "build_arrival_history": BUILD_ARRIVAL_HISTORY,
    "travellers_present_by_day": TRAVELLERS_PRESENT_BY_DAY,
    "build_traveller_trips": BUILD_TRAVELLER_TRIPS,
}
