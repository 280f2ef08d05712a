"""DuckDB statements of what the queries return, used as an independent check.

Each constant is one SQL statement over views named after the tables
(``incident_raw``, ``incident_delta``, ``user_directory``).  They are written
from the query definitions, separately from the Spark code, and the test suite
compares every query's rows with its statement's rows.  Shared pieces (the two
cleaning presets, exact rounding) are composed from the builders below.
"""

from __future__ import annotations

from cohortlens.functions.times import EXPORT_LAYOUTS, SQL_OPENED_LAYOUTS, SQL_RESOLVED_LAYOUTS, Layout
from cohortlens.functions.vocab import (
    ASCII_LOWER,
    ASCII_UPPER,
    EXPORT_NULL_TOKENS,
    PRIORITY_ALIASES,
    RAW_COLUMNS,
    SLA_FLAG_ALIASES,
    SQL_RESOLVED_NULL_TOKENS,
    STATE_ALIASES,
    TICKET_TEXT_COLUMNS,
    unicode_whitespace,
)

SPACE_CLASS = r"[ \t\n\x0B\f\r]"
INT_RX = rf"^{SPACE_CLASS}*([+-]?[0-9]+)"
REAL_RX = rf"^{SPACE_CLASS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
WHOLE_RX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _ws() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in unicode_whitespace()) + ")"


def blank(c: str) -> str:
    return f"(trim(coalesce({c}, '')) = '')"


def upper(c: str) -> str:
    return f"translate({c}, '{ASCII_LOWER}', '{ASCII_UPPER}')"


def lower(c: str) -> str:
    return f"translate({c}, '{ASCII_UPPER}', '{ASCII_LOWER}')"


def case_map(key: str, mapping: dict[str, str], default: str | None) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"(CASE {key} {whens} ELSE {_q(default) if default is not None else 'NULL'} END)"


def lead_int(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract({c}, {_q(INT_RX)}, 1) AS INTEGER), 0) END)"


def lead_real(c: str) -> str:
    return f"coalesce(TRY_CAST(regexp_extract({c}, {_q(REAL_RX)}, 1) AS DOUBLE), 0.0)"


def wide(x: str) -> str:
    return f"CAST({x} AS HUGEINT)"


def round_ratio(num: str, den: str, digits: int = 1, factor: int = 1, mode: str = "half_up") -> str:
    """factor*num/den rounded to ``digits`` decimals on the exact value, as DOUBLE."""
    scale = 10**digits
    n = f"({wide(num)} * {factor * scale})"
    d = wide(den)
    if mode == "half_up":
        q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    else:
        q0 = f"(abs({n}) // {d})"
        r2 = f"(2 * (abs({n}) - {q0} * {d}))"
        q = f"({q0} + CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * {q} AS DOUBLE) / {float(scale)} END)"


def units(x: str) -> str:
    """Exact micro-units of a double's decimal value."""
    return f"CAST(CAST({x} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def tenths(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,1)) * 10 AS HUGEINT)"


def mean_rounded(u: str, n: str, mode: str = "half_up") -> str:
    return round_ratio(u, f"({wide(n)} * 1000000)", 1, 1, mode)


def round_value(x: str, mode: str = "half_up") -> str:
    return round_ratio(units(x), "1000000", 1, 1, mode)


def mean_tenths(x: str) -> str:
    return f"(CAST(sum({tenths(x)}) AS DOUBLE) / (count({x}) * 10.0::DOUBLE))"


def _layout(c: str, lay: Layout) -> str:
    rx = _q(lay.capture_pattern.replace(r"\z", "$"))

    def part(f: str) -> str:
        if f not in lay.fields:
            return "0"
        g = lay.fields.index(f) + 1
        return f"coalesce(TRY_CAST(regexp_extract({c}, {rx}, {g}) AS INTEGER), 0)"

    y, mo, d, h, mi, s = (part(f) for f in ("y", "M", "d", "H", "m", "s"))
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {mo}, {d}, {h}, {mi}, {s})"
    return f"(CASE WHEN regexp_matches({c}, {rx}) AND {h} < 24 AND {mi} < 60 AND {s} < 60 THEN TRY_CAST({text} AS TIMESTAMP) END)"


def parse_first(c: str, layouts) -> str:
    return "coalesce(" + ", ".join(_layout(c, lay) for lay in layouts) + ")"


def _keep_first(source: str, where: str = "TRUE", order: str = "ingest_seq") -> str:
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {order}) AS _rn "
        f"FROM {source} WHERE {where}) WHERE _rn = 1)"
    )


RAW_LIST = ", ".join(RAW_COLUMNS)


def sql_clean_ctes(kept_source: str) -> str:
    """CTEs ``sql_base`` and ``clean_sql``: SQL-preset cleaning of one-per-id rows."""
    present = f"(trim(coalesce(resolved_at, '')) NOT IN {_in(SQL_RESOLVED_NULL_TOKENS)})"
    elapsed = round_ratio("date_diff('second', opened_at, resolved_at)", "3600", 2, 1, "half_up")
    return f"""
sql_base AS (
  SELECT incident_id, number, user_id, cohort_month,
    {lead_int('months_since_onboard')} AS months_since_onboard,
    {parse_first('opened_at', SQL_OPENED_LAYOUTS)} AS opened_at,
    CASE WHEN {present} THEN {parse_first('resolved_at', SQL_RESOLVED_LAYOUTS)} END AS resolved_at,
    {case_map(upper("trim(coalesce(priority, ''))"), PRIORITY_ALIASES, 'Unknown')} AS priority,
    {case_map(lower("trim(coalesce(state, ''))"), STATE_ALIASES, 'Unknown')} AS state,
    {upper("trim(coalesce(category, 'Unknown'))")} AS category,
    trim(coalesce(assignment_group, 'Unknown')) AS assignment_group,
    trim(coalesce(location, 'Unknown')) AS location,
    CASE WHEN {blank('resolution_hrs')} THEN NULL ELSE {lead_real('resolution_hrs')} END AS resolution_hrs,
    {case_map(upper("trim(coalesce(sla_breached, ''))"), SLA_FLAG_ALIASES, None)} AS sla_breached,
    CASE WHEN {blank('reopen_count')} THEN 0 ELSE {lead_int('reopen_count')} END AS reopen_count,
    {present} AS _present
  FROM {kept_source}
),
clean_sql AS (
  SELECT * EXCLUDE (_present),
    strftime(opened_at, '%Y-%m') AS incident_month,
    strftime(opened_at, '%Y') AS incident_year,
    strftime(opened_at, '%m') AS incident_month_num,
    CASE WHEN opened_at IS NOT NULL AND _present THEN {elapsed} ELSE resolution_hrs END AS calc_resolution_hrs
  FROM sql_base
)"""


KEPT_CTE = "kept AS " + _keep_first("incident_raw", "NOT " + blank("incident_id"))
SQL_CLEAN = f"WITH {KEPT_CTE},{sql_clean_ctes('kept')}"


def _export_ctes() -> str:
    ws = _ws()
    stripped = ", ".join(
        f"CASE WHEN trim({c}, {ws}) IN {_in(EXPORT_NULL_TOKENS)} THEN NULL ELSE trim({c}, {ws}) END AS {c}"
        for c in TICKET_TEXT_COLUMNS
    )
    whole = "(CASE WHEN regexp_matches(months_since_onboard, {rx}) THEN TRY_CAST(trunc(TRY_CAST(months_since_onboard AS DOUBLE)) AS INTEGER) END)".format(
        rx=_q(WHOLE_RX)
    )
    elapsed = round_ratio("date_diff('second', opened_at, resolved_at)", "3600", 2, 1, "half_even")
    return f"""
text0 AS (SELECT ingest_seq, {stripped} FROM incident_raw),
text_export AS {_keep_first('text0')},
export_base AS (
  SELECT ingest_seq, incident_id, number, user_id, cohort_month,
    coalesce({whole}, 0) AS months_since_onboard,
    {parse_first('opened_at', EXPORT_LAYOUTS)} AS opened_at,
    {parse_first('resolved_at', EXPORT_LAYOUTS)} AS resolved_at,
    {case_map(upper("trim(coalesce(priority, ''))"), PRIORITY_ALIASES, 'Unknown')} AS priority,
    {case_map(lower("trim(coalesce(state, ''))"), STATE_ALIASES, 'Unknown')} AS state,
    category, assignment_group, location, resolution_hrs,
    {case_map(upper("trim(coalesce(sla_breached, ''))"), SLA_FLAG_ALIASES, None)} AS sla_breached,
    reopen_count, short_description, close_notes
  FROM text_export
),
clean_export AS (
  SELECT *, strftime(opened_at, '%Y-%m') AS incident_month,
    CASE WHEN opened_at IS NOT NULL AND resolved_at IS NOT NULL THEN {elapsed} END AS resolution_hrs_calc
  FROM export_base
)"""


EXPORT_CLEAN = f"WITH {_export_ctes()}"

# ---- derived result CTEs (export preset) ----------------------------------

_LONG_EXPORT = f"""
lx_t AS (SELECT * FROM clean_export WHERE cohort_month IS NOT NULL),
lx_sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM lx_t GROUP BY 1),
lx_act AS (SELECT cohort_month, months_since_onboard, count(DISTINCT user_id) AS active_users FROM lx_t
           WHERE months_since_onboard BETWEEN 0 AND 11 GROUP BY 1, 2),
long_export AS (
  SELECT a.cohort_month, a.months_since_onboard, a.active_users, s.cohort_size,
    {round_ratio('a.active_users', 's.cohort_size', 1, 100, 'half_even')} AS retention_pct
  FROM lx_act a JOIN lx_sizes s ON a.cohort_month = s.cohort_month
)"""

_M_COLS = ", ".join(f"max(CASE WHEN months_since_onboard = {a} THEN retention_pct END) AS M{a}" for a in range(12))
_WIDE = f"""
wide AS (
  SELECT cohort_month, {_M_COLS}, max(cohort_size) AS cohort_size
  FROM long_export GROUP BY cohort_month HAVING count(retention_pct) > 0
)"""

_DROPS = """
drops AS (
  SELECT cohort_month, M0, M6, CAST(CAST(M0 AS DECIMAL(10,1)) - CAST(M6 AS DECIMAL(10,1)) AS DOUBLE) AS drop_pp
  FROM wide WHERE M0 IS NOT NULL AND M6 IS NOT NULL
)"""

_TREND = f"""
tr_m AS (
  SELECT incident_month, count(incident_id) AS total_incidents, count(DISTINCT user_id) AS active_users,
    count(*) FILTER (WHERE sla_breached = 'Yes') AS sla_breached_count,
    sum({units('resolution_hrs_calc')}) AS u, count(resolution_hrs_calc) AS n
  FROM clean_export WHERE incident_month IS NOT NULL GROUP BY 1
),
tr_m2 AS (
  SELECT *, {mean_rounded('u', 'n', 'half_even')} AS avg_resolution_hrs,
    {round_ratio('sla_breached_count', 'total_incidents', 1, 100, 'half_even')} AS breach_rate_pct,
    lag(total_incidents) OVER (ORDER BY incident_month) AS prev_total
  FROM tr_m
),
tr_m3 AS (
  SELECT *, sum({tenths('breach_rate_pct')}) OVER w3 AS s3, count(breach_rate_pct) OVER w3 AS c3
  FROM tr_m2 WINDOW w3 AS (ORDER BY incident_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
trend AS (
  SELECT incident_month, total_incidents, active_users, sla_breached_count, avg_resolution_hrs, breach_rate_pct,
    {round_ratio('total_incidents - prev_total', 'prev_total', 1, 100, 'half_even')} AS mom_incident_change_pct,
    {round_ratio('s3', 'c3 * 10', 1, 1, 'half_even')} AS rolling_3m_breach_pct
  FROM tr_m3
)"""

_QUALITY_EXPORT = f"""
quality AS (
  SELECT cohort_month, count(incident_id) AS total_resolved,
    {mean_rounded(f"sum({units('resolution_hrs_calc')})", 'count(resolution_hrs_calc)', 'half_even')} AS avg_hrs,
    {round_value('min(resolution_hrs_calc)', 'half_even')} AS min_hrs,
    {round_value('max(resolution_hrs_calc)', 'half_even')} AS max_hrs,
    count(*) FILTER (WHERE sla_breached = 'Yes') AS sla_breaches,
    {round_ratio("count(*) FILTER (WHERE sla_breached = 'Yes')", 'count(incident_id)', 1, 100, 'half_even')} AS breach_rate_pct
  FROM clean_export
  WHERE state IN ('Resolved', 'Closed') AND resolution_hrs_calc IS NOT NULL AND cohort_month IS NOT NULL
  GROUP BY 1
)"""

EXPORT_ALL = f"{EXPORT_CLEAN},{_LONG_EXPORT},{_WIDE},{_DROPS},{_TREND},{_QUALITY_EXPORT}"

# ---- derived result CTEs (SQL preset) -------------------------------------

_VOLUME = f"""
mv AS (
  SELECT incident_month, count(*) AS total_incidents, count(DISTINCT user_id) AS active_users,
    count(*) FILTER (WHERE sla_breached = 'Yes') AS sla_breached_count,
    {mean_rounded(f"sum({units('calc_resolution_hrs')})", 'count(calc_resolution_hrs)')} AS avg_resolution_hrs
  FROM clean_sql WHERE incident_month IS NOT NULL GROUP BY 1
),
mv2 AS (
  SELECT *, lag(total_incidents) OVER (ORDER BY incident_month) AS prev_total,
    lag(avg_resolution_hrs) OVER (ORDER BY incident_month) AS prev_avg
  FROM mv
),
volume AS (
  SELECT incident_month, total_incidents, active_users, sla_breached_count, avg_resolution_hrs,
    {round_ratio('total_incidents - prev_total', 'prev_total', 1, 100)} AS mom_change_pct,
    CAST(CAST(avg_resolution_hrs AS DECIMAL(38,1)) - CAST(prev_avg AS DECIMAL(38,1)) AS DOUBLE) AS resolution_hrs_delta
  FROM mv2
)"""

_ROLLING = f"""
rb AS (
  SELECT incident_month, count(*) AS total, count(*) FILTER (WHERE sla_breached = 'Yes') AS breached
  FROM clean_sql WHERE incident_month IS NOT NULL GROUP BY 1
),
rolling AS (
  SELECT incident_month, total, breached,
    {round_ratio('breached', 'total', 1, 100)} AS breach_rate_pct,
    floor(avg(100.0::DOUBLE * breached / total) OVER (ORDER BY incident_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 10 + 0.5 + 1e-9) / 10 AS rolling_3m_breach_pct
  FROM rb
)"""


def _retention_sql(source: str, keys: list[str], mode: str = "half_up") -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM s.{c}" for c in keys)
    sel = ", ".join(f"a.{c}" for c in keys)
    n = len(keys)
    return f"""
rt_t AS (SELECT * FROM {source} WHERE cohort_month IS NOT NULL),
rt_sizes AS (SELECT {k}, count(DISTINCT user_id) AS cohort_size FROM rt_t GROUP BY {k}),
rt_act AS (SELECT {k}, months_since_onboard, count(DISTINCT user_id) AS active_users FROM rt_t
           WHERE months_since_onboard BETWEEN 0 AND 11 GROUP BY {k}, months_since_onboard),
cells AS (
  SELECT {sel}, a.months_since_onboard, s.cohort_size, a.active_users,
    {round_ratio('a.active_users', 's.cohort_size', 1, 100, mode)} AS retention_pct
  FROM rt_act a JOIN rt_sizes s ON {on}
)""" if n else ""


_CURRENT_DIRECTORY = """
dir_ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS _rn FROM user_directory),
dir_versions AS (SELECT user_id, count(DISTINCT updated_at) AS versions FROM user_directory GROUP BY 1),
dir_current AS (
  SELECT r.user_id, r.user_name, r.email, r.department, r.location, r.onboarded_at, r.is_active, r.updated_at, v.versions
  FROM dir_ranked r JOIN dir_versions v ON r.user_id = v.user_id WHERE r._rn = 1
)"""

# ---- the statements -------------------------------------------------------

DEDUP_KEEP_FIRST_SQL = f"WITH {KEPT_CTE} SELECT {RAW_LIST} FROM kept"
CLEAN_INCIDENTS_SQL_SQL = f"{SQL_CLEAN} SELECT * FROM clean_sql"
CLEAN_LABELS_SQL_SQL = (
    f"{SQL_CLEAN} SELECT incident_id, priority, state, sla_breached, category, assignment_group, location FROM clean_sql"
)
CLEAN_NUMBERS_SQL_SQL = f"{SQL_CLEAN} SELECT incident_id, months_since_onboard, resolution_hrs, reopen_count FROM clean_sql"
CLEAN_TIMES_SQL_SQL = (
    f"{SQL_CLEAN} SELECT incident_id, opened_at, resolved_at, incident_month, incident_year, incident_month_num, "
    "calc_resolution_hrs FROM clean_sql"
)
VERIFY_CLEAN_SQL = (
    f"{SQL_CLEAN} SELECT count(*) AS clean_rows, count(DISTINCT user_id) AS unique_users, "
    "count(DISTINCT cohort_month) AS cohorts, min(opened_at) AS earliest, max(opened_at) AS latest FROM clean_sql"
)
CLEAN_TEXT_EXPORT_SQL = f"{EXPORT_CLEAN} SELECT {RAW_LIST} FROM text_export"
PARSE_TIMES_EXPORT_SQL = (
    f"{EXPORT_CLEAN} SELECT incident_id, opened_at, resolved_at, incident_month, months_since_onboard, "
    "resolution_hrs_calc FROM clean_export"
)
CLEAN_INCIDENTS_EXPORT_SQL = f"{EXPORT_CLEAN} SELECT * FROM clean_export"

PROFILE_DUPLICATES_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT incident_id) AS unique_incident_ids, "
    "count(*) - count(DISTINCT incident_id) AS duplicates FROM incident_raw"
)
PROFILE_BLANKS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {blank(c)}) AS null_{c}"
    for c in ("user_id", "cohort_month", "opened_at", "resolved_at", "priority", "state", "resolution_hrs")
) + " FROM incident_raw"
PROFILE_PRIORITY_VALUES_SQL = "SELECT priority, count(*) AS cnt FROM incident_raw GROUP BY priority"
PROFILE_STATE_VALUES_SQL = "SELECT state, count(*) AS cnt FROM incident_raw GROUP BY state"
PROFILE_COHORTS_SQL = (
    "SELECT cohort_month, count(DISTINCT user_id) AS users, count(*) AS incidents FROM incident_raw GROUP BY cohort_month"
)
PROFILE_MISSING_RESOLUTION_SQL = (
    f"SELECT count(*) FILTER (WHERE {lower('trim(state)')} IN ('resolved', 'closed') "
    f"AND trim(coalesce(resolved_at, '')) IN {_in(SQL_RESOLVED_NULL_TOKENS)}) AS resolved_missing_date FROM incident_raw"
)


def _shape_case(c: str) -> str:
    from cohortlens.operators.profiling import TIME_SHAPES

    whens = " ".join(f"WHEN regexp_matches({c}, {_q(p.replace(chr(92) + 'z', '$'))}) THEN {_q(n)}" for n, p in TIME_SHAPES)
    return f"CASE WHEN {c} IS NULL OR trim({c}, {_ws()}) = '' THEN 'blank' {whens} ELSE 'other' END"


TIME_LAYOUT_PROFILE_SQL = (
    f"SELECT column_name, layout, count(*) AS rows FROM ("
    f"SELECT 'opened_at' AS column_name, {_shape_case('opened_at')} AS layout FROM incident_raw "
    f"UNION ALL SELECT 'resolved_at', {_shape_case('resolved_at')} FROM incident_raw) GROUP BY 1, 2"
)


def _differs(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN {_q(c)} END"


_OTHERS = sorted(c for c in TICKET_TEXT_COLUMNS if c != "incident_id")
DUPLICATE_CONFLICTS_SQL = (
    "SELECT incident_id, count(*) AS copies, "
    f"list_sort(list_filter([{', '.join(_differs(c) for c in _OTHERS)}], lambda x: x IS NOT NULL)) AS differing_columns "
    f"FROM incident_raw WHERE NOT {blank('incident_id')} GROUP BY incident_id HAVING count(*) > 1"
)

COHORT_AGE_CONSISTENCY_AUDIT_SQL = f"""{SQL_CLEAN}
SELECT cohort_month, count(*) AS checked,
  count(*) FILTER (WHERE months_since_onboard <> 12 * (year(opened_at) - CAST(substr(cohort_month, 1, 4) AS INTEGER))
                   + (month(opened_at) - CAST(substr(cohort_month, 6, 2) AS INTEGER))) AS mismatched
FROM clean_sql
WHERE opened_at IS NOT NULL AND months_since_onboard IS NOT NULL AND regexp_matches(cohort_month, '^[0-9]{{4}}-(0[1-9]|1[0-2])$')
GROUP BY cohort_month"""

COHORT_DIRECTORY_AUDIT_SQL = f"""{SQL_CLEAN},{_CURRENT_DIRECTORY},
callers AS (SELECT user_id, count(DISTINCT cohort_month) AS ticket_cohorts, min(cohort_month) AS c1
            FROM clean_sql WHERE user_id IS NOT NULL GROUP BY 1)
SELECT c.user_id, c.ticket_cohorts, strftime(d.onboarded_at, '%Y-%m') AS directory_month,
  CASE WHEN d.user_id IS NULL THEN 'missing'
       WHEN c.ticket_cohorts <> 1 THEN 'conflict'
       WHEN d.onboarded_at IS NULL OR c.c1 <> strftime(d.onboarded_at, '%Y-%m') THEN 'mismatch'
       ELSE 'ok' END AS status
FROM callers c LEFT JOIN dir_current d ON c.user_id = d.user_id"""

COHORT_SIZES_SQL = f"{SQL_CLEAN} SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM clean_sql GROUP BY 1"

RETENTION_LONG_SQL = f"""{SQL_CLEAN},{_retention_sql('clean_sql', ['cohort_month'])}
SELECT cohort_month, cohort_size, months_since_onboard AS month_number, active_users, retention_pct FROM cells"""

RETENTION_LONG_EXPORT_SQL = f"{EXPORT_ALL} SELECT * FROM long_export"
RETENTION_WIDE_SQL = f"{EXPORT_ALL} SELECT * FROM wide"
RETENTION_DROP_POINTS_SQL = f"{EXPORT_ALL} SELECT * FROM drops"

RETENTION_M0_VS_M6_SQL = f"""{SQL_CLEAN},
p AS (SELECT cohort_month,
        count(DISTINCT CASE WHEN months_since_onboard = 0 THEN user_id END) AS m0_users,
        count(DISTINCT CASE WHEN months_since_onboard = 6 THEN user_id END) AS m6_users
      FROM clean_sql GROUP BY 1)
SELECT cohort_month, m0_users, m6_users, {round_ratio('m6_users', 'm0_users', 1, 100)} AS retention_at_m6_pct,
  m0_users - m6_users AS users_lost_by_m6
FROM p WHERE m0_users > 0"""

TOP_USERS_PER_COHORT_SQL = f"""{SQL_CLEAN}
SELECT cohort_month, user_id, incident_count, rank_in_cohort FROM (
  SELECT cohort_month, user_id, count(*) AS incident_count,
    rank() OVER (PARTITION BY cohort_month ORDER BY count(*) DESC) AS rank_in_cohort
  FROM clean_sql GROUP BY 1, 2) WHERE rank_in_cohort <= 3"""

_UNPIVOT = "(UNPIVOT wide ON " + ", ".join(f"M{a}" for a in range(12)) + " INTO NAME k VALUE v)"
MEAN_RETENTION_CURVE_SQL = (
    f"{EXPORT_ALL} SELECT CAST(substr(k, 2) AS INTEGER) AS month_number, count(v) AS cohorts, "
    f"{mean_tenths('v')} AS mean_retention_pct FROM {_UNPIVOT} WHERE v IS NOT NULL GROUP BY 1"
)

RETENTION_BY_CATEGORY_SQL = f"""{SQL_CLEAN},{_retention_sql('clean_sql', ['category', 'cohort_month'])}
SELECT category, cohort_month, months_since_onboard AS month_number, cohort_size, active_users, retention_pct FROM cells"""

RETENTION_BY_DEPARTMENT_SQL = f"""{SQL_CLEAN},{_CURRENT_DIRECTORY},
with_dept AS (SELECT c.*, d.department FROM clean_sql c LEFT JOIN dir_current d ON c.user_id = d.user_id),
{_retention_sql('with_dept', ['department', 'cohort_month'])[1:]}
SELECT department, cohort_month, months_since_onboard AS month_number, cohort_size, active_users, retention_pct FROM cells"""

RETENTION_BY_LOCATION_SQL = f"""{SQL_CLEAN},{_CURRENT_DIRECTORY},
with_site AS (SELECT c.*, d.location AS home_location FROM clean_sql c LEFT JOIN dir_current d ON c.user_id = d.user_id),
{_retention_sql('with_site', ['home_location', 'cohort_month'])[1:]}
SELECT home_location, cohort_month, months_since_onboard AS month_number, cohort_size, active_users, retention_pct FROM cells"""

MONTHLY_VOLUME_CHANGE_SQL = f"{SQL_CLEAN},{_VOLUME} SELECT * FROM volume"
ROLLING_BREACH_RATE_SQL = f"{SQL_CLEAN},{_ROLLING} SELECT * FROM rolling"
MONTHLY_TREND_SQL = f"{EXPORT_ALL} SELECT * FROM trend"
RECENT_MONTHS_SQL = (
    f"{EXPORT_ALL} SELECT * FROM (SELECT incident_month, total_incidents, breach_rate_pct, avg_resolution_hrs "
    "FROM trend ORDER BY incident_month DESC LIMIT 6) ORDER BY incident_month"
)

_PRIOR = "strftime(CAST(t.incident_month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')"
YOY_CHANGE_SQL = f"""{EXPORT_ALL}
SELECT t.incident_month, t.total_incidents, p.total_incidents AS prior_year_incidents,
  CASE WHEN p.total_incidents <> 0 THEN 100.0::DOUBLE * (t.total_incidents - p.total_incidents) / p.total_incidents END AS yoy_change_pct
FROM trend t LEFT JOIN trend p ON p.incident_month = {_PRIOR}"""

YOY_BREACH_RATE_SQL = f"""{EXPORT_ALL}
SELECT t.incident_month, t.breach_rate_pct, p.breach_rate_pct AS prior_year_rate,
  CAST(CAST(t.breach_rate_pct AS DECIMAL(38,1)) - CAST(p.breach_rate_pct AS DECIMAL(38,1)) AS DOUBLE) AS change_pp
FROM trend t LEFT JOIN trend p ON p.incident_month = {_PRIOR}"""

MONTHLY_TREND_BY_GROUP_SQL = f"""{SQL_CLEAN}
SELECT assignment_group, incident_month, count(*) AS total_incidents,
  count(*) FILTER (WHERE sla_breached = 'Yes') AS sla_breached_count,
  {round_ratio("count(*) FILTER (WHERE sla_breached = 'Yes')", 'count(*)', 1, 100)} AS breach_rate_pct,
  {mean_rounded(f"sum({units('calc_resolution_hrs')})", 'count(calc_resolution_hrs)')} AS avg_resolution_hrs
FROM clean_sql WHERE incident_month IS NOT NULL GROUP BY 1, 2"""

BREACH_RATE_BY_PRIORITY_MONTH_SQL = f"""{SQL_CLEAN}
SELECT priority, incident_month, count(*) AS total, count(*) FILTER (WHERE sla_breached = 'Yes') AS breached,
  {round_ratio("count(*) FILTER (WHERE sla_breached = 'Yes')", 'count(*)', 1, 100)} AS breach_rate_pct
FROM clean_sql WHERE incident_month IS NOT NULL GROUP BY 1, 2"""

PRESET_TREND_DIFF_SQL = f"""{SQL_CLEAN},{_export_ctes()},{_LONG_EXPORT},{_WIDE},{_DROPS},{_TREND},{_VOLUME},{_ROLLING}
SELECT coalesce(v.incident_month, t.incident_month) AS incident_month, v.total_incidents AS sql_total,
  t.total_incidents AS export_total, v.total_incidents - t.total_incidents AS total_diff,
  r.breach_rate_pct AS sql_breach_rate_pct, t.breach_rate_pct AS export_breach_rate_pct
FROM volume v JOIN rolling r ON v.incident_month = r.incident_month
FULL OUTER JOIN trend t ON v.incident_month = t.incident_month"""

RESOLUTION_QUALITY_SQL_SQL = f"""{SQL_CLEAN}
SELECT cohort_month, count(*) AS total_resolved,
  {mean_rounded(f"sum({units('calc_resolution_hrs')})", 'count(calc_resolution_hrs)')} AS avg_resolution_hrs,
  {round_value('min(calc_resolution_hrs)')} AS min_hrs,
  {round_value('max(calc_resolution_hrs)')} AS max_hrs,
  count(*) FILTER (WHERE sla_breached = 'Yes') AS breaches,
  {round_ratio("count(*) FILTER (WHERE sla_breached = 'Yes')", 'count(*)', 1, 100)} AS breach_rate_pct
FROM clean_sql WHERE state IN ('Resolved', 'Closed') AND calc_resolution_hrs IS NOT NULL GROUP BY 1"""

RESOLUTION_QUALITY_EXPORT_SQL = f"{EXPORT_ALL} SELECT * FROM quality"
TOP_BREACH_COHORTS_SQL = (
    f"{EXPORT_ALL} SELECT cohort_month, breach_rate_pct, avg_hrs FROM quality WHERE breach_rate_pct IS NOT NULL "
    "ORDER BY breach_rate_pct DESC, cohort_month LIMIT 3"
)

NEGATIVE_DURATION_REPORT_SQL = f"""{SQL_CLEAN}
SELECT cohort_month, count(*) AS with_hours, count(*) FILTER (WHERE calc_resolution_hrs < 0) AS negative,
  {round_ratio('count(*) FILTER (WHERE calc_resolution_hrs < 0)', 'count(*)', 1, 100)} AS negative_pct,
  min(calc_resolution_hrs) AS min_hrs
FROM clean_sql WHERE state IN ('Resolved', 'Closed') AND calc_resolution_hrs IS NOT NULL GROUP BY 1"""

REOPEN_RATE_BY_COHORT_SQL = f"""{SQL_CLEAN}
SELECT cohort_month, count(*) AS tickets, count(*) FILTER (WHERE reopen_count >= 1) AS reopened,
  {round_ratio('count(*) FILTER (WHERE reopen_count >= 1)', 'count(*)', 1, 100)} AS reopen_rate_pct,
  {round_ratio('sum(reopen_count)', 'count(*)', 2, 1)} AS avg_reopen_count
FROM clean_sql GROUP BY 1"""

REPORTED_VS_COMPUTED_HOURS_SQL = f"""{SQL_CLEAN}
SELECT assignment_group, count(*) AS compared,
  count(*) FILTER (WHERE resolution_hrs = {round_value('calc_resolution_hrs')}) AS agreeing,
  CAST(sum(abs({units('calc_resolution_hrs')} - {units('resolution_hrs')})) AS DOUBLE) / (count(*) * 1000000.0::DOUBLE) AS mean_abs_diff_hrs
FROM clean_sql WHERE opened_at IS NOT NULL AND resolved_at IS NOT NULL AND resolution_hrs IS NOT NULL GROUP BY 1"""

SUMMARY_HEADLINE_SQL = (
    f"{EXPORT_CLEAN} SELECT count(*) AS total_incidents, count(DISTINCT user_id) AS unique_users, "
    "count(DISTINCT cohort_month) AS cohorts, min(incident_month) AS first_month, max(incident_month) AS last_month "
    "FROM clean_export"
)
MEASURE_TOTAL_INCIDENTS_SQL = f"{EXPORT_ALL} SELECT CAST(sum(total_incidents) AS BIGINT) AS total_incidents FROM trend"
MEASURE_BREACH_RATE_SQL = (
    f"{EXPORT_ALL} SELECT CASE WHEN sum(total_incidents) > 0 THEN 100.0::DOUBLE * sum(sla_breached_count) / "
    "sum(total_incidents) ELSE 0.0::DOUBLE END AS overall_breach_rate FROM trend"
)
MEASURE_RESOLUTION_HOURS_SQL = f"{EXPORT_ALL} SELECT {mean_tenths('avg_hrs')} AS avg_resolution_hrs FROM quality"
BEST_RETAINED_COHORT_SQL = f"{EXPORT_ALL} SELECT cohort_month, drop_pp FROM drops ORDER BY drop_pp, cohort_month LIMIT 1"
TREND_KPIS_SQL = (
    f"{EXPORT_ALL} SELECT CAST(sum(total_incidents) AS BIGINT) AS total_incidents, "
    f"{mean_tenths('breach_rate_pct')} AS avg_breach_rate, {mean_tenths('avg_resolution_hrs')} AS avg_resolution_hrs, "
    "CAST(sum(active_users) AS BIGINT) AS user_months FROM trend"
)
COHORT_KPIS_SQL = (
    f"{EXPORT_ALL} SELECT CAST(sum(cohort_size) AS BIGINT) AS total_users, count(*) AS cohorts, "
    f"(SELECT {mean_tenths('v')} FROM {_UNPIVOT}) AS avg_retention_pct FROM wide"
)
SLICED_DETAIL_SQL = (
    f"{EXPORT_CLEAN} SELECT * FROM clean_export WHERE state IN ('Resolved', 'Closed') "
    "AND priority IN ('1 - Critical', '2 - High')"
)


def _finding(name: str, table: str, period: str, value: str, order: str) -> str:
    pick = f"FROM {table} WHERE {value} IS NOT NULL ORDER BY {value} {order}, {period} LIMIT 1"
    return f"SELECT {_q(name)} AS finding, (SELECT {period} {pick}) AS period, (SELECT CAST({value} AS DOUBLE) {pick}) AS value"


KEY_FINDINGS_SQL = f"""{EXPORT_ALL}
SELECT 'avg_m6_retention' AS finding, NULL::VARCHAR AS period, (SELECT {mean_tenths('M6')} FROM wide) AS value
UNION ALL {_finding('largest_m6_drop', 'drops', 'cohort_month', 'drop_pp', 'DESC')}
UNION ALL {_finding('best_m6_retention', 'wide', 'cohort_month', 'M6', 'DESC')}
UNION ALL {_finding('peak_incident_month', 'trend', 'incident_month', 'total_incidents', 'DESC')}
UNION ALL SELECT 'avg_breach_rate', NULL::VARCHAR, (SELECT {mean_tenths('breach_rate_pct')} FROM trend)
UNION ALL {_finding('highest_breach_cohort', 'quality', 'cohort_month', 'breach_rate_pct', 'DESC')}
UNION ALL {_finding('fastest_cohort', 'quality', 'cohort_month', 'avg_hrs', 'ASC')}"""

USER_DIRECTORY_CURRENT_SQL = f"WITH {_CURRENT_DIRECTORY[1:]} SELECT * FROM dir_current"

EXPORT_BATCH_AUDIT_SQL = f"""WITH
b AS (SELECT export_batch, min(ingest_seq) AS f FROM incident_delta GROUP BY 1),
lb AS (SELECT export_batch, min(f) OVER (ORDER BY export_batch ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_first FROM b),
dr AS (SELECT export_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM incident_delta) GROUP BY 1)
SELECT d.export_batch, count(*) AS rows, count(DISTINCT d.incident_id) AS distinct_ids,
  count(*) FILTER (WHERE {blank('d.incident_id')}) AS blank_ids,
  count(*) - any_value(dr.distinct_rows) AS repeated_rows,
  count(*) FILTER (WHERE d.ingest_seq > lb.later_first) AS late_rows,
  min(d.exported_at) AS first_exported_at, max(d.exported_at) AS last_exported_at
FROM incident_delta d JOIN lb ON d.export_batch = lb.export_batch JOIN dr ON d.export_batch = dr.export_batch
GROUP BY d.export_batch"""

_STATE_COLS = RAW_LIST + ", exported_at, export_batch"
TICKET_CURRENT_STATE_UPSERT_SQL = f"""WITH u AS (
  SELECT {RAW_LIST}, NULL::TIMESTAMP AS exported_at, NULL::VARCHAR AS export_batch FROM incident_raw
  UNION ALL SELECT {_STATE_COLS} FROM incident_delta)
SELECT {_STATE_COLS} FROM {_keep_first('u', 'NOT ' + blank('incident_id'), 'exported_at DESC NULLS LAST, ingest_seq DESC')}"""

_MERGED = f"""merged AS {_keep_first(
    f"(SELECT {RAW_LIST}, 'raw' AS source FROM incident_raw UNION ALL SELECT {RAW_LIST}, 'delta' FROM incident_delta)",
    'NOT ' + blank('incident_id'))}"""
INCREMENTAL_CLEAN_MERGE_SQL = f"WITH {_MERGED} SELECT {RAW_LIST}, source FROM merged"

STREAMING_CURRENT_STATE_SQL = TICKET_CURRENT_STATE_UPSERT_SQL
STREAMING_MONTHLY_VOLUME_SQL = f"""WITH {_MERGED},{sql_clean_ctes('merged')}
SELECT incident_month, count(*) AS total_incidents, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE sla_breached = 'Yes') AS sla_breached_count
FROM clean_sql WHERE incident_month IS NOT NULL GROUP BY 1"""
STREAMING_COHORT_ACTIVITY_SQL = f"""WITH {_MERGED},{sql_clean_ctes('merged')}
SELECT cohort_month, months_since_onboard, count(DISTINCT user_id) AS active_users
FROM clean_sql WHERE cohort_month IS NOT NULL AND months_since_onboard >= 0 GROUP BY 1, 2"""

RAW_INGEST_QUARANTINE_SQL = f"""WITH f AS (
  SELECT incident_id, min(ingest_seq) AS first_seq FROM incident_raw WHERE NOT {blank('incident_id')} GROUP BY 1)
SELECT r.ingest_seq, r.incident_id,
  CASE WHEN {blank('r.incident_id')} THEN 'blank_id'
       WHEN r.ingest_seq <> f.first_seq THEN 'duplicate'
       WHEN {parse_first('r.opened_at', SQL_OPENED_LAYOUTS)} IS NULL THEN 'bad_opened_at' END AS reason
FROM incident_raw r LEFT JOIN f ON r.incident_id = f.incident_id"""


def _count_rows(statements: dict[str, str], label: str) -> str:
    parts = [f"SELECT {_q(name)} AS {label}, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in statements.items()]
    return " UNION ALL ".join(parts)


RAW_PROFILE_RUN_SQL = _count_rows(
    {
        "profile_duplicates": PROFILE_DUPLICATES_SQL,
        "profile_blanks": PROFILE_BLANKS_SQL,
        "profile_priority_values": PROFILE_PRIORITY_VALUES_SQL,
        "profile_state_values": PROFILE_STATE_VALUES_SQL,
        "profile_cohorts": PROFILE_COHORTS_SQL,
        "profile_missing_resolution": PROFILE_MISSING_RESOLUTION_SQL,
    },
    "audit",
)

SQL_ANALYSIS_RUN_SQL = _count_rows(
    {
        "cohort_sizes": COHORT_SIZES_SQL,
        "retention_long": RETENTION_LONG_SQL,
        "retention_m0_vs_m6": RETENTION_M0_VS_M6_SQL,
        "monthly_volume_change": MONTHLY_VOLUME_CHANGE_SQL,
        "resolution_quality_sql": RESOLUTION_QUALITY_SQL_SQL,
        "top_users_per_cohort": TOP_USERS_PER_COHORT_SQL,
        "rolling_breach_rate": ROLLING_BREACH_RATE_SQL,
    },
    "query",
)

EXPORT_DATASET_COUNTS_SQL = f"""{EXPORT_ALL}
SELECT 'cohort_clean' AS dataset, (SELECT count(*) FROM clean_export) AS row_count
UNION ALL SELECT 'cohort_matrix_long', (SELECT count(*) FROM long_export)
UNION ALL SELECT 'cohort_matrix_wide', (SELECT count(*) FROM wide)
UNION ALL SELECT 'monthly_trend', (SELECT count(*) FROM trend)
UNION ALL SELECT 'resolution_quality', (SELECT count(*) FROM quality)"""

RUN_COUNTS_SQL = f"""{EXPORT_ALL}
SELECT (SELECT count(*) FROM incident_raw) AS raw_rows, 18 AS raw_columns,
  (SELECT count(*) FROM incident_raw) - (SELECT count(*) FROM clean_export) AS duplicates_removed,
  (SELECT count(*) FROM clean_export) AS clean_rows, (SELECT count(*) FROM wide) AS cohorts,
  (SELECT max(months_since_onboard) FROM long_export) AS max_month_tracked"""

DASHBOARD_CARDS_SQL = f"""{EXPORT_ALL}
SELECT (SELECT CAST(sum(total_incidents) AS BIGINT) FROM trend) AS total_incidents,
  (SELECT CASE WHEN sum(total_incidents) > 0 THEN 100.0::DOUBLE * sum(sla_breached_count) / sum(total_incidents) ELSE 0.0::DOUBLE END FROM trend) AS overall_breach_rate,
  (SELECT {mean_tenths('avg_hrs')} FROM quality) AS avg_resolution_hrs,
  (SELECT CAST(sum(cohort_size) AS BIGINT) FROM wide) AS total_users,
  (SELECT count(*) FROM wide) AS cohorts,
  (SELECT {mean_tenths('v')} FROM {_UNPIVOT}) AS avg_retention_pct,
  (SELECT cohort_month FROM drops ORDER BY drop_pp, cohort_month LIMIT 1) AS best_cohort,
  (SELECT drop_pp FROM drops ORDER BY drop_pp, cohort_month LIMIT 1) AS best_cohort_drop_pp"""

_DONE = "state IN ('Resolved', 'Closed')"
RESOLUTION_SLA_BY_GROUP_MONTH_SQL = f"""{SQL_CLEAN}
SELECT assignment_group, incident_month, count(*) AS total_resolved, count(*) FILTER (WHERE sla_breached = 'Yes') AS breaches,
  {round_ratio("count(*) FILTER (WHERE sla_breached = 'Yes')", 'count(*)', 1, 100)} AS breach_rate_pct
FROM clean_sql WHERE {_DONE} AND incident_month IS NOT NULL GROUP BY 1, 2"""

OPEN_BACKLOG_BY_GROUP_SQL = f"""{SQL_CLEAN},
t AS (SELECT assignment_group AS g, incident_month AS m, strftime(resolved_at, '%Y-%m') AS r, {_DONE} AS done,
  {_DONE} AND (resolved_at IS NULL OR resolved_at < opened_at) AS lost FROM clean_sql WHERE opened_at IS NOT NULL),
e AS (SELECT g, m, 1 AS o, 0 AS r, 0 AS u FROM t WHERE NOT lost UNION ALL SELECT g, r, 0, 1, 0 FROM t WHERE done AND NOT lost
  UNION ALL SELECT g, m, 0, 0, 1 FROM t WHERE lost),
c AS (SELECT g, m, sum(o)::BIGINT AS o, sum(r)::BIGINT AS r, sum(u)::BIGINT AS u FROM e GROUP BY 1, 2)
SELECT a.g AS assignment_group, a.m AS month, a.o AS opened, a.r AS resolved, a.u AS unknown_end,
  (SELECT sum(b.o - b.r)::BIGINT FROM c b WHERE b.g = a.g AND b.m <= a.m) AS backlog FROM c a"""

USER_LIFECYCLE_BY_MONTH_SQL = f"""{SQL_CLEAN},
a AS (SELECT DISTINCT user_id AS u, CAST(incident_month || '-01' AS DATE) AS m FROM clean_sql
  WHERE user_id IS NOT NULL AND incident_month IS NOT NULL),
f AS (SELECT u, min(m) AS first FROM a GROUP BY 1),
months AS (SELECT m FROM a UNION SELECT CAST(m + INTERVAL 1 MONTH AS DATE) FROM a),
x AS (SELECT c.m, f.u, f.first, EXISTS (SELECT 1 FROM a WHERE a.u = f.u AND a.m = c.m) AS here,
  EXISTS (SELECT 1 FROM a WHERE a.u = f.u AND a.m = c.m - INTERVAL 1 MONTH) AS before FROM months c CROSS JOIN f)
SELECT strftime(m, '%Y-%m') AS incident_month, count(*) FILTER (WHERE here) AS active_users,
  count(*) FILTER (WHERE here AND first = m) AS new_users, count(*) FILTER (WHERE here AND before) AS retained_users,
  count(*) FILTER (WHERE here AND NOT before AND first < m) AS returning_users, count(*) FILTER (WHERE before AND NOT here) AS lost_users
FROM x WHERE m <= (SELECT max(m) FROM a) GROUP BY m"""

RESOLUTION_HOURS_PERCENTILES_SQL = f"""{SQL_CLEAN}
SELECT priority, incident_month, count(*) AS total_resolved, quantile_disc(calc_resolution_hrs, 0.5) AS p50_hrs,
  quantile_disc(calc_resolution_hrs, 0.9) AS p90_hrs, quantile_disc(calc_resolution_hrs, 0.95) AS p95_hrs
FROM clean_sql WHERE {_DONE} AND calc_resolution_hrs IS NOT NULL AND incident_month IS NOT NULL GROUP BY 1, 2"""


def _period_measures(level: str, period: str, group: str) -> str:
    rate = "CASE WHEN sum(total_incidents) > 0 THEN 100.0::DOUBLE * sum(sla_breached_count) / sum(total_incidents) ELSE 0.0::DOUBLE END"
    incident, cohort = period.format("incident_month"), period.format("cohort_month")
    return (
        f"SELECT 'incident' AS axis, '{level}' AS level, {incident} AS period, sum(total_incidents)::BIGINT AS total_incidents, "
        f"{rate} AS overall_breach_rate, NULL::DOUBLE AS avg_resolution_hrs FROM trend {group} UNION ALL "
        f"SELECT 'cohort', '{level}', {cohort}, NULL, NULL, {mean_tenths('avg_hrs')} FROM quality {group}"
    )


DASHBOARD_MEASURES_BY_PERIOD_SQL = f"{EXPORT_ALL} " + " UNION ALL ".join(
    (
        _period_measures("month", "{}", "GROUP BY 3"),
        _period_measures("year", "substr({}, 1, 4)", "GROUP BY 3"),
        _period_measures("total", "'all'", ""),
    )
)

TICKET_CALLER_AS_OF_SQL = f"""{EXPORT_CLEAN}
SELECT c.incident_id, c.user_id, c.opened_at, d.department AS caller_department, d.location AS caller_location, d.updated_at AS version_at
FROM clean_export c ASOF LEFT JOIN (SELECT DISTINCT ON (user_id, updated_at) * FROM user_directory) d
  ON c.user_id = d.user_id AND c.opened_at >= d.updated_at"""

TICKET_WITHDRAWAL_SYNC_SQL = f"""SELECT s.* FROM ({TICKET_CURRENT_STATE_UPSERT_SQL}) s WHERE NOT EXISTS (
  SELECT 1 FROM incident_withdrawal w WHERE trim(w.incident_id, ' ') = trim(s.incident_id, ' ')
  AND trim(w.incident_id, ' ') <> '' AND (s.exported_at IS NULL OR w.withdrawn_at >= s.exported_at))"""

_LABELS = f"""{case_map(lower("trim(coalesce(state, ''))"), STATE_ALIASES, 'Unknown')} AS state,
    {case_map(upper("trim(coalesce(priority, ''))"), PRIORITY_ALIASES, 'Unknown')} AS priority,
    trim(coalesce(assignment_group, 'Unknown')) AS assignment_group"""
TICKET_HISTORY_BUILD_SQL = f"""WITH
u AS (SELECT incident_id, NULL::TIMESTAMP AS t, ingest_seq, state, priority, assignment_group FROM incident_raw
  UNION ALL SELECT incident_id, exported_at, ingest_seq, state, priority, assignment_group FROM incident_delta),
r AS (SELECT incident_id, t, {_LABELS}, row_number() OVER (PARTITION BY incident_id, t ORDER BY ingest_seq DESC) AS k
  FROM u WHERE NOT {blank('incident_id')}),
c AS (SELECT *, concat_ws(chr(0), state, priority, assignment_group) AS labels FROM r WHERE k = 1),
s AS (SELECT *, lag(labels) OVER (PARTITION BY incident_id ORDER BY t NULLS FIRST) AS earlier FROM c)
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version, state, priority, assignment_group, t AS valid_from,
  lead(t) OVER w AS valid_to
FROM s WHERE labels IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY incident_id ORDER BY t NULLS FIRST)"""


def _over_current(statement: str) -> str:
    """A statement over the clean table, with the current tickets in place of the full export's."""
    assert KEPT_CTE in statement
    return statement.replace(KEPT_CTE, f"kept AS ({TICKET_WITHDRAWAL_SYNC_SQL})")


_CLEAN_OTHERS = [
    "number", "user_id", "cohort_month", "months_since_onboard", "opened_at", "resolved_at", "priority", "state", "category",
    "assignment_group", "location", "resolution_hrs", "sla_breached", "reopen_count", "incident_month", "incident_year",
    "incident_month_num", "calc_resolution_hrs",
]
_CHANGED = ", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM n.{c} THEN {_q(c)} END" for c in sorted(_CLEAN_OTHERS))
CLEAN_TABLE_RELEASE_SQL = f"""WITH e AS ({CLEAN_INCIDENTS_SQL_SQL}), n AS ({_over_current(CLEAN_INCIDENTS_SQL_SQL)})
SELECT coalesce(e.incident_id, n.incident_id) AS incident_id, 'changed' AS change,
  list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns
FROM e JOIN n ON e.incident_id = n.incident_id WHERE len(changed_columns) > 0
UNION ALL SELECT incident_id, 'added', [] FROM n WHERE incident_id NOT IN (SELECT incident_id FROM e)
UNION ALL SELECT incident_id, 'removed', [] FROM e WHERE incident_id NOT IN (SELECT incident_id FROM n)"""


def _changed_figures(report: str, statement: str, period: str, number: str, columns: str) -> str:
    match = f"p.{period} IS NOT DISTINCT FROM r.{period}" + (f" AND p.{number} = r.{number}" if number else "")
    month = f"coalesce(p.{number}, r.{number})" if number else "NULL::INTEGER"
    return " UNION ALL ".join(
        f"SELECT {_q(report)} AS report, coalesce(p.{period}, r.{period}) AS period, {month} AS month_number, {_q(c)} AS figure, "
        f"p.{c}::DOUBLE AS published, r.{c}::DOUBLE AS refreshed FROM ({statement}) p FULL JOIN ({_over_current(statement)}) r ON {match} "
        f"WHERE p.{c} IS DISTINCT FROM r.{c}"
        for c in columns.split()
    )


REFRESHED_ANALYSIS_RUN_SQL = " UNION ALL ".join(
    (
        _changed_figures(
            "monthly_volume_change", MONTHLY_VOLUME_CHANGE_SQL, "incident_month", "",
            "total_incidents active_users sla_breached_count avg_resolution_hrs mom_change_pct resolution_hrs_delta",
        ),
        _changed_figures("retention_long", RETENTION_LONG_SQL, "cohort_month", "month_number", "cohort_size active_users retention_pct"),
        _changed_figures(
            "resolution_quality_sql", RESOLUTION_QUALITY_SQL_SQL, "cohort_month", "",
            "total_resolved avg_resolution_hrs min_hrs max_hrs breaches breach_rate_pct",
        ),
    )
)

COHORT_LABELS_BUILD_SQL = f"""{EXPORT_CLEAN},
d AS (SELECT user_id, arg_max(struct_pack(at := onboarded_at), updated_at).at AS onboarded_at FROM user_directory GROUP BY 1)
SELECT c.incident_id, c.user_id, c.incident_month, strftime(d.onboarded_at, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', date_trunc('month', d.onboarded_at), CAST(c.incident_month || '-01' AS DATE)) AS INTEGER) AS months_since_onboard
FROM clean_export c LEFT JOIN d ON c.user_id = d.user_id"""

_NEXT_WEEK = "date_diff('second', f.resolved_at, n.opened_at) BETWEEN 1 AND 604800"
REPEAT_CONTACT_RATE_SQL = f"""{SQL_CLEAN},
f AS (SELECT *, EXISTS (SELECT 1 FROM clean_sql n WHERE n.user_id = f.user_id AND n.category = f.category AND {_NEXT_WEEK}) AS again
  FROM clean_sql f WHERE {_DONE} AND user_id IS NOT NULL AND resolved_at >= opened_at)
SELECT assignment_group, incident_month, count(*) AS fixed_tickets, count(*) FILTER (WHERE again) AS repeated_tickets,
  {round_ratio('count(*) FILTER (WHERE again)', 'count(*)', 1, 100)} AS repeat_rate_pct FROM f GROUP BY 1, 2"""

OPEN_SHARE_BY_HOURS_SQL = f"""{SQL_CLEAN},
d AS (SELECT priority, {_DONE} AS done, floor(CASE WHEN {_DONE} THEN coalesce(calc_resolution_hrs, resolution_hrs)
    ELSE date_diff('second', opened_at, (SELECT max(opened_at) FROM clean_sql)) / 3600.0 END) AS hours,
    CASE WHEN {_DONE} THEN coalesce(calc_resolution_hrs, resolution_hrs) ELSE 0 END AS lasted
  FROM clean_sql WHERE opened_at IS NOT NULL),
c AS (SELECT priority, hours, count(*) AS n, count(*) FILTER (WHERE done) AS finished FROM d WHERE lasted >= 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY priority ORDER BY hours DESC) AS BIGINT) AS at_risk FROM c)
SELECT priority, hours, at_risk, finished, product(1 - finished / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS open_share
FROM r WHERE finished > 0"""


_RECORDS = f"""rec AS (SELECT 'r' || ingest_seq AS k, *, NULL::TIMESTAMP AS exported_at FROM incident_raw WHERE NOT {blank('incident_id')}
  UNION ALL BY NAME SELECT 'd' || ingest_seq AS k, * EXCLUDE (export_batch) FROM incident_delta WHERE NOT {blank('incident_id')}),
kept AS (SELECT * REPLACE (k AS incident_id) FROM rec)"""
PUBLISHED_TREND_HISTORY_SQL = f"""{SQL_CLEAN.replace(KEPT_CTE, _RECORDS)},
days AS (SELECT exported_at::DATE AS day FROM incident_delta UNION SELECT withdrawn_at::DATE FROM incident_withdrawal UNION SELECT NULL),
newest AS (SELECT day, r.k, r.incident_id, r.exported_at,
    row_number() OVER (PARTITION BY day, r.incident_id ORDER BY r.exported_at DESC NULLS LAST, r.ingest_seq DESC) AS place
  FROM days JOIN rec r ON r.exported_at IS NULL OR r.exported_at::DATE <= day)
SELECT n.day AS as_of_day, c.incident_month, count(*) AS total_incidents, count(DISTINCT c.user_id) AS active_users,
  count(*) FILTER (WHERE c.sla_breached = 'Yes') AS sla_breached_count
FROM newest n JOIN clean_sql c ON c.incident_id = n.k
WHERE n.place = 1 AND c.incident_month IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM incident_withdrawal w WHERE trim(w.incident_id, ' ') = trim(n.incident_id, ' ') AND trim(w.incident_id, ' ') <> ''
    AND w.withdrawn_at::DATE <= n.day AND (n.exported_at IS NULL OR w.withdrawn_at >= n.exported_at))
GROUP BY 1, 2"""

_MONTHS = "CAST(substr({0}, 1, 4) AS INT) * 12 + CAST(substr({0}, 6, 2) AS INT)"
_ON_AXIS = " UNION ALL ".join(
    f"SELECT '{outcome}' AS outcome, '{axis}' AS axis, {_MONTHS.format(column)} AS x, {value}::DOUBLE AS y, "
    f"(priority, category, assignment_group) AS mix FROM clean_sql WHERE {_DONE} AND calc_resolution_hrs IS NOT NULL "
    f"AND regexp_full_match({column}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"
    for outcome, value in (("breach", "CASE WHEN sla_breached = 'Yes' THEN 100 ELSE 0 END"), ("hours", "calc_resolution_hrs"))
    for axis, column in (("incident", "incident_month"), ("cohort", "cohort_month"))
)
IMPROVEMENT_TREND_SQL = f"""{SQL_CLEAN},
t AS ({_ON_AXIS}),
centred AS (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM t WINDOW w AS (PARTITION BY outcome, axis, mix)),
s AS (SELECT outcome, axis, count(*) AS n, count(*) - count(DISTINCT mix) - 1 AS freedom, min(x) < max(x) AS spread,
    regr_slope(y, x) AS slope, sum(dx * dx) AS xx, sum(dx * dy) AS xy, sum(dy * dy) AS yy FROM centred GROUP BY 1, 2),
four AS (SELECT * FROM (VALUES ('breach'), ('hours')) a(outcome), (VALUES ('incident'), ('cohort')) b(axis))
SELECT outcome, axis, coalesce(n, 0) AS tickets, CASE WHEN spread THEN slope END AS change_per_month,
  CASE WHEN xx > 0 THEN xy / xx END AS adjusted_change,
  CASE WHEN xx > 0 AND freedom > 0 THEN sqrt(greatest(yy - xy * xy / xx, 0) / freedom / xx) END AS std_error
FROM four LEFT JOIN s USING (outcome, axis)"""
