"""The student analytics reports as standalone DuckDB SQL.

Each constant computes one report from the raw tables (registered as views
under their own names), independently of the Spark plans; the tests run
both and compare. Intermediate results are written as CTEs so every
statement stands alone.
"""

ENROLMENTS_CLEAN_SQL = """
SELECT * FROM enrolments WHERE tax_id IS DISTINCT FROM ''
"""

CALLS_PER_CONTACT_SQL = """
SELECT contact_id, CAST(count(DISTINCT call_id) AS BIGINT) AS call_count
FROM calls
WHERE contact_id IS NOT NULL AND contact_id <> ''
GROUP BY contact_id
"""

SCHOLARSHIP_STATUS_SQL = """
WITH g AS (
  SELECT semester, student_id, course_id, sum(pct) AS s, count(DISTINCT bill_month) AS m
  FROM scholarships GROUP BY semester, student_id, course_id)
SELECT semester, student_id, course_id,
       CASE WHEN m > 0 THEN CAST(s AS DOUBLE) / m END AS scholarship_pct,
       CASE WHEN (m > 0 AND CAST(s AS DOUBLE) / m >= 100) OR (m = 0 AND s > 0)
            THEN '100%Bolsista' ELSE 'Pagante' END AS scholarship_status
FROM g
"""

INSTALMENT_FLAGS_SQL = """
WITH v AS (
  SELECT *, CASE WHEN cash_flag = 'NÃO' AND ledger IS DISTINCT FROM 'CONVMENS'
                 THEN 0 ELSE 1 END AS valid
  FROM billing),
p AS (
  SELECT *, CASE WHEN valid = 1 AND pay_timing IN ('Pago até o vencimento', 'Pago mes', 'Isento')
                 THEN 1 ELSE 0 END AS paid
  FROM v)
SELECT instalment_id, valid, paid,
       CASE WHEN valid = 1 AND paid = 0 THEN 1 ELSE 0 END AS unpaid,
       CAST(CASE WHEN valid = 1 THEN amount ELSE 0 END AS DECIMAL(12,2)) AS clean_amount
FROM p
"""

_BILLING_SUMMARY_CTE = f"""
flags AS ({INSTALMENT_FLAGS_SQL}),
bsum AS (
  SELECT b.student_id, b.course_id, b.funding,
         CAST(coalesce(sum(f.clean_amount), 0) AS DECIMAL(22,2)) AS semester_ticket,
         CAST(sum(f.paid) AS BIGINT) AS paid_count,
         CAST(sum(f.unpaid) AS BIGINT) AS unpaid_count,
         CAST(sum(f.valid) AS BIGINT) AS valid_count
  FROM billing b JOIN flags f USING (instalment_id)
  WHERE b.due_month = 7 AND b.funding IS NOT NULL
  GROUP BY b.student_id, b.course_id, b.funding),
billing_summary AS (
  SELECT student_id, course_id, funding, semester_ticket,
         CASE WHEN valid_count <> 0 THEN CAST(semester_ticket AS DOUBLE) / valid_count END
           AS avg_ticket,
         paid_count, unpaid_count, valid_count,
         CASE WHEN valid_count > 0 AND paid_count = valid_count THEN 'Adimplente'
              WHEN valid_count > 0 AND unpaid_count = valid_count THEN 'Inadimplente'
              ELSE 'Parcialmente inadimplente' END AS payment_status
  FROM bsum)"""

BILLING_SUMMARY_SQL = f"""
WITH {_BILLING_SUMMARY_CTE}
SELECT * FROM billing_summary
"""

_BILLING_RANK_CTE = f"""{_BILLING_SUMMARY_CTE},
filled AS (
  SELECT * REPLACE (coalesce(avg_ticket, 0.0) AS avg_ticket) FROM billing_summary),
ranked AS (
  SELECT a.*,
         1 + (SELECT count(*) FROM filled b WHERE b.student_id = a.student_id
                AND b.course_id = a.course_id AND b.avg_ticket > a.avg_ticket)
           + ((SELECT count(*) FROM filled b WHERE b.student_id = a.student_id
                AND b.course_id = a.course_id AND b.avg_ticket = a.avg_ticket) - 1) / 2.0
           AS ticket_rank
  FROM filled a),
strict_top AS (
  SELECT student_id, course_id, funding, semester_ticket, avg_ticket, paid_count,
         unpaid_count, valid_count, payment_status
  FROM ranked WHERE ticket_rank = 1)"""

BILLING_RANK_AVERAGE_SQL = f"""
WITH {_BILLING_RANK_CTE}
SELECT student_id, course_id, funding, avg_ticket, CAST(ticket_rank AS DOUBLE) AS ticket_rank
FROM ranked
"""

BILLING_STRICT_TOP_SQL = f"""
WITH {_BILLING_RANK_CTE}
SELECT * FROM strict_top
"""

BILLING_TIED_GROUPS_SQL = f"""
WITH {_BILLING_RANK_CTE},
top AS (SELECT student_id, course_id, max(avg_ticket) AS m FROM ranked GROUP BY 1, 2)
SELECT t.student_id, t.course_id, t.m AS max_avg_ticket, CAST(count(*) AS BIGINT) AS tied_rows
FROM top t JOIN ranked r ON r.student_id = t.student_id AND r.course_id = t.course_id
                        AND r.avg_ticket = t.m
GROUP BY t.student_id, t.course_id, t.m
HAVING count(*) >= 2
"""

ENGAGEMENT_ON_CAMPUS_SQL = """
WITH p AS (SELECT * FROM engagement WHERE modality = 'Presencial'),
once AS (SELECT student_id, course_code FROM p GROUP BY 1, 2 HAVING count(*) = 1)
SELECT p.student_id, p.course_code, offer_type, is_active, re_enrolled, prior_record,
       timetable_ok, lms_access, ac_engagement, academic_engagement
FROM p JOIN once USING (student_id, course_code)
"""

COURSE_STAGE_EXPR = """
CASE WHEN term IS NULL OR course_terms IS NULL THEN 'VETERANO'
     WHEN course_terms = 0 THEN CASE WHEN term > 0 THEN 'FORMADO'
                                     WHEN term < 0 THEN 'CALOURO' ELSE 'VETERANO' END
     WHEN CAST(term AS DECIMAL(38,10)) / course_terms <= 0.2 THEN 'CALOURO'
     WHEN CAST(term AS DECIMAL(38,10)) / course_terms >= 0.8
          AND CAST(term AS DECIMAL(38,10)) / course_terms <= 1 THEN 'FORMANDO'
     WHEN CAST(term AS DECIMAL(38,10)) / course_terms > 1 THEN 'FORMADO'
     ELSE 'VETERANO' END"""

COURSE_STAGE_SQL = f"""
SELECT student_id, course_id, term, course_terms, {COURSE_STAGE_EXPR} AS stage
FROM enrolments WHERE tax_id IS DISTINCT FROM ''
"""

CALLS_PER_ENROLMENT_SQL = f"""
WITH cpc AS ({CALLS_PER_CONTACT_SQL})
SELECT e.student_id, e.course_id, e.tax_id, cpc.call_count
FROM enrolments e LEFT JOIN cpc ON e.tax_id = cpc.contact_id
WHERE e.tax_id IS DISTINCT FROM ''
"""

_PROFILE_CTE = f"""{_BILLING_RANK_CTE},
cpc AS ({CALLS_PER_CONTACT_SQL}),
sch AS ({SCHOLARSHIP_STATUS_SQL}),
eng AS ({ENGAGEMENT_ON_CAMPUS_SQL}),
base AS (
  SELECT e.student_id, e.course_id, e.tax_id, e.unit_id, e.term, e.course_terms,
         cpc.call_count, sch.semester, sch.scholarship_pct, sch.scholarship_status,
         st.funding, st.semester_ticket, st.avg_ticket, st.paid_count, st.unpaid_count,
         st.valid_count, st.payment_status, u.unit_name,
         eng.offer_type, eng.is_active, eng.re_enrolled, eng.prior_record, eng.timetable_ok,
         eng.lms_access, eng.ac_engagement, eng.academic_engagement
  FROM enrolments e
  LEFT JOIN cpc ON e.tax_id = cpc.contact_id
  LEFT JOIN sch ON sch.student_id = e.student_id AND sch.course_id = e.course_id
  LEFT JOIN strict_top st ON st.student_id = e.student_id AND st.course_id = e.course_id
  LEFT JOIN units u ON u.unit_id = e.unit_id
  LEFT JOIN eng ON eng.student_id = e.student_id
               AND eng.course_code = CAST(e.course_id AS VARCHAR)
  WHERE e.tax_id IS DISTINCT FROM ''),
enrolment_profile AS (
  SELECT *, {COURSE_STAGE_EXPR} AS stage,
         CASE WHEN scholarship_status = '100%Bolsista' THEN '100%BOLSISTA'
              WHEN funding = 'FIES' THEN 'FIES'
              WHEN substr(funding, 1, 3) = 'PEP' THEN 'PEP'
              ELSE 'PAGANTE' END AS funding_class
  FROM base)"""

ENROLMENT_PROFILE_SQL = f"""
WITH {_PROFILE_CTE}
SELECT * FROM enrolment_profile
"""

GRADUATED_STUDENTS_EXPORT_SQL = f"""
WITH {_PROFILE_CTE}
SELECT * FROM enrolment_profile WHERE stage = 'FORMADO'
"""


def _measures(keys: str, source: str) -> str:
    def n(column, value):
        return f"CAST(count(CASE WHEN {column} = '{value}' THEN student_id END) AS BIGINT)"

    def share(column, value):
        return f"CASE WHEN count(student_id) > 0 THEN {n(column, value)} / count(student_id) END"

    funding = (("full_scholarship", "100%BOLSISTA"), ("fies", "FIES"), ("pep", "PEP"),
               ("paying", "PAGANTE"))
    stages = (("calouro", "CALOURO"), ("veterano", "VETERANO"), ("formando", "FORMANDO"),
              ("formado", "FORMADO"))
    cols = [f"CAST(count(student_id) AS BIGINT) AS student_count",
            "avg(avg_ticket) AS avg_ticket",
            "CASE WHEN count(student_id) > 0 THEN CAST(coalesce(sum(call_count), 0) AS DOUBLE)"
            " / count(student_id) END AS call_rate"]
    cols += [f"{n('funding_class', v)} AS n_{k}" for k, v in funding]
    cols += [f"{share('funding_class', v)} AS share_{k}" for k, v in funding]
    cols += [f"{n('stage', v)} AS n_{k}" for k, v in stages]
    cols += [f"{share('stage', v)} AS share_{k}" for k, v in stages]
    cols.append("CASE WHEN sum(valid_count) <> 0 THEN CAST(sum(paid_count) AS DOUBLE)"
                " / sum(valid_count) END AS paid_share")
    return (f"SELECT {keys}, " + ",\n       ".join(cols)
            + f"\nFROM {source}\nGROUP BY {keys}")


UNIT_SCORECARD_SQL = f"""
WITH {_PROFILE_CTE}
{_measures('unit_name', "enrolment_profile WHERE unit_name IS NOT NULL")}
ORDER BY unit_name
"""

_PILOT_FILTER = ("unit_name IN ('[Aurora] - VALE DO SOL/SP', "
                 "'[Horizonte] - SERRA ALTA/MG - CENTRO')")

PILOT_UNITS_SQL = f"""
WITH {_PROFILE_CTE},
card AS ({_measures('unit_name', "enrolment_profile WHERE unit_name IS NOT NULL")})
SELECT *, 1 AS flag_target FROM card WHERE {_PILOT_FILTER}
"""

UNIT_CALL_RATE_SQL = f"""
WITH cpc AS ({CALLS_PER_CONTACT_SQL})
SELECT u.unit_name, CAST(count(*) AS BIGINT) AS student_count,
       CAST(coalesce(sum(cpc.call_count), 0) AS BIGINT) AS total_calls,
       CAST(coalesce(sum(cpc.call_count), 0) AS DOUBLE) / count(*) AS call_rate
FROM enrolments e
LEFT JOIN cpc ON e.tax_id = cpc.contact_id
JOIN units u ON u.unit_id = e.unit_id
WHERE e.tax_id IS DISTINCT FROM '' AND u.unit_name IS NOT NULL
GROUP BY u.unit_name
"""

UNIT_PAYMENT_STATUS_COUNTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT unit_name, payment_status, CAST(count(*) AS BIGINT) AS student_count
FROM enrolment_profile WHERE unit_name IS NOT NULL
GROUP BY unit_name, payment_status
"""

UNIT_STAGE_FUNDING_MATRIX_SQL = f"""
WITH {_PROFILE_CTE}
SELECT unit_name, stage, funding_class, CAST(count(*) AS BIGINT) AS student_count
FROM enrolment_profile WHERE unit_name IS NOT NULL
GROUP BY unit_name, stage, funding_class
"""

DISTINCT_SCHOLARSHIP_STUDENTS_SQL = """
SELECT CAST(count(DISTINCT student_id) AS BIGINT) AS student_count FROM scholarships
"""

TOP_CALLERS_SQL = f"""
WITH cpc AS ({CALLS_PER_CONTACT_SQL})
SELECT CAST(row_number() OVER (ORDER BY call_count DESC, contact_id ASC) AS INTEGER) AS position,
       contact_id, call_count
FROM cpc
ORDER BY call_count DESC, contact_id ASC
LIMIT 20
"""

NUMERIC_PROFILE_SQL = """
WITH v AS (
  SELECT CAST(student_id AS DOUBLE) AS student_id, CAST(lms_logins AS DOUBLE) AS lms_logins,
         CASE WHEN isnan(attendance_pct) THEN NULL ELSE attendance_pct END AS attendance_pct
  FROM engagement),
l AS (
  SELECT 'student_id' AS column_name, 'bigint' AS column_type, student_id AS x FROM v
  UNION ALL SELECT 'lms_logins', 'int', lms_logins FROM v
  UNION ALL SELECT 'attendance_pct', 'double', attendance_pct FROM v)
SELECT column_name, column_type, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY column_name, column_type
"""

STUDENT_ENGAGEMENT_LOOKUP_SQL = """
WITH busiest AS (
  SELECT student_id FROM engagement GROUP BY student_id
  ORDER BY count(*) DESC, student_id LIMIT 1)
SELECT e.* REPLACE (CASE WHEN isnan(attendance_pct) THEN NULL ELSE attendance_pct END
                    AS attendance_pct)
FROM engagement e JOIN busiest USING (student_id)
"""

# The advisor draw: first 32 bits of md5 over seed, student, course and
# semester (joined by U+001F, a missing value written as U+0000), mod 3, + 1.
_ADVISOR_EXPR = """CAST(('0x' || substr(md5(concat_ws(chr(31), '2020.1',
                   coalesce(CAST(student_id AS VARCHAR), chr(0)),
                   coalesce(CAST(course_id AS VARCHAR), chr(0)),
                   coalesce(semester, chr(0)))), 1, 8))::BIGINT % 3 + 1 AS INTEGER)"""

_PILOTS_CTE = f"""{_PROFILE_CTE},
pilot_students AS (
  SELECT *, 1 AS flag_target, {_ADVISOR_EXPR} AS advisor
  FROM enrolment_profile WHERE {_PILOT_FILTER})"""

PILOT_STUDENTS_SQL = f"""
WITH {_PILOTS_CTE}
SELECT * FROM pilot_students
"""

ADVISOR_PORTFOLIOS_SQL = f"""
WITH {_PILOTS_CTE}
{_measures('unit_name, advisor', 'pilot_students')}
ORDER BY unit_name, advisor
"""
