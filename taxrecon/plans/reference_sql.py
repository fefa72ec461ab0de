"""Reference SQL of the reports, for checking the Spark plans against an independent engine.

Each constant is one self-contained query for DuckDB over the input tables registered as views
under their table names (``daybook_lines``, ``ledger_accounts`` ...). They state the rules
directly, with window functions and plain joins, and share only a few text snippets below.
"""

from __future__ import annotations

from taxrecon.functions.text import WHITESPACE, WS_CLASS


def _strip(x: str) -> str:
    return f"trim({x}, '{WHITESPACE}')"


def _norm(x: str) -> str:
    kept = f"regexp_replace(lower({x}), '[^a-z0-9{WS_CLASS}]', '', 'g')"
    return f"trim(regexp_replace({kept}, '[{WS_CLASS}]+', ' ', 'g'), ' ')"


def _fold(x: str) -> str:
    return f"lower({_strip(x)})"


def _digits(x: str) -> str:
    return f"length(regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g'))"


def _round_away(x: str) -> str:
    return f"CAST(CASE WHEN ({x}) >= 0 THEN trunc(({x}) + 0.9999) ELSE trunc(({x}) - 0.9999) END AS BIGINT)"


def _month(x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)"


_EXPENSE_GROUPS = "('Direct Expenses', 'Indirect Expenses', 'Purchase Accounts', 'Fixed Assets')"
_CREDITOR = f"{_fold('ledger_group')} IN ('sundry creditors', 'unsecured loans')"
_TAX_LINE = (
    f"({_fold('ledger_group')} = 'duties & taxes' AND ledger IS NOT NULL AND upper(ledger) LIKE '%TDS%' "
    f"AND upper(ledger) NOT LIKE '%SALARY%' "
    r"AND NOT regexp_matches(ledger, '(^|[^\pL\pN_])192([^\pL\pN_]|$)'))"
)

_PAN = (
    f"CASE WHEN {_digits(_strip('income_tax_number'))} >= 4 THEN {_strip('income_tax_number')} "
    f"WHEN length({_strip('party_gstin')}) >= 12 AND {_digits('substr(' + _strip('party_gstin') + ', 3, 10)')} >= 4 "
    f"THEN substr({_strip('party_gstin')}, 3, 10) ELSE 'PAN not found' END"
)

_NUMERIC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _num(x: str, t: str) -> str:
    return f"CASE WHEN regexp_matches({_strip(x)}, {_NUMERIC}) THEN TRY_CAST({_strip(x)} AS {t}) END"


# Shared CTE chain of the expense report, stated rule by rule.
_EXPENSE_CHAIN = f"""
exp AS MATERIALIZED (
  SELECT entity, voucher_key, line_no, {_month('txn_date')} AS month, ledger, ledger_group, voucher_type,
         narration, -amount AS amount, party,
         ROW_NUMBER() OVER (PARTITION BY entity ORDER BY voucher_key, line_no) AS row_no
  FROM daybook_lines WHERE ledger_group IN {_EXPENSE_GROUPS}
),
cred AS (
  SELECT entity, voucher_key, ledger AS first_creditor FROM (
    SELECT entity, voucher_key, ledger,
           ROW_NUMBER() OVER (PARTITION BY entity, voucher_key ORDER BY line_no) AS r
    FROM daybook_lines WHERE {_CREDITOR} AND ledger IS NOT NULL) WHERE r = 1
),
vend AS (
  SELECT e.*,
    CASE WHEN e.party IS NOT NULL AND {_strip('e.party')} <> '' AND e.party <> 'Unassigned' THEN e.party
         WHEN c.first_creditor IS NOT NULL THEN c.first_creditor ELSE 'Unassigned' END AS vendor,
    CASE WHEN e.party IS NOT NULL AND {_strip('e.party')} <> '' AND e.party <> 'Unassigned' THEN 'party'
         WHEN c.first_creditor IS NOT NULL THEN 'creditor' ELSE 'none' END AS vendor_source
  FROM exp e LEFT JOIN cred c ON e.entity = c.entity AND e.voucher_key = c.voucher_key
),
pm AS (
  SELECT entity, name_key, pan, pan_type, master_id FROM (
    SELECT entity, replace({_fold('ledger_name')}, ' ', '') AS name_key, {_PAN} AS pan, master_id,
           ROW_NUMBER() OVER (PARTITION BY entity, replace({_fold('ledger_name')}, ' ', '')
                              ORDER BY alter_id DESC, master_id DESC) AS r
    FROM ledger_accounts WHERE ledger_name IS NOT NULL)
  CROSS JOIN LATERAL (SELECT substr(upper({_strip('pan')}), 4, 1) AS pan_type)
  WHERE r = 1
),
pans AS (
  SELECT v.*, replace({_fold('v.vendor')}, ' ', '') AS name_key,
         coalesce(pm.pan, 'PAN not found') AS pan,
         substr(upper({_strip("coalesce(pm.pan, 'PAN not found')")}), 4, 1) AS pan_type
  FROM vend v LEFT JOIN pm ON pm.entity = v.entity AND pm.name_key = replace({_fold('v.vendor')}, ' ', '')
),
lab AS (
  SELECT k AS ledger_norm, CASE WHEN tds_section IS NULL OR {_strip('tds_section')} = '' THEN 'NA'
                           ELSE {_strip('tds_section')} END AS section, ledger, seq FROM (
    SELECT *, coalesce(ledger_norm, {_norm('ledger')}) AS k,
           ROW_NUMBER() OVER (PARTITION BY coalesce(ledger_norm, {_norm('ledger')}) ORDER BY seq DESC) AS r
    FROM section_labels) WHERE r = 1 AND k IS NOT NULL
),
ov AS (
  SELECT vendor_key,
    CASE WHEN {_fold('applicable')} = 'yes' THEN 'Yes' WHEN {_fold('applicable')} = 'no' THEN 'No' END AS applicable,
    CASE WHEN tds_section IS NULL OR {_strip('tds_section')} = '' THEN NULL ELSE {_strip('tds_section')} END AS section,
    'Hardcoded - ' || CASE WHEN reason IS NULL OR {_strip('reason')} = '' THEN 'Reason Not Provided'
                          ELSE {_strip('reason')} END AS reason_text
  FROM (SELECT *, {_fold('vendor')} AS vendor_key, COUNT(*) OVER (PARTITION BY {_fold('vendor')}) AS n
        FROM vendor_overrides) WHERE n = 1 AND vendor_key IS NOT NULL
),
rates AS (
  SELECT section, coalesce({_num('rate', 'DECIMAL(7,4)')}, 0) AS rate,
         coalesce({_num('rate_individual', 'DECIMAL(7,4)')}, 0) AS rate_individual,
         coalesce({_num('limit1', 'DECIMAL(18,2)')}, 0) AS limit1, {_num('limit2', 'DECIMAL(18,2)')} AS limit2
  FROM (SELECT * EXCLUDE (section), {_strip('section')} AS section,
               COUNT(*) OVER (PARTITION BY {_strip('section')}) AS n FROM withholding_rates)
  WHERE n = 1 AND section IS NOT NULL
),
sect AS (
  SELECT p.*, coalesce(lab.section, 'NA') AS mapped_section,
    CASE WHEN coalesce(lab.section, 'NA') = '194Q' AND coalesce(cy.turnover_above_10cr, false) = false
         THEN 'NA' ELSE coalesce(lab.section, 'NA') END AS gated_section,
    ov.vendor_key IS NOT NULL AS overridden, ov.applicable AS ov_applicable, ov.reason_text AS ov_reason,
    ov.section AS ov_section
  FROM pans p
  LEFT JOIN lab ON lab.ledger_norm = {_norm('p.ledger')}
  LEFT JOIN company_years cy ON cy.entity = p.entity
  LEFT JOIN ov ON ov.vendor_key = {_fold('p.vendor')}
),
sect2 AS (SELECT *, coalesce(ov_section, gated_section) AS section FROM sect),
tot AS (
  SELECT *, CASE WHEN section = 'NA' THEN NULL
                 ELSE SUM(amount) OVER (PARTITION BY entity, vendor, section) END AS vendor_total
  FROM sect2
),
lim AS (
  SELECT t.*, coalesce(r.limit1, 0) AS limit1, r.limit2, r.rate AS g_rate, r.rate_individual AS i_rate,
    upper({_strip('t.section')}) AS s,
    coalesce(abs(t.vendor_total) >= coalesce(r.limit1, 0), false) AS a1,
    (r.limit2 IS NOT NULL AND abs(t.amount) >= r.limit2) AS a2
  FROM tot t LEFT JOIN rates r ON r.section = t.section
),
app AS (
  SELECT *,
    CASE WHEN s IN ('', 'NA', '192') THEN false ELSE a1 OR a2 END AS rule_applicable,
    CASE WHEN s IN ('', 'NA', 'NONE', 'NULL') THEN 'Section NA'
         WHEN s = '192' THEN 'Section 192 - Salary (not applicable)'
         WHEN a1 THEN 'Above Limit 1'
         WHEN a2 THEN 'Above Limit 2 (' || CAST(CAST(limit2 AS DOUBLE) AS VARCHAR) || ')'
         ELSE 'Below Limits' END AS rule_reason
  FROM lim
),
app2 AS (
  SELECT *,
    CASE WHEN ov_applicable IS NOT NULL THEN ov_applicable = 'Yes' ELSE rule_applicable END AS applicable,
    CASE WHEN overridden THEN ov_reason ELSE rule_reason END AS reason
  FROM app
),
rated AS (
  SELECT *, CAST(CASE WHEN NOT applicable THEN 0 WHEN pan_type = 'P' THEN coalesce(i_rate, 0)
                 ELSE coalesce(g_rate, 0) END AS DECIMAL(7,4)) AS rate
  FROM app2
),
goods AS (
  SELECT *, coalesce(SUM(amount) OVER (PARTITION BY entity, vendor ORDER BY month, voucher_key, line_no, row_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM rated WHERE section = '194Q'
),
goods2 AS (
  SELECT *, CAST(CASE WHEN NOT applicable THEN 0
                  WHEN abs(prior) >= 5000000 THEN amount
                  WHEN abs(prior) + abs(amount) > 5000000 THEN
                       CASE WHEN amount < 0 THEN -(abs(prior) + abs(amount) - 5000000)
                            ELSE abs(prior) + abs(amount) - 5000000 END
                  ELSE 0 END AS DECIMAL(18,2)) AS base
  FROM goods
),
taxed AS (
  SELECT * EXCLUDE (base, prior), {_round_away('base * rate * 0.01')} AS tax, prior, base FROM goods2
  UNION ALL
  SELECT *, CASE WHEN applicable THEN {_round_away('amount * rate * 0.01')} ELSE 0 END AS tax,
         NULL AS prior, NULL AS base
  FROM rated WHERE section <> '194Q'
)
"""

EXPENSE_LINES_SQL = f"""
SELECT entity, voucher_key, line_no, {_month('txn_date')} AS month, ledger, ledger_group, voucher_type, narration,
       -amount AS amount
FROM daybook_lines WHERE ledger_group IN {_EXPENSE_GROUPS}
"""

EXPENSE_VENDORS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, ledger, amount, vendor, vendor_source FROM vend
"""

EXPENSE_LINE_PANS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, vendor, name_key, pan, pan_type FROM pans
"""

VENDOR_PAN_MAP_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, name_key, pan, pan_type, master_id FROM pm
"""

INGEST_LEDGER_MASTER_SQL = f"""
SELECT entity, master_id, ledger_name, alter_id, replace({_fold('ledger_name')}, ' ', '') AS name_key, pan,
       substr(upper({_strip('pan')}), 4, 1) AS pan_type
FROM (SELECT *, {_PAN} AS pan FROM ledger_accounts)
"""

INGEST_DAYBOOK_SQL = f"""
SELECT entity, voucher_key, line_no,
       ROW_NUMBER() OVER (PARTITION BY entity ORDER BY voucher_key, line_no) AS src_pos,
       txn_date, {_month('txn_date')} AS month, ledger, ledger_group, amount, party, voucher_type, narration
FROM daybook_lines
WHERE entity IS NOT NULL AND voucher_key IS NOT NULL AND line_no IS NOT NULL AND txn_date IS NOT NULL
  AND amount IS NOT NULL
"""

PREPARED_RATES_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT section, rate, rate_individual, limit1, limit2 FROM rates
"""

VALID_OVERRIDES_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT vendor_key, applicable, section, reason_text FROM ov
"""

VALIDATE_RULE_TABLES_SQL = f"""
SELECT 'withholding_rates' AS rule_table, k AS rule_key, COUNT(*) AS row_count, 'duplicate section' AS reason
FROM (SELECT {_strip('section')} AS k FROM withholding_rates) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1
UNION ALL
SELECT 'vendor_overrides', k, COUNT(*), 'duplicate vendor'
FROM (SELECT {_fold('vendor')} AS k FROM vendor_overrides) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1
"""

LATEST_SECTION_LABELS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT ledger_norm, section, ledger, seq FROM lab
"""

_LEDGER_USES = f"""
uses AS (
  SELECT entity, voucher_key, line_no, ledger, {_norm('ledger')} AS ledger_norm
  FROM daybook_lines WHERE ledger_group IN {_EXPENSE_GROUPS} AND ledger IS NOT NULL
),
firsts AS (
  SELECT ledger_norm, ledger FROM (
    SELECT ledger_norm, ledger, ROW_NUMBER() OVER (PARTITION BY ledger_norm ORDER BY entity, voucher_key, line_no) AS r
    FROM uses) WHERE r = 1
),
cache_keys AS (
  SELECT DISTINCT coalesce(ledger_norm, {_norm('ledger')}) AS k FROM section_labels
  WHERE coalesce(ledger_norm, {_norm('ledger')}) IS NOT NULL
)
"""

DISTINCT_EXPENSE_LEDGERS_SQL = f"""WITH {_LEDGER_USES}
SELECT ledger, min(ledger_norm) AS ledger_norm, COUNT(*) AS line_count FROM uses GROUP BY ledger
"""

FIRST_SPELLINGS_SQL = f"""WITH {_LEDGER_USES}
SELECT f.ledger_norm, f.ledger, s.spellings FROM firsts f
JOIN (SELECT ledger_norm, COUNT(DISTINCT ledger) AS spellings FROM uses GROUP BY ledger_norm) s USING (ledger_norm)
"""

UNCLASSIFIED_LEDGERS_SQL = f"""WITH {_LEDGER_USES}
SELECT ledger_norm, ledger FROM firsts WHERE ledger_norm NOT IN (SELECT k FROM cache_keys)
"""

MAP_LEDGER_SECTIONS_SQL = f"""WITH {_LEDGER_USES}, {_EXPENSE_CHAIN.strip().rstrip(',')}
SELECT f.ledger_norm, f.ledger, coalesce(lab.section, 'NA') AS section, lab.ledger_norm IS NOT NULL AS cached
FROM firsts f LEFT JOIN lab ON lab.ledger_norm = f.ledger_norm
"""

CACHE_IN_USE_SQL = f"""WITH {_LEDGER_USES}
SELECT seq, ledger, coalesce(ledger_norm, {_norm('ledger')}) AS ledger_norm,
       CASE WHEN tds_section IS NULL OR {_strip('tds_section')} = '' THEN 'NA' ELSE {_strip('tds_section')} END
         AS section,
       coalesce(ledger_norm, {_norm('ledger')}) IN (SELECT ledger_norm FROM uses) AS in_use
FROM section_labels
"""

CLASSIFICATION_COVERAGE_SQL = f"""WITH {_LEDGER_USES}
SELECT (SELECT COUNT(DISTINCT ledger_norm) FROM uses) AS run_keys,
       (SELECT COUNT(*) FROM cache_keys) AS cache_keys,
       (SELECT COUNT(DISTINCT ledger_norm) FROM uses WHERE ledger_norm NOT IN (SELECT k FROM cache_keys))
         AS to_classify
"""

EXPENSE_LINE_SECTIONS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, ledger, vendor, mapped_section, section FROM sect2
"""

VENDOR_SECTION_TOTALS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, vendor, section, amount, CAST(vendor_total AS DECIMAL(18,2)) AS vendor_total
FROM tot
"""

LINE_APPLICABILITY_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, vendor, section, CAST(vendor_total AS DECIMAL(18,2)) AS vendor_total,
       limit1, limit2, applicable, reason
FROM app2
"""

PURCHASE_THRESHOLD_TAX_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, vendor, month, amount, CAST(prior AS DECIMAL(18,2)) AS prior, base, tax
FROM taxed WHERE section = '194Q'
"""

LINE_TAX_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, section, amount, applicable, rate, tax FROM taxed
"""

EXPENSE_ROW_NUMBERS_SQL = f"""
SELECT entity, voucher_key, line_no, ROW_NUMBER() OVER (PARTITION BY entity ORDER BY voucher_key, line_no) AS row_no
FROM daybook_lines WHERE ledger_group IN {_EXPENSE_GROUPS}
"""

COMPUTE_WITHHOLDING_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, row_no, month, ledger, ledger_group, voucher_type, narration, amount, vendor,
       pan, section, CAST(vendor_total AS DECIMAL(18,2)) AS vendor_total, applicable, rate, tax, reason
FROM taxed
"""

OVERRIDE_EFFECTS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, vendor, mapped_section, gated_section, section, rule_applicable, applicable,
       reason, overridden
FROM taxed WHERE gated_section <> mapped_section OR section <> gated_section OR overridden
"""

THRESHOLD_CROSSINGS_SQL = f"""WITH {_EXPENSE_CHAIN},
firstcross AS (
  SELECT entity, vendor, month, voucher_key FROM (
    SELECT entity, vendor, month, voucher_key,
           ROW_NUMBER() OVER (PARTITION BY entity, vendor ORDER BY month, voucher_key, line_no) AS r
    FROM goods WHERE abs(prior) + abs(amount) > 5000000) WHERE r = 1
)
SELECT g.entity, g.vendor, fc.month AS crossing_month, fc.voucher_key AS crossing_voucher,
       CAST(SUM(g.amount) AS DECIMAL(18,2)) AS total, COUNT(*) AS lines
FROM goods g LEFT JOIN firstcross fc ON fc.entity = g.entity AND fc.vendor = g.vendor
GROUP BY g.entity, g.vendor, fc.month, fc.voucher_key
"""

UNASSIGNED_EXPENSE_LINES_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT entity, voucher_key, line_no, ledger, voucher_type, narration FROM vend WHERE vendor_source = 'none'
"""

MISSING_PAN_VENDORS_SQL = f"""WITH {_EXPENSE_CHAIN}
SELECT DISTINCT t.entity, t.vendor FROM taxed t
WHERE t.pan = 'PAN not found' AND EXISTS (
  SELECT 1 FROM taxed u WHERE u.entity = t.entity AND u.applicable AND u.pan = 'PAN not found'
    AND {_fold('u.vendor')} = {_fold('t.vendor')})
"""

MULTI_CREDITOR_VOUCHERS_SQL = f"""
SELECT d.entity, d.voucher_key, d.line_no, d.ledger, d.ledger_group, d.party, d.amount,
       {_month('d.txn_date')} AS month, abs(d.amount) AS abs_amount
FROM daybook_lines d JOIN (
  SELECT entity, voucher_key FROM daybook_lines WHERE {_CREDITOR} GROUP BY entity, voucher_key HAVING COUNT(*) > 1
) m ON m.entity = d.entity AND m.voucher_key = d.voucher_key
"""

LATE_ENTRY_VOUCHERS_SQL = f"""
SELECT * FROM (
  SELECT entity, voucher_key, min({_month('txn_date')}) AS month,
         min(CAST(date_trunc('month', CAST(updated_at AS DATE)) AS DATE)) AS entered_month,
         CAST(date_diff('month', min({_month('txn_date')}), min(CAST(date_trunc('month', CAST(updated_at AS DATE)) AS DATE)))
              AS INTEGER) AS months_late,
         COUNT(*) AS lines,
         CAST(coalesce(SUM(CASE WHEN ledger_group IN {_EXPENSE_GROUPS} THEN -amount END), 0) AS DECIMAL(18,2))
           AS expense_amount
  FROM daybook_lines GROUP BY entity, voucher_key)
WHERE months_late >= 1
"""

CREDITOR_LINES_SQL = f"""
SELECT entity, voucher_key, line_no, ledger, ledger_group, amount, {_month('txn_date')} AS month
FROM daybook_lines WHERE {_CREDITOR}
"""

TDS_LEDGER_LINES_SQL = f"""
SELECT entity, voucher_key, line_no, ledger, amount, {_month('txn_date')} AS month
FROM daybook_lines WHERE {_TAX_LINE}
"""

TAX_LEDGERS_USED_SQL = f"""
SELECT entity, ledger, COUNT(*) AS line_count FROM daybook_lines WHERE {_TAX_LINE} GROUP BY entity, ledger
"""

TAX_VOUCHERS_SQL = f"""
SELECT d.entity, d.voucher_key, d.line_no, d.ledger, d.ledger_group, d.amount, d.party
FROM daybook_lines d
WHERE (d.entity, d.voucher_key) IN (SELECT entity, voucher_key FROM daybook_lines WHERE {_TAX_LINE})
"""

_VOUCHERS = f"""
vp AS (
  SELECT entity, voucher_key,
    bool_or({_fold('ledger_group')} IN ('direct expenses', 'indirect expenses', 'purchase accounts', 'fixed assets'))
      AS has_expense,
    COUNT(*) FILTER (WHERE {_CREDITOR}) AS creditor_count,
    arg_min(ledger, line_no) FILTER (WHERE {_CREDITOR} AND ledger IS NOT NULL) AS first_creditor,
    bool_or({_TAX_LINE}) AS has_tax,
    arg_min(amount, line_no) FILTER (WHERE {_TAX_LINE}) AS first_tax_amount,
    first(voucher_type ORDER BY line_no) AS voucher_type
  FROM daybook_lines GROUP BY entity, voucher_key
),
posts AS (
  SELECT d.entity, d.voucher_key, {_month('d.txn_date')} AS month, vp.first_creditor AS vendor, d.ledger AS tax_ledger,
    CASE WHEN vp.first_tax_amount < 0 THEN -abs(d.amount) ELSE abs(d.amount) END AS tds_amount, 'Auto' AS entry_type
  FROM daybook_lines d JOIN vp ON vp.entity = d.entity AND vp.voucher_key = d.voucher_key
  WHERE vp.has_tax AND vp.has_expense AND vp.first_creditor IS NOT NULL AND {_TAX_LINE.replace('ledger', 'd.ledger')}
  UNION ALL
  SELECT d.entity, d.voucher_key, {_month('d.txn_date')}, d.ledger, d.ledger,
    CASE WHEN vp.first_tax_amount < 0 THEN -abs(d.amount) ELSE abs(d.amount) END, 'Fallback'
  FROM daybook_lines d JOIN vp ON vp.entity = d.entity AND vp.voucher_key = d.voucher_key
  WHERE vp.has_tax AND NOT vp.has_expense AND d.ledger IS NOT NULL
    AND {_fold('d.ledger_group')} IN ('sundry creditors', 'unsecured loans')
)
"""

VOUCHER_PROFILE_SQL = f"""WITH {_VOUCHERS}
SELECT entity, voucher_key, has_expense, creditor_count, first_creditor, has_tax, first_tax_amount, voucher_type
FROM vp
"""

BOOKED_TAX_POSTINGS_SQL = f"""WITH {_VOUCHERS}
SELECT * FROM posts
"""

NOT_CONSIDERED_VOUCHERS_SQL = f"""WITH {_VOUCHERS}
SELECT entity, voucher_key, voucher_type FROM vp WHERE has_tax AND first_creditor IS NULL
"""

BOOKED_TAX_BY_MONTH_SQL = f"""WITH {_VOUCHERS}
SELECT entity, month, vendor, CAST(SUM(tds_amount) AS DECIMAL(18,2)) AS booked, COUNT(*) AS postings
FROM posts GROUP BY entity, month, vendor
"""

_CALC = f"""
calc AS (
  SELECT entity, month, vendor, section, CAST(SUM(tax) AS BIGINT) AS calculated,
         CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS lines
  FROM taxed WHERE applicable AND section <> 'NA' GROUP BY entity, month, vendor, section
),
bmon AS (SELECT entity, month, vendor, CAST(SUM(tds_amount) AS DECIMAL(18,2)) AS booked FROM posts
         GROUP BY entity, month, vendor),
reco AS (
  SELECT entity, month, vendor, section, calculated, booked,
         CAST(calculated - booked AS DECIMAL(18,2)) AS difference,
         abs(calculated - booked) > 1 AS is_variance,
         COUNT(*) OVER (PARTITION BY entity, month, vendor) > 1 AS is_fanned_out
  FROM (
    SELECT coalesce(c.entity, b.entity) AS entity, coalesce(c.month, b.month) AS month,
           coalesce(c.vendor, b.vendor) AS vendor, c.section, coalesce(c.calculated, 0) AS calculated,
           CAST(coalesce(b.booked, 0) AS DECIMAL(18,2)) AS booked
    FROM calc c FULL OUTER JOIN bmon b ON c.entity = b.entity AND c.month = b.month AND c.vendor = b.vendor)
)
"""

CALCULATED_TAX_BY_MONTH_SQL = f"""WITH {_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_CALC.strip()}
SELECT * FROM calc
"""

BOOKS_RECONCILIATION_SQL = f"""WITH {_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_CALC.strip()}
SELECT * FROM reco
"""

PRIMARY_VENDOR_SECTION_SQL = f"""WITH {_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_CALC.strip()}
SELECT entity, vendor, coalesce(arg_min(section, (month, section)) FILTER (WHERE section IS NOT NULL), 'Unknown')
  AS primary_section
FROM reco GROUP BY entity, vendor
"""

VENDOR_BOOKS_SUMMARY_SQL = f"""WITH {_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_CALC.strip()}
SELECT entity, vendor, coalesce(arg_min(section, (month, section)) FILTER (WHERE section IS NOT NULL), 'Unknown')
  AS section, CAST(SUM(calculated) AS BIGINT) AS calculated, CAST(SUM(booked) AS DECIMAL(18,2)) AS booked,
  CAST(SUM(difference) AS DECIMAL(18,2)) AS difference, abs(SUM(difference)) > 1 AS is_variance
FROM reco GROUP BY entity, vendor
"""

BOOKS_CONTROL_TOTALS_SQL = f"""WITH {_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_CALC.strip()}
SELECT entity, CAST(SUM(calculated) AS BIGINT) AS calculated, CAST(SUM(booked) AS DECIMAL(18,2)) AS booked,
       CAST(SUM(difference) AS DECIMAL(18,2)) AS difference
FROM reco GROUP BY entity
"""

_FILING = f"""
blk AS (
  SELECT *, CASE WHEN kind = 'paragraph' AND regexp_matches({_strip('text')}, '^[0-9]{{3}}[A-Za-z]?[{WS_CLASS}]*-')
                 THEN upper(regexp_extract({_strip('text')}, '^([0-9]{{3}}[A-Za-z]?)[{WS_CLASS}]*-', 1)) END AS heading
  FROM filing_blocks
),
runs AS (
  SELECT *, CAST(COUNT(heading) OVER w AS INTEGER) AS run_no, last_value(heading IGNORE NULLS) OVER w AS section
  FROM blk WINDOW w AS (PARTITION BY doc ORDER BY block_no, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
hdr AS (
  SELECT doc, block_no, list_transform(cells, lambda x: {_strip('x')}) AS header FROM runs
  WHERE kind = 'table' AND row_no = 0
),
tabs AS (
  SELECT t.doc, t.block_no, max(t.section) AS section, max(t.run_no) AS run_no,
         COUNT(*) FILTER (WHERE t.row_no > 0) AS data_rows, any_value(h.header) AS header, any_value(t.entity) AS entity
  FROM runs t LEFT JOIN hdr h ON h.doc = t.doc AND h.block_no = t.block_no
  WHERE t.kind = 'table' GROUP BY t.doc, t.block_no
),
tabs2 AS (
  SELECT *, CASE WHEN run_no = 0 THEN 'before heading'
    WHEN NOT coalesce(contains(header[1], 'Date of Payment'), false) THEN 'not a payment table'
    WHEN NOT (coalesce(list_contains(header, 'Date of Payment /Credit'), false)
          AND coalesce(list_contains(header, 'Amount of Payment /Credit'), false)
          AND coalesce(list_contains(header, 'Amount of Tax Deducted'), false)
          AND coalesce(list_contains(header, 'Challan No.'), false)
          AND coalesce(list_contains(header, 'Challan Date'), false)) THEN 'missing column'
    ELSE 'accepted' END AS status,
    list_position(header, 'Date of Payment /Credit') AS p_date,
    list_position(header, 'Amount of Payment /Credit') AS p_amount,
    list_position(header, 'Amount of Tax Deducted') AS p_tax,
    list_position(header, 'Challan No.') AS p_cno,
    list_position(header, 'Challan Date') AS p_cdate
  FROM tabs
),
arows AS (
  SELECT r.*, t.p_date, t.p_amount, t.p_tax, t.p_cno, t.p_cdate,
    coalesce(length(list_distinct(list_transform(r.cells, lambda x: coalesce({_strip('x')}, chr(0))))) = 1, false)
      AS is_banner
  FROM runs r JOIN tabs2 t ON t.doc = r.doc AND t.block_no = r.block_no
  WHERE t.status = 'accepted' AND r.kind = 'table' AND r.row_no > 0
),
arows2 AS (
  SELECT *, CASE WHEN is_banner AND regexp_matches({_strip('cells[1]')},
      '^(.*?)[{WS_CLASS}]*:[{WS_CLASS}]*([A-Z]{{5}}[0-9]{{4}}[A-Z])$')
    THEN {{'vendor': {_strip(f"regexp_extract({_strip('cells[1]')}, '^(.*?)[{WS_CLASS}]*:[{WS_CLASS}]*([A-Z]{{5}}[0-9]{{4}}[A-Z])$', 1)")},
           'pan': regexp_extract({_strip('cells[1]')}, '^(.*?)[{WS_CLASS}]*:[{WS_CLASS}]*([A-Z]{{5}}[0-9]{{4}}[A-Z])$', 2)}} END AS bn
  FROM arows
),
banners AS (
  SELECT *, coalesce((last_value(bn IGNORE NULLS) OVER w).vendor, '') AS vendor,
            coalesce((last_value(bn IGNORE NULLS) OVER w).pan, '') AS pan
  FROM arows2 WINDOW w AS (PARTITION BY doc, run_no ORDER BY block_no, row_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cand AS (
  SELECT *, {_strip('cells[p_date]')} AS dcell FROM banners WHERE NOT is_banner
),
cand2 AS (
  SELECT *, CASE WHEN regexp_matches(dcell, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
                 THEN TRY_CAST(strptime(dcell, '%d-%m-%Y') AS DATE) END AS payment_date,
    TRY_CAST(replace(replace({_strip('cells[p_amount]')}, ',', ''), '−', '-') AS DECIMAL(18,2)) AS amount_paid,
    TRY_CAST(replace(replace({_strip('cells[p_tax]')}, ',', ''), '−', '-') AS DECIMAL(18,2)) AS tds_deducted,
    {_strip('cells[p_cno]')} AS challan_no, {_strip('cells[p_cdate]')} AS challan_date
  FROM cand WHERE dcell IS NOT NULL AND dcell <> '' AND NOT starts_with(lower(dcell), 'total')
),
filed AS (
  SELECT entity, doc, block_no, row_no, {_month('payment_date')} AS month, payment_date, vendor, pan, section,
         amount_paid, tds_deducted, challan_no, challan_date
  FROM cand2 WHERE payment_date IS NOT NULL AND amount_paid IS NOT NULL AND tds_deducted IS NOT NULL
),
fmon AS (
  SELECT entity, month, upper({_strip('vendor')}) AS vendor_key, upper({_strip('pan')}) AS pan_key, section,
         CAST(SUM(amount_paid) AS DECIMAL(18,2)) AS amount_paid, CAST(SUM(tds_deducted) AS DECIMAL(18,2)) AS tds_deducted,
         COUNT(*) AS rows
  FROM filed GROUP BY ALL
)
"""

FILING_SECTION_RUNS_SQL = f"""WITH {_FILING}
SELECT doc, block_no, row_no, run_no, section FROM runs
"""

FILING_TABLES_SQL = f"""WITH {_FILING}
SELECT doc, block_no, section, status, data_rows FROM tabs2
"""

FILING_VENDOR_BANNERS_SQL = f"""WITH {_FILING}
SELECT doc, block_no, row_no, is_banner, vendor, pan FROM banners
"""

EXTRACT_FILING_SQL = f"""WITH {_FILING}
SELECT * FROM filed
"""

REJECTED_FILING_ROWS_SQL = f"""WITH {_FILING}
SELECT doc, block_no, CAST(NULL AS INTEGER) AS row_no, 'missing column' AS reason, CAST(NULL AS VARCHAR[]) AS cells
FROM tabs2 WHERE status = 'missing column'
UNION ALL
SELECT doc, block_no, row_no, 'bad amount', cells FROM cand2
WHERE payment_date IS NOT NULL AND (amount_paid IS NULL OR tds_deducted IS NULL)
"""

FILED_BY_MONTH_SQL = f"""WITH {_FILING}
SELECT * FROM fmon
"""

_THREE_WAY = f"""
cvp AS (
  SELECT entity, month, upper({_strip('vendor')}) AS vendor_key, upper({_strip('pan')}) AS pan_key, section,
         CAST(SUM(amount) AS DECIMAL(18,2)) AS amount_books, CAST(SUM(tax) AS BIGINT) AS calculated, COUNT(*) AS lines
  FROM taxed WHERE applicable AND section <> 'NA' GROUP BY ALL
),
bvk AS (
  SELECT entity, month, upper({_strip('vendor')}) AS vendor_key, CAST(SUM(tds_amount) AS DECIMAL(18,2)) AS booked
  FROM posts GROUP BY ALL
),
cbj AS (
  SELECT *, booked IS NOT NULL AND COUNT(*) OVER (PARTITION BY entity, month, vendor_key) > 1 AS is_fanned_out
  FROM (
    SELECT coalesce(c.entity, b.entity) AS entity, coalesce(c.month, b.month) AS month,
           coalesce(c.vendor_key, b.vendor_key) AS vendor_key, coalesce(c.pan_key, 'NA') AS pan_key, c.section,
           c.amount_books, c.calculated, b.booked
    FROM cvp c FULL OUTER JOIN bvk b
      ON c.entity = b.entity AND c.month = b.month AND c.vendor_key = b.vendor_key)
),
fj AS (
  SELECT coalesce(b.entity, f.entity) AS entity, coalesce(b.month, f.month) AS month,
         coalesce(b.vendor_key, f.vendor_key) AS vendor, coalesce(b.pan_key, f.pan_key) AS pan,
         b.section AS section_books, f.section AS section_filed, b.amount_books, f.amount_paid AS amount_filed,
         b.calculated, b.booked, f.tds_deducted AS tds_filed,
         CAST(b.booked - f.tds_deducted AS DECIMAL(18,2)) AS diff_booked_filed,
         CAST(b.calculated - f.tds_deducted AS DECIMAL(18,2)) AS diff_calculated_filed,
         CAST(b.amount_books - f.amount_paid AS DECIMAL(18,2)) AS diff_amount,
         NOT coalesce(b.section = f.section, false) AS section_mismatch,
         b.entity IS NOT NULL AS has_b, f.entity IS NOT NULL AS has_f,
         b.vendor_key AS b_vendor, f.vendor_key AS f_vendor, f.pan_key AS f_pan, f.section AS f_section
  FROM cbj b FULL OUTER JOIN fmon f
    ON b.entity = f.entity AND b.month = f.month AND b.pan_key = f.pan_key AND b.section = f.section
),
final AS (
  SELECT entity, month, vendor, pan, section_books, section_filed, amount_books, amount_filed, calculated, booked,
         tds_filed, diff_booked_filed, diff_calculated_filed, diff_amount, section_mismatch,
         (booked IS NOT NULL AND bcount > 1) OR (has_f AND fcount > 1) AS is_fanned_out
  FROM (
    SELECT *,
      CASE WHEN has_b THEN COUNT(*) OVER (PARTITION BY entity, month, b_vendor, has_b) END AS bcount,
      CASE WHEN has_f THEN COUNT(*) OVER (PARTITION BY entity, month, f_vendor, f_pan, f_section, has_f) END AS fcount
    FROM fj)
)
"""

_ALL = f"{_EXPENSE_CHAIN}, {_VOUCHERS.strip()}, {_FILING.strip()}, {_THREE_WAY.strip()}"

CALCULATED_BY_VENDOR_PAN_SQL = f"""WITH {_ALL}
SELECT * FROM cvp
"""

CALCULATED_BOOKED_JOIN_SQL = f"""WITH {_ALL}
SELECT * FROM cbj
"""

FINAL_RECONCILIATION_SQL = f"""WITH {_ALL}
SELECT * FROM final
"""

VENDOR_PAN_SUMMARY_SQL = f"""WITH {_ALL}
SELECT entity, vendor, pan,
  CAST(coalesce(SUM(amount_books), 0) AS DECIMAL(18,2)) AS amount_books,
  CAST(coalesce(SUM(amount_filed), 0) AS DECIMAL(18,2)) AS amount_filed,
  CAST(coalesce(SUM(calculated), 0) AS BIGINT) AS calculated,
  CAST(coalesce(SUM(booked), 0) AS DECIMAL(18,2)) AS booked,
  CAST(coalesce(SUM(tds_filed), 0) AS DECIMAL(18,2)) AS tds_filed,
  CAST(coalesce(SUM(booked), 0) - coalesce(SUM(tds_filed), 0) AS DECIMAL(18,2)) AS diff_booked_filed,
  CAST(coalesce(SUM(calculated), 0) - coalesce(SUM(tds_filed), 0) AS DECIMAL(18,2)) AS diff_calculated_filed,
  CAST(coalesce(SUM(amount_books), 0) - coalesce(SUM(amount_filed), 0) AS DECIMAL(18,2)) AS diff_amount
FROM final GROUP BY entity, vendor, pan
"""

FINAL_CONTROL_TOTALS_SQL = f"""WITH {_ALL}
SELECT entity, CAST(coalesce(SUM(booked), 0) AS DECIMAL(18,2)) AS booked,
       CAST(coalesce(SUM(calculated), 0) AS BIGINT) AS calculated,
       CAST(coalesce(SUM(tds_filed), 0) AS DECIMAL(18,2)) AS tds_filed
FROM final GROUP BY entity
"""

UNFILED_WITHHOLDING_SQL = f"""WITH {_ALL}
SELECT entity, month, vendor, pan, section_books, amount_books, calculated, booked FROM final
WHERE calculated IS NOT NULL AND calculated <> 0 AND tds_filed IS NULL
"""

ENTITY_MONTH_OVERVIEW_SQL = f"""WITH {_ALL},
keys AS (
  SELECT entity, month FROM exp UNION SELECT entity, month FROM posts UNION SELECT entity, month FROM filed
)
SELECT k.entity, k.month,
  CAST(coalesce((SELECT SUM(amount) FROM exp e WHERE e.entity = k.entity AND e.month = k.month), 0)
       AS DECIMAL(18,2)) AS expense_amount,
  CAST(coalesce((SELECT SUM(tax) FROM taxed t WHERE t.entity = k.entity AND t.month = k.month AND t.applicable
                 AND t.section <> 'NA'), 0) AS BIGINT) AS calculated,
  CAST(coalesce((SELECT SUM(tds_amount) FROM posts p WHERE p.entity = k.entity AND p.month = k.month), 0)
       AS DECIMAL(18,2)) AS booked,
  CAST(coalesce((SELECT SUM(tds_deducted) FROM filed f WHERE f.entity = k.entity AND f.month = k.month), 0)
       AS DECIMAL(18,2)) AS filed
FROM keys k
"""

SECTION_LIABILITY_BY_QUARTER_SQL = f"""WITH {_ALL},
cq AS (
  SELECT entity, CAST(CASE WHEN month(month) BETWEEN 4 AND 6 THEN 1 WHEN month(month) BETWEEN 7 AND 9 THEN 2
                      WHEN month(month) BETWEEN 10 AND 12 THEN 3 ELSE 4 END AS INTEGER) AS quarter, section,
         CAST(SUM(tax) AS BIGINT) AS calculated
  FROM taxed WHERE applicable AND section <> 'NA' GROUP BY ALL
),
fq AS (
  SELECT entity, CAST(CASE WHEN month(month) BETWEEN 4 AND 6 THEN 1 WHEN month(month) BETWEEN 7 AND 9 THEN 2
                      WHEN month(month) BETWEEN 10 AND 12 THEN 3 ELSE 4 END AS INTEGER) AS quarter, section,
         CAST(SUM(tds_deducted) AS DECIMAL(18,2)) AS filed
  FROM filed GROUP BY ALL
)
SELECT coalesce(c.entity, f.entity) AS entity, coalesce(c.quarter, f.quarter) AS quarter,
       coalesce(c.section, f.section) AS section, coalesce(c.calculated, 0) AS calculated,
       CAST(coalesce(f.filed, 0) AS DECIMAL(18,2)) AS filed,
       CAST(coalesce(c.calculated, 0) - coalesce(f.filed, 0) AS DECIMAL(18,2)) AS difference
FROM cq c FULL OUTER JOIN fq f ON c.entity = f.entity AND c.quarter = f.quarter AND c.section = f.section
"""

REPEATED_EXPORTS_SQL = f"""WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY d) AS copy FROM daybook_lines d
), lines AS (
  SELECT entity, voucher_key, count(*) AS n FROM daybook_lines d GROUP BY entity, voucher_key, d
), even AS (
  SELECT entity, voucher_key, min(n) = max(n) AS whole_voucher FROM lines GROUP BY entity, voucher_key
)
SELECT c.entity, c.voucher_key, count(*) AS surplus_rows, any_value(e.whole_voucher) AS whole_voucher,
  CAST(sum(greatest(-amount, 0)) AS DECIMAL(18,2)) AS surplus_debit,
  CAST(sum(greatest(amount, 0)) AS DECIMAL(18,2)) AS surplus_credit,
  CAST(coalesce(sum(-amount) FILTER (WHERE ledger_group IN {_EXPENSE_GROUPS}), 0) AS DECIMAL(18,2)) AS surplus_expense,
  CAST(coalesce(sum(amount) FILTER (WHERE {_TAX_LINE}), 0) AS DECIMAL(18,2)) AS surplus_tax
FROM copies c JOIN even e ON c.entity = e.entity AND c.voucher_key = e.voucher_key
WHERE copy > 1 GROUP BY c.entity, c.voucher_key
"""

TAX_PAYABLE_LEDGER_SQL = f"""WITH lines AS (
  SELECT entity, ledger, {_month('txn_date')} AS month, amount FROM daybook_lines WHERE {_TAX_LINE}
)
SELECT m.entity, m.ledger, m.month,
  CAST(sum(greatest(l.amount, 0)) FILTER (WHERE l.month = m.month) AS DECIMAL(18,2)) AS withheld,
  CAST(sum(greatest(-l.amount, 0)) FILTER (WHERE l.month = m.month) AS DECIMAL(18,2)) AS cleared,
  CAST(sum(l.amount) AS DECIMAL(18,2)) AS balance
FROM (SELECT DISTINCT entity, ledger, month FROM lines) m
JOIN lines l ON l.entity = m.entity AND l.ledger = m.ledger AND l.month <= m.month
GROUP BY ALL
"""


def reference_sql() -> dict[str, str]:
    """Every reference query by report name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
