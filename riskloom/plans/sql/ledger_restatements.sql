-- Instalments whose first and latest extracts differ in paid or overdue amount.
WITH g AS (
  SELECT loan_id, installment_num, MIN(extract_ts) AS first_extract, MAX(extract_ts) AS last_extract,
    COUNT(DISTINCT extract_ts) AS n,
    arg_min({'o': overdue_amt, 'p': paid_amt}, extract_ts) AS f,
    arg_max({'o': overdue_amt, 'p': paid_amt}, extract_ts) AS l
  FROM lms_loan_daily GROUP BY loan_id, installment_num
), g2 AS (
  SELECT loan_id, installment_num, first_extract, last_extract, n, f.o AS overdue_first, l.o AS overdue_last,
    f.p AS paid_first, l.p AS paid_last FROM g
)
SELECT loan_id, installment_num, first_extract, last_extract, overdue_first, overdue_last, paid_first, paid_last,
  (COALESCE(overdue_first > 0, false) <> COALESCE(overdue_last > 0, false)) AS flips
FROM g2
WHERE n >= 2 AND (paid_first IS DISTINCT FROM paid_last OR overdue_first IS DISTINCT FROM overdue_last)
