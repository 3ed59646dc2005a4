-- uses: _training
-- Information value of every feature over the train rows.
, train AS (SELECT * FROM rows WHERE split = 'train')
, texts AS (
  UNPIVOT (SELECT label, COALESCE(COLUMNS(['Occupation', 'Credit_Mix', 'Payment_of_Min_Amount', 'Payment_Behaviour']), chr(0)) FROM train)
  ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE category
), written AS (
  -- Nulls are written as a character of their own, as unpivoting drops them.
  UNPIVOT (SELECT label, COALESCE(CAST(COLUMNS(* EXCLUDE (Customer_ID, loan_start_date, snapshot_date, feature_month, label_month, split, label,
    Occupation, Credit_Mix, Payment_of_Min_Amount, Payment_Behaviour)) AS VARCHAR), chr(0)) FROM train)
  ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE v
), numbers AS (
  SELECT feature, label, TRY_CAST(v AS DOUBLE) AS v FROM written
), borders AS (
  SELECT feature, COUNT(DISTINCT v) AS n, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM numbers GROUP BY feature
), grouped AS (
  SELECT feature, label, category FROM texts
  UNION ALL
  SELECT feature, label, CASE WHEN v IS NULL OR n <= 10 THEN CAST(v AS VARCHAR)
    ELSE CAST(len(list_filter(edges, lambda x: x < v)) AS VARCHAR) END
  FROM numbers JOIN borders USING (feature)
), shares AS (
  SELECT feature, category, COUNT(*) FILTER (label = 0) / (SELECT COUNT(*) FROM train WHERE label = 0) AS g,
    COUNT(*) FILTER (label = 1) / (SELECT COUNT(*) FROM train WHERE label = 1) AS b
  FROM grouped GROUP BY feature, category
)
SELECT feature, SUM((g - b) * ln((g + 1e-6) / (b + 1e-6))) AS iv FROM shares GROUP BY feature
